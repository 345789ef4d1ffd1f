"""Licence notices in documents, by MinHash over windows and exact shingle containment.

The texts of the notices are templates.  A template of *n* words is looked
for in overlapping windows, half of *n* apart and long enough that some window
holds any occurrence whole.  Windows and templates get one minimum per hash
function; each minimum is a band of one row, and a window retrieves every
template with which it shares a band.  A window that contains ``least`` = 0.8
of a template has a similarity of at least 0.4 with it, so 32 bands miss it
with a probability under 0.6 ** 32, one in ten million.  Retrieved pairs are
then verified: the share of the template's shingles that the window contains
must reach ``least``.  A template shorter than a shingle is one shingle of its
own length.  Some notices differ in a word or two; where two of these are found
in one place, the one contained less is dropped.

Only windows that can match are hashed: for each template a few of its words
are chosen such that more than ``1 - least`` of its shingles have one of them,
so a window without any of these words cannot reach ``least``.

All steps are DataFrame operations.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .expressions import let

#: Widely used licence notices, by SPDX identifier and kind of notice.
NOTICES = {
    "MIT (released)": "Released under the MIT License.",
    "MIT (licensed)": "Licensed under the MIT License.",
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
           " documentation files (the \"Software\"), to deal in the Software without restriction, including without"
           " limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the"
           " Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    "Apache-2.0 (licensed)": "Licensed under the Apache License, Version 2.0.",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in"
                  " compliance with the License. You may obtain a copy of the License at",
    "GPL-3.0 (licensed)": "This work is licensed under the GNU General Public License, version 3.",
    "GPL-3.0-or-later": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU"
                        " General Public License as published by the Free Software Foundation, either version 3 of the"
                        " License, or (at your option) any later version.",
    "GPL-2.0-or-later": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU"
                        " General Public License as published by the Free Software Foundation; either version 2 of the"
                        " License, or (at your option) any later version.",
    "AGPL-3.0-or-later": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU"
                         " Affero General Public License as published by the Free Software Foundation, either version 3 of"
                         " the License, or (at your option) any later version.",
    "LGPL-2.1-or-later": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU"
                         " Lesser General Public License as published by the Free Software Foundation; either version 2.1 of"
                         " the License, or (at your option) any later version.",
    "LGPL-3.0-or-later": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU"
                         " Lesser General Public License as published by the Free Software Foundation, either version 3 of"
                         " the License, or (at your option) any later version.",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby"
           " granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
           " the following conditions are met:",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "CC-BY-NC-4.0 (licensed)": "Licensed under CC BY-NC 4.0.",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-SA-4.0 (licensed)": "Licensed under CC BY-SA 4.0.",
    "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "All rights reserved": "All rights reserved.",
}
SHINGLE, BANDS = 5, 32


def notice_words(text: str) -> list[str]:
    """Lower-cased runs of letters and digits, as ``_words`` gives them for a column."""
    return re.findall("[0-9a-z\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))


def _words(text: Column) -> Column:
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.filter(F.split(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), lambda w: w != "")


def _shingles(words: Column, span: Column) -> Column:
    """Distinct hashes of runs of SHINGLE words, or ``span`` if that is less; none for fewer words."""
    size = F.least(span, F.lit(SHINGLE))

    def runs(w: Column) -> Column:
        found = F.transform(F.sequence(F.lit(1), F.size(w) - size + 1), lambda k: F.xxhash64(F.slice(w, k, size)))
        return F.when(F.size(w) >= size, F.array_distinct(found)).otherwise(F.array().cast("array<bigint>"))

    return let(words, runs)


def _bands(shingles: Column) -> Column:
    """The smallest value of each of BANDS hash functions over the shingles."""
    def smallest(k: int) -> Column:
        return F.array_min(F.transform(shingles, lambda h: F.xxhash64(h, F.lit(k))))

    return F.array(*map(smallest, range(BANDS)))


def _windows(words: Column, span: int, telling: list[str]) -> Column:
    """Windows for templates of ``span`` words that have one of the ``telling`` words."""
    step, some = max(1, span // 2), F.array(*map(F.lit, telling))

    def window(start: Column) -> Column:
        return F.struct(F.lit(span).alias("span"), start.alias("start"), F.slice(words, start + 1, span + step - 1).alias("window"))

    every = F.transform(F.sequence(F.lit(0), F.greatest(F.size(words) - 1, F.lit(0)), F.lit(step)), window)
    return F.filter(every, lambda w: F.arrays_overlap(w["window"], some))


def word_runs(words: list[str]) -> set[tuple[str, ...]]:
    """The shingles of a template as words."""
    size = min(SHINGLE, len(words))
    return {tuple(words[k:k + size]) for k in range(len(words) - size + 1)}


def telling_words(words: list[str], least: float) -> set[str]:
    """Words of a template, the longest first, without which a text cannot contain ``least`` of its shingles."""
    left = word_runs(words)
    total, chosen = len(left), set()
    for word in sorted(set(words), key=lambda w: (-len(w), w)):
        if len(left) < least * total:
            break
        chosen.add(word)
        left = {s for s in left if word not in s}
    return chosen


def find_licenses(docs: DataFrame, notices: dict[str, str] | None = None, least: float = 0.8) -> DataFrame:
    """One row per document and notice found: ``doc_id``, ``license``, ``containment`` and ``start``, the first word
    (from 0) of the window that contains most of it.

    ``notices`` maps names to texts of one word at least (default: ``NOTICES``).
    Repeated rows are one document; null and empty texts have no notice.  Other
    columns are not read.
    """
    notices = {name: notice_words(text) for name, text in (notices or NOTICES).items()}
    if not all(notices.values()):
        raise ValueError("a notice needs a word at least")
    spark = docs.sparkSession
    shingled = spark.createDataFrame(
        [(name, len(words), words) for name, words in notices.items()], "license string, span int, words array<string>",
    ).select("license", "span", _shingles(F.col("words"), F.col("span")).alias("template"))
    templates = shingled.select("*", F.posexplode(_bands(F.col("template"))).alias("band", "value"))
    telling: dict[int, set[str]] = {}
    for words in notices.values():
        telling.setdefault(len(words), set()).update(telling_words(words, least))

    can_match = F.col("text").rlike("(?i)" + "|".join(map(re.escape, sorted(set().union(*telling.values())))))

    def telling_windows(words: Column) -> Column:
        """All windows of a document with a telling word; the others are never made into rows."""
        return F.flatten(F.array(*[_windows(words, n, sorted(some)) for n, some in sorted(telling.items())]))

    windows = (docs.where(can_match).select("doc_id", F.inline(let(_words(F.col("text")), telling_windows)))
               .select("doc_id", "span", "start", _shingles(F.col("window"), F.col("span")).alias("shingles")).where(F.size("shingles") > 0))
    banded = windows.select("*", F.posexplode(_bands(F.col("shingles"))).alias("band", "value"))
    contained = F.size(F.array_intersect("template", "shingles")) / F.size("template")
    found = banded.join(F.broadcast(templates), ["span", "band", "value"]).select(  # as large as ``notices``
        "doc_id", "license", "span", "start", contained.alias("containment")).where(F.col("containment") >= least)
    best = F.max(F.struct("containment", (-F.col("start")).alias("start")))
    found = found.groupBy("doc_id", "license", "span").agg(best.alias("best")).select(
        "doc_id", "license", "span", F.col("best.containment").alias("containment"), (-F.col("best.start")).alias("start"))

    runs = {name: word_runs(words) for name, words in notices.items()}
    alike = [f"{a}\n{b}" for a in runs for b in runs if a != b and len(runs[a] & runs[b]) >= least * len(runs[a])]

    def outdone(one: Column) -> Column:
        """Whether a notice that has most of this one's shingles is contained better in the same place."""
        return F.exists("found", lambda other: F.concat_ws("\n", one["license"], other["license"]).isin(alike)
                        & (other["containment"] > one["containment"])
                        & (other["start"] < one["start"] + 2 * one["span"]) & (one["start"] < other["start"] + 2 * other["span"]))

    together = found.groupBy("doc_id").agg(  # as many as ``notices``
        F.collect_list(F.struct("license", "containment", "start", "span")).alias("found"))
    return together.select("doc_id", F.inline(F.filter("found", lambda one: ~outdone(one)))).drop("span")
