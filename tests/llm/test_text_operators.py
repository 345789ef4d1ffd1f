"""Text operators against brute-force versions, round trips and held-out accuracy.

All texts here are made up for the tests.
"""

import io
import itertools
import os
import random
import re
import tempfile
import time

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dwell.llm import benchmark_search, components, containment_sketch, disclosure, jobs, language_mix, license_scan, line_dedup
from dwell.llm import packing, simhash_groups, token_frames, toxic_spans
from dwell.llm.tables import stored
from dwell.llm.tokens import Encoder, tokenizer_file

DOCS = "doc_id long, text string, language string, matches int, fingerprint string"
ODD = [(1, None, "x", 1, "y"), (2, "", None, None, None), (3, " \n\t", "x", 1, "y"), (None, "one two three four five six", "x", 1, "y"),
       (4, "same words in both of these rows", "x", 1, "y"), (4, "same words in both of these rows", "x", 1, "y"),
       (5, "long " * 30_000 + "end", "x", 1, "y")]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def words(rng, n, vocabulary=30):
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_known_words_give_the_ids_of_whole_texts(name):
    contents = tokenizer_file(name)
    whole = Tokenizer.from_str(contents)
    whole.encode_special_tokens = True
    odd_spaces = [f"a{chr(c)}b {chr(c)} c{chr(c)}{chr(c)} d" for c in (*range(0x21), 0x7F, 0x85, 0xA0, 0x1680, 0x180E, *range(0x2000, 0x2010), 0x2028, 0x202F, 0x3000, 0xFEFF)]
    rng = random.Random(1)
    mixed = ["".join(rng.choice([" ", "  ", "\n", "\t", "don't", "Été", "12", "<|endoftext|>", "é", "é", "!?"]) for _ in range(40)) for _ in range(200)]
    texts = ["", " ", *odd_spaces, *mixed]
    encoder = Encoder(contents)
    for text in texts:
        assert list(memoryview(encoder.encode(text)).cast("I")) == whole.encode(text, add_special_tokens=False).ids, repr(text)


def test_closest_fill_matches_every_combination():
    rng = random.Random(2)
    for _ in range(200):
        room = rng.randint(1, 40)
        pieces = [rng.randint(1, 20) for _ in range(rng.randint(0, 9))]
        counts = {x: pieces.count(x) for x in pieces}
        sums = {0}
        for x in pieces:
            sums |= {s + x for s in sums if s + x <= room}
        taken = packing.closest_fill(counts, room)
        assert sum(x * n for x, n in taken.items()) == max(sums)
        assert all(0 < n <= counts[x] for x, n in taken.items())


def test_waiting_pieces_never_exceed_the_buffer():
    packer, sizes = packing.Packer(100, 0), []
    for k in range(5000):  # no two pieces fill a window
        list(packer.add(k, bytes(4 * 60)))
        if packer.tokens >= 1000:
            sizes += [sum(row[2] for row in rows) for _, rows in itertools.groupby(packer.fill(keep=500), key=lambda row: row[5])]
            assert packer.tokens <= 500
    assert len(sizes) > 2900 and set(sizes) == {100}


def test_packed_pieces_hold_every_id_once(spark, odd, empty):
    contents = tokenizer_file("byte_bpe_50k.json")
    rng = random.Random(3)
    extra = spark.createDataFrame([(10 + k, " ".join(words(rng, rng.randint(0, 90))), "x", 1, "y") for k in range(60)], DOCS)
    docs = odd.unionAll(extra)
    rows = packing.pack_documents(docs, contents, end_id=1, capacity=256).collect()
    encoder = Encoder(contents)
    ids = lambda pieces: b"".join(p.ids for p in sorted(pieces, key=lambda p: p.start))
    for doc_id, text, *_ in extra.collect():
        assert ids([r for r in rows if r.doc_id == doc_id]) == encoder.encode(text) + b"\1\0\0\0"
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append(r)
    for pieces in sequences.values():
        pieces.sort(key=lambda p: p.offset)
        assert [p.offset for p in pieces] == [sum(q.length for q in pieces[:k]) for k in range(len(pieces))]
        assert sum(p.length for p in pieces) <= 256
    short = [s for s in sequences.values() if sum(p.length for p in s) < 256]
    assert len(short) <= docs.rdd.getNumPartitions()
    assert packing.pack_documents(empty, contents, end_id=1).count() == 0


def test_token_files_round_trip(spark, odd, empty):
    contents, folder = tokenizer_file("word_bpe_49k.json"), tempfile.mkdtemp()
    token_frames.write_frames(odd, contents, 2, f"{folder}/ids")
    rows = token_frames.read_frames(spark, f"{folder}/ids").orderBy("start").collect()
    assert [r.doc_id for r in rows] == [None, 1, 2, 3, 4, 4, 5]
    encoder, start = Encoder(contents), 0
    texts = {doc_id: text or "" for doc_id, text, *_ in ODD}
    for r in rows:
        assert r.ids == encoder.encode(texts[r.doc_id]) + b"\2\0\0\0" and r.start == start
        start += len(r.ids) // 4
    token_frames.write_frames(empty, contents, 2, f"{folder}/none")
    assert token_frames.read_frames(spark, f"{folder}/none").count() == 0


def test_damaged_frames_are_noticed():
    file = io.BytesIO()
    writer = token_frames.FrameWriter(file)
    for k in range(3):
        writer.add(k, bytes([k, 0, 0, 0]) * 50)
    writer.finish()
    data = bytearray(file.getvalue())
    data[int(token_frames.FrameReader(io.BytesIO(data)).at[1]) + 8] ^= 0xFF
    reader = token_frames.FrameReader(io.BytesIO(data))
    assert reader.ids(0) == bytes(200) and reader.ids(2) == bytes([2, 0, 0, 0]) * 50
    with pytest.raises(token_frames.DamagedFrame):
        reader.ids(1)


def test_benchmark_words_match_a_plain_search(spark, odd, empty):
    rng = random.Random(4)
    items = [(str(k), " ".join(words(rng, rng.choice([1, 4, 9, 10, 15]), 4))) for k in range(12)] + [("none", ""), ("null", None)]
    tables = benchmark_search.Benchmark(items)
    for _ in range(300):
        text = words(rng, rng.randint(0, 60), 4)
        hit, found = set(), set()
        for item, pattern in items:
            pattern = (pattern or "").split()
            size = min(10, len(pattern))
            for k in range(len(text) - size + 1) if size else ():
                if any(text[k:k + size] == pattern[j:j + size] for j in range(len(pattern) - size + 1)):
                    hit.update(range(k, k + size))
                    found.add(item)
        n, stretches, got = tables.search(" ".join(text).upper())
        assert (n, {w for a, b in stretches for w in range(a, b)}, got) == (len(text), hit, found)
    benchmark = spark.createDataFrame([(1, "three four five"), (1, "three four five"), (None, None)], "item_id long, text string")
    got = benchmark_search.find_items(odd, benchmark, "found").where("size(found.items) > 0").collect()
    assert [(r.doc_id, r.found["items"], r.matches) for r in got] == [(None, ["1"], 1)]
    assert benchmark_search.without_contaminated(odd, benchmark).columns == odd.columns
    assert benchmark_search.find_items(empty, benchmark.limit(0)).count() == 0


def test_masks_cover_every_pair_within_the_radius():
    rng, masks = random.Random(5), simhash_groups.covering_masks(4)
    assert len(masks) == 31
    for _ in range(5000):
        difference = sum(1 << p for p in rng.sample(range(64), rng.randint(0, 4)))
        assert any(mask & difference == 0 for mask in masks)


def test_fingerprint_groups_match_all_pairs(spark, odd, empty, monkeypatch):
    monkeypatch.setattr(simhash_groups, "BLOCK", 8)  # buckets of several blocks
    rng, values = random.Random(6), []
    for _ in range(12):
        value = rng.getrandbits(64)
        for _ in range(30):
            values.append(value)
            for p in rng.sample(range(64), rng.randint(0, 4)):
                value ^= 1 << p
    root = list(range(len(values)))
    for i in range(len(values)):
        for j in range(i):
            if (values[i] ^ values[j]).bit_count() <= 4 and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    rows = spark.createDataFrame([(k, simhash_groups._signed(v)) for k, v in enumerate(values)], "doc_id long, fingerprint long")
    assert {r.doc_id: r.component_id for r in simhash_groups.group_fingerprints(rows, 4).collect()} == dict(enumerate(root))
    groups = simhash_groups.near_groups(odd).collect()
    assert {(r.doc_id, r.component_id) for r in groups if r.doc_id in (1, 2, 3)} == {(1, 1), (2, 1), (3, 1)}
    assert sorted(r.doc_id or 0 for r in simhash_groups.one_of_each(odd).collect()) == [0, 1, 4, 5]
    assert simhash_groups.near_groups(empty).count() == 0


def edits_by_definition(a, b):
    row = list(range(len(b) + 1))
    for k, x in enumerate(a, 1):
        before, row = row, [k]
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def are_close(a, b):
    most = max(len(a), len(b)) // 5
    return abs(len(a) - len(b)) <= most and edits_by_definition(a, b) <= most


def test_edits_match_their_definition():
    rng = random.Random(12)
    for _ in range(3000):
        a, b = (words(rng, rng.randint(0, 12), 4) for _ in range(2))
        assert line_dedup.edits(a, b) == edits_by_definition(a, b)
        assert line_dedup.close(a, b) == are_close(a, b)


def test_long_lines_with_several_edits_are_removed(spark):
    rng, docs, seen, expected = random.Random(13), [], [], {}
    base = [words(rng, n, 300) for n in (8, 9, 10, 11, 12, 15, 16, 20, 25, 40, 100)]
    for k in range(250):
        line = list(rng.choice(base))
        for _ in range(rng.randint(0, len(line) // 4 + 1)):
            at = rng.randrange(len(line))
            line[at:at + rng.randint(0, 1)] = words(rng, rng.randint(0, 1), 300)
        expected[k] = [0] if any(are_close(line, other) for other in seen) else []
        seen.append(line)
        docs.append((k, " ".join(line)))
    got = line_dedup.without_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string"), removed="removed").collect()
    assert {r.doc_id: r.removed for r in got} == expected and 50 < sum(map(len, expected.values())) < 240


def test_one_edit_changes_two_bits_of_a_sketch_at_most():
    rng = random.Random(14)
    for _ in range(300):
        a, b = (list(map(str.encode, words(rng, rng.randint(1, 60), rng.choice([2, 20, 500])))) for _ in range(2))
        b = rng.choice([b, a[:rng.randint(0, len(a))] + b[:3]])
        one, two = line_dedup.sketches([a, b])
        assert sum((int(x ^ y) & (1 << 64) - 1).bit_count() for x, y in zip(one, two)) + abs(len(a) - len(b)) <= 2 * line_dedup.edits(a, b)


@pytest.mark.parametrize("own, removed", [((9, 20), 0), ((1, 4), 300)])
def test_lines_with_a_common_passage_are_not_all_compared(spark, monkeypatch, own, removed):
    rng, compared, verified = random.Random(15), [], line_dedup._verified
    passage = words(rng, 20, 10_000)
    docs = [(k, " ".join(words(rng, rng.randint(*own), 10_000_000) + passage)) for k in range(400)]
    monkeypatch.setattr(line_dedup, "_verified", lambda lines, pairs: compared.append(pairs.count()) or verified(lines, pairs))
    got = line_dedup.without_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string"), removed="removed")
    assert got.where(F.size("removed") > 0).count() >= removed and sum(compared) < 10 * len(docs)


def test_removed_lines_match_all_pairs(spark, odd, empty):
    rng = random.Random(7)
    base, docs, seen, expected = [words(rng, rng.randint(3, 14), 40) for _ in range(30)], [], [], {}
    for k in range(120):
        lines = []
        for _ in range(rng.randint(0, 5)):
            line = list(rng.choice(base))
            for _ in range(rng.choice([0, 0, 1, 1, 2])):
                at = rng.randrange(len(line))
                line[at:at + rng.randint(0, 1)] = words(rng, rng.randint(0, 1), 40)
            lines.append(line or ["w"])
        expected[k] = []
        for number, line in enumerate(lines):
            if any(line == other or min(len(line), len(other)) >= 5 and are_close(line, other) for other in seen):
                expected[k].append(number)
            seen.append(line)
        docs.append((k, "\n".join("  ".join(line) for line in lines), "x", 1, "y"))
    got = line_dedup.without_repeated_lines(spark.createDataFrame(docs, DOCS), removed="removed").collect()
    assert {r.doc_id: r.removed for r in got} == expected and any(expected.values())
    assert sorted(map(str, line_dedup.without_repeated_lines(odd).collect())) == sorted(map(str, odd.collect()))
    assert line_dedup.without_repeated_lines(empty).count() == 0


def test_short_lines_go_only_as_exact_copies(spark):
    unspaced = "今日は天気がいいので公園を散歩しました。"
    docs = [(1, f"All rights reserved.\n\n{unspaced}"), (2, f"all  rights reserved.\n\n{unspaced}\nNo rights reserved.")]
    got = line_dedup.without_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in got} == {1: docs[0][1], 2: "\nNo rights reserved."}


def entities_by_definition(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m[0].split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and disclosure.passes_luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
    }
    return [(kind, *m.span()) for kind, (pattern, ok) in rules.items() for m in re.finditer(pattern, text) if ok(m)]


def test_entities_match_their_definition(spark, odd, empty):
    rng = random.Random(8)
    for _ in range(20_000):
        text = "".join(rng.choice("a1.@-+ (2_é") for _ in range(rng.randint(0, 40)))
        assert disclosure.entities(text) == entities_by_definition(text), text
    assert disclosure.entities("card 4111 1111 1111 1111") == [("card", 5, 24)] == entities_by_definition("card 4111 1111 1111 1111")
    nothing = spark.createDataFrame([], "term string, disclosure double")
    assert disclosure.with_private_spans(odd, nothing).where("size(private) > 0").count() == 0
    assert disclosure.with_private_spans(empty, disclosure.disclosing_terms(empty)).count() == 0


def test_terms_that_give_an_entity_away_are_removed(spark):
    rng = random.Random(9)
    texts = [f"{' '.join(words(rng, 3))} zanzibarian the x@y.test {rng.choice('abc')}{k}" for k in range(6)] + ["the other"] * 40
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    terms = disclosure.disclosing_terms(docs)
    assert [r.term for r in terms.collect()] == ["zanzibarian"]
    found = disclosure.with_private_spans(docs, terms).withColumn("text", disclosure.sanitised(F.col("text"), F.col("private")))
    first = found.orderBy("doc_id").first()
    assert "zanzibarian" not in first.text and "the [email] " in first.text


def test_surroundings_in_one_document_count_each(spark):
    rng = random.Random(14)
    text = " ".join(f"{' '.join(''.join(rng.choices('abcdefgh', k=6)) for _ in range(12))} zanzibarian the x@y.test {k}" for k in range(6))
    docs = spark.createDataFrame(list(enumerate([text] + ["the other"] * 40)), "doc_id long, text string")
    assert {r.term: r.disclosure for r in disclosure.disclosing_terms(docs).collect()} == {"zanzibarian": pytest.approx(1.0)}


def test_spans_do_not_depend_on_the_number_of_passes(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "delta alpha x@y.test echo beta gamma alpha delta beta echo")], "doc_id long, text string")
    terms = spark.createDataFrame([(t,) for t in ("alpha", "beta", "gamma", "delta", "echo")], "term string")
    once = disclosure.with_private_spans(docs, terms).first().private
    monkeypatch.setattr(disclosure, "PASS_TERMS", 1)
    assert disclosure.with_private_spans(docs, terms).first().private == once and len(once) == 10


def test_sketches_estimate_shared_shingles(spark, odd, empty):
    rng = random.Random(10)
    long = words(rng, 4000, 10**6)
    rows = [(" ".join(long), " ".join(long[:1000])), ("a b c", "a b c"), ("a b c", "a b d"), ("", None)]
    a, b = (containment_sketch.sketch(containment_sketch.shingle_hashes(F.col(c))) for c in "ab")
    pairs = spark.createDataFrame(rows, "a string, b string").select(a.alias("a"), b.alias("b")).select(
        containment_sketch.likeness(F.col("a"), F.col("b")), containment_sketch.containment(F.col("b"), F.col("a")),
        containment_sketch.fingerprint(containment_sketch.merged(F.col("a"), F.col("b"))) == containment_sketch.fingerprint(F.col("a"))).collect()
    assert abs(pairs[0][0] - 0.25) < 0.06 and pairs[0][1] == 1.0 and pairs[0][2]
    assert [tuple(p)[:2] for p in pairs[1:]] == [(1.0, 1.0), (0.0, 0.0), (1.0, 1.0)]
    for docs, n in ((odd, len(ODD)), (empty, 0)):
        assert len(docs.select(containment_sketch.sketch(containment_sketch.shingle_hashes(F.col("text")))).collect()) == n


def test_licence_notices_are_found(spark, odd, empty):
    rng = random.Random(11)
    docs, expected = [], set()
    for k, (name, notice) in enumerate(license_scan.NOTICES.items()):
        docs.append((k, " ".join([*words(rng, rng.randint(0, 80)), notice.upper(), *words(rng, rng.randint(0, 80))])))
        expected.add((k, name))
    docs.append((99, "a license is not a notice, and released work under the sun is not either"))
    got = {(r.doc_id, r.license) for r in license_scan.find_licenses(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert expected <= got and all(k != 99 for k, _ in got)
    gnu = {(k, name) for k, name in got if "GPL" in name and "or-later" in name}
    assert gnu == {(k, name) for k, name in expected if "GPL" in name and "or-later" in name}
    short = spark.createDataFrame([(1, "(c) Someone. All rights reserved."), (2, "all rights are reserved"), (3, "reserved")], "doc_id long, text string")
    assert [(r.doc_id, r.license) for r in license_scan.find_licenses(short).collect()] == [(1, "All rights reserved")]
    assert license_scan.find_licenses(odd).count() == 0 and license_scan.find_licenses(empty).count() == 0


def test_held_out_accuracy(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    documents = spark.read.parquet(f"{root}/documents.parquet")
    languages = jobs.document_languages(spark, root).where("held_out").join(documents.select("doc_id", "lang"), "doc_id")
    assert languages.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98
    labels = spark.read.parquet(f"{root}/labels.parquet")
    rows = jobs.toxicity_scores(spark, root).where("held_out").join(labels, "doc_id").select("toxic", "predicted").collect()
    clean = [r.predicted for r in rows if r.toxic == 0]
    toxic = [r.predicted for r in rows if r.toxic == 1]
    assert sum(clean) / len(clean) < 0.02 and sum(toxic) / len(toxic) > 0.5


def test_a_text_can_have_any_number_of_languages(spark):
    samples = {name: f"{a}{b}{a} {b}{a}{b} {a}{a}{b} " * 30 for name, a, b in ("uab", "vcd", "wef", "xgh", "yij", "zkl")}
    model = language_mix.learn_languages(spark.createDataFrame([(t, n) for n, t in samples.items()], "text string, lang string"))
    assert {lang for lang, _ in model.mixtures(["".join(samples.values())])[0]} == set(samples)


def test_models_and_odd_rows(spark, odd, empty):
    labelled = spark.createDataFrame([("the cat and the dog", "en"), ("le chat et le chien", "fr"), (None, "en"), ("x", None)], "text string, lang string")
    model = language_mix.learn_languages(labelled)
    got = {r.doc_id: r.found.lang for r in language_mix.with_languages(odd, model, "found").collect()}
    assert got[1] == got[2] == got[3] == "und" and got[4] in ("en", "fr")
    mixed = model.mixtures(["the cat and the dog " * 9 + "le chat et le chien " * 6])[0]
    assert [lang for lang, _ in mixed] == ["en", "fr"]
    assert language_mix.with_languages(empty, language_mix.learn_languages(labelled.limit(0))).count() == 0
    toxic = toxic_spans.fit_toxicity(["you are a fool " * 3, "you are a friend " * 3] * 20, [1, 0] * 20)
    rows = toxic_spans.with_toxicity(spark.createDataFrame([(1, "What a FOOL."), (2, "a friend"), (3, None)], "doc_id int, text string"), toxic).collect()
    assert [(s.start, s.end) for s in rows[0].toxicity.spans] == [(7, 11)] and rows[0].toxicity.score > rows[1].toxicity.score
    assert 0 <= rows[2].toxicity.score <= 1 and toxic_spans.with_toxicity(empty, toxic).count() == 0


def test_extra_columns_of_any_name_and_type_are_kept(spark):
    text = "one two three four five six seven eight"
    docs = spark.createDataFrame([(1, text, 7, "x", {"k": 1}), (1, text, 7, "x", {"k": 1}), (2, text, 8, "y", None)],
                                 "doc_id long, text string, gone_doc int, `a.b` string, `map` map<string, int>")
    cut = line_dedup.without_repeated_lines(docs)
    assert cut.columns == docs.columns
    assert sorted((r.doc_id, r.text, r.gone_doc, r["a.b"]) for r in cut.collect()) == [(1, text, 7, "x")] * 2 + [(2, "", 8, "y")]
    assert [tuple(r) for r in simhash_groups.one_of_each(docs).collect()] == [(1, text, 7, "x", {"k": 1})]


def test_growing_tables_do_not_pass_through_the_driver(spark):
    """However small the estimates of their sizes, the tables that groups are made of are not broadcast."""
    links = spark.createDataFrame([(1, 2), (2, 3)], "a long, b long")
    prints = spark.createDataFrame([(1,), (3,), (1 << 40,)], "fingerprint long")
    for made in (components._round(links), simhash_groups.near_links(prints, 4)):
        assert "Broadcast" not in made._jdf.queryExecution().executedPlan().toString()


def test_intermediate_tables_leave_no_shuffle_files(spark):
    def files():
        return spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().size()

    before = files()
    stored(spark.range(1000).groupBy((F.col("id") % 100).alias("k")).count(), "test")
    for _ in range(50):  # they are removed in the background
        if files() <= before:
            break
        time.sleep(0.1)
    assert files() <= before
