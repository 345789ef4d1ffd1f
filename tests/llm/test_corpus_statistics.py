"""Hard negatives, token alignment and source mixing against brute-force versions.  All rows are made up for the tests."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from dwell.llm import hard_negatives, source_mix, token_alignment
from dwell.llm.tables import settle
from dwell.llm.tokens import piece_model, tokenizer_file

VECTORS = "vec_id long, embedding array<float>, label int, score string, rank int"


@pytest.mark.parametrize("width, size", [(3, 10), (64, 300), (2000, 3000), (64, 10**6), (1, 2**26)])
def test_products_by_residues_are_exact(width, size):
    rng = np.random.default_rng(1)
    a, b = (rng.integers(-size, size, (n, width)).astype(float) for n in (5, 9))
    assert (hard_negatives.exact_products(a, b) == a.astype(np.int64) @ b.astype(np.int64).T).all()


def test_too_large_scores_are_refused():
    with pytest.raises(ValueError):
        hard_negatives.exact_products(np.full((1, 2), 2.0**30), np.full((1, 2), 2.0**30))


def negatives_by_hand(rows, is_anchor):
    usable = [(i, [int(np.floor(256 * np.float64(np.float32(x)))) for x in v], label) for i, v, label, *_ in rows
              if None not in (i, v, label) and all(x is not None and np.isfinite(x) for x in v)]
    found = []
    for anchor, v, label in usable:
        if is_anchor(anchor):
            scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, w, other in usable if i != anchor)
            for positive, near, _ in [s for s in scored if s[2] == label][:5]:
                inside = [s for s in scored if s[2] != label and 50 * -positive <= 100 * -s[0] <= 95 * -positive]
                found += [(anchor, near, k + 1, i, -positive, -score) for k, (score, i, _) in enumerate(inside[:3])]
    return sorted(found)


def test_hard_negatives_match_every_pair(spark, monkeypatch):
    rng = random.Random(1)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(4)]
    rows = [(k, [round(x + rng.gauss(0, 0.4), 1) for x in rng.choice(centres)], rng.randrange(3), "x", 1) for k in range(400)]
    rows += [(1000, None, 1, "x", 1), (1010, [1.0] * 6, None, "x", 1), (1020, [float("nan")] * 6, 1, "x", 1), (1030, [None] * 6, 1, "x", 1),
             (None, [1.0] * 6, 1, "x", 1), (1040, [1.0, 2.0], 1, "x", 1), (1050, [], 1, "x", 1)]
    table = spark.createDataFrame(rows, VECTORS).repartition(3)
    expected = negatives_by_hand(rows, lambda i: i % 10 == 0)
    for block in (hard_negatives.BLOCK, 15):  # one block of anchors, and several
        monkeypatch.setattr(hard_negatives, "BLOCK", block)
        found = hard_negatives.hard_negatives(table, F.col("vec_id") % 10 == 0)
        assert sorted(tuple(r) for r in found.collect()) == expected and len(expected) > 100
    assert hard_negatives.hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0


TEXTS = ["", None, " ", "plain words, and more", "two  blanks \n\n and lines\r\n", "naïve café 中文 👍 ﬁ", "a ▁ b", "<s> <|endoftext|> <0x0A>",
         "plain words, and more", "tab\there (a) .com;\r\nx", "end " * 400]


def alignment_by_hand(text, a, b, names):
    """Links as ids with the groups as text, from the byte ranges of all tokens."""
    if not text:
        return [], ""
    byte_of = token_alignment._byte_of_character()
    ids_a = a.encode(" " + text, add_special_tokens=False).ids
    ids_b = b.encode(text)
    bytes_a = [bytes(byte_of[c] for c in a.id_to_token(i)) for i in ids_a]
    bytes_b = [bytes.fromhex(names[i][3:5]) if b.is_byte(i) else names[i].replace("▁", " ").encode() for i in ids_b]
    if not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
        return [], ""
    ranges = [[(sum(map(len, t[:k])), sum(map(len, t[:k + 1]))) for k in range(len(t))] for t in (bytes_a, bytes_b)]
    links = [(i, j) for i, (s, e) in zip(ids_a, ranges[0]) for j, (t, f) in zip(ids_b, ranges[1]) if s < f and t < e]
    cuts, groups, start = sorted({e for _, e in ranges[0]} & {e for _, e in ranges[1]}), [], 0
    for cut in cuts:
        groups.append("|".join(",".join(str(i) for i, (s, e) in zip(ids, r) if start <= s and e <= cut) for ids, r in zip((ids_a, ids_b), ranges)))
        start = cut
    return links, ";".join(groups)


@pytest.mark.parametrize("pairs, at_once", [(token_alignment.PAIRS, 1 << 20), (20, 100)])
def test_alignment_matches_byte_ranges(spark, monkeypatch, pairs, at_once):
    monkeypatch.setattr(token_alignment, "PAIRS", pairs)
    rng = random.Random(2)
    texts = TEXTS + ["".join(rng.choice([" ", "  ", "\n", "\r", "don't", "Été", "12", "(a", ")\r", "é", "ing", "!?"]) for _ in range(60)) for _ in range(30)]
    byte_tokenizer, model = tokenizer_file("byte_bpe_50k.json"), piece_model("piece_bpe_32k.model")
    a, b = Tokenizer.from_str(byte_tokenizer), SentencePieceProcessor(model_proto=model)
    a.encode_special_tokens = True
    expected = [alignment_by_hand(text, a, b, [b.id_to_piece(k) for k in range(b.vocab_size())]) for text in texts]
    count = Counter(link for links, _ in expected for link in links)
    best = {}
    for (_, j), n in count.items():
        best[j] = max(best.get(j, 0), n)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = settle(token_alignment.with_aligned_tokens(docs, byte_tokenizer, model).select("doc_id", "tokens.*"))
    weighed = {r.doc_id: r for r in token_alignment.with_link_weights(found).collect()}
    for k, (links, groups) in enumerate(expected):
        row = weighed[k]
        assert (row.groups, row.n_links) == (groups, len(links)), texts[k]
        assert row.n_groups == (groups.count(";") + 1 if groups else 0)
        assert row.count_sum == sum(count[x] for x in links)
        assert row.n_best == sum(count[x] == best[x[1]] for x in links)
    assert token_alignment.with_link_weights(found.limit(0)).count() == 0


def test_long_texts_are_aligned_in_parts():
    tokens = token_alignment.TokenPairs(tokenizer_file("byte_bpe_50k.json"), piece_model("piece_bpe_32k.model"))
    text = "some words, here.\n" * 500
    whole = token_alignment._aligned(text, tokens)
    token_alignment.AT_ONCE, at_once = 100, token_alignment.AT_ONCE
    try:
        parted = token_alignment._aligned(text, tokens)
    finally:
        token_alignment.AT_ONCE = at_once
    assert whole[:5] == parted[:5] and all((x == y).all() for x, y in zip(whole[5:], parted[5:]))


def test_budget_is_met_as_nearly_as_any_choice_allows():
    rng = random.Random(3)
    for _ in range(2000):
        counts = {rng.randint(1, 15): rng.randint(1, 3) for _ in range(rng.randint(1, 4))}
        budget = rng.randint(1, sum(k * n for k, n in counts.items()))
        sums = {sum(k * n for k, n in zip(counts, ns)) for ns in itertools.product(*[range(n + 1) for n in counts.values()])}
        taken = source_mix.fit_budget(counts, budget)
        assert all(0 < n <= counts[k] for k, n in taken.items())
        assert abs(sum(k * n for k, n in taken.items()) - budget) == min(abs(s - budget) for s in sums)


def test_large_budgets_are_met_from_few_lengths():
    lengths = np.array([70_000, 50_001, 3, 1_000_000])
    counts = np.array([10**9, 7, 1000, 3])
    budget = 12_345_678_901_234
    taken = source_mix.choose(lengths, counts, budget)
    assert (0 <= taken).all() and (taken <= counts).all()
    assert abs(int((lengths * taken).sum()) - budget) <= 1


def test_mixture_meets_targets_and_repeats(spark, monkeypatch):
    monkeypatch.setattr(source_mix, "GROUP", 5)
    rng = random.Random(4)
    rows = [(k, "w " * rng.randint(0, 20), rng.choice(["a", "b", "b", "b", "c", None]), 1) for k in range(400)]
    rows += [(1, None, "a", 1), (1, None, "a", 1), (None, "\t x\n y", "tiny", 1), (500, "", "empty", 1), (501, "same text", "c", 1), (501, "same text", "c", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int").repartition(3)
    mixed = source_mix.mix_sources(docs, (1, 2, 3))
    found = [tuple(r) for r in mixed.collect()]
    assert Counter((i, size) for i, size, *_ in found) == Counter((i, len((t or "").split())) for i, t, *_ in rows)
    sizes = Counter()
    for _, text, source, _ in rows:
        sizes[source] += len((text or "").split())
    order, total = ["a", "b", "c", "empty", "tiny", None], sum(sizes.values())
    weight, capped = dict(zip(order, itertools.cycle((1, 2, 3)))), set()
    while True:
        share = (total - sum(3 * sizes[s] for s in capped)) / sum(w for s, w in weight.items() if s not in capped)
        over = {s for s in order if s not in capped and share * weight[s] > 3 * sizes[s]}
        if not over:
            break
        capped |= over
    targets = {s: 3 * sizes[s] if s in capped else share * weight[s] for s in order}
    taken = Counter()
    for _, size, source_size, target, n in found:
        source = next(s for s in order if sizes[s] == source_size and abs(targets[s] - target) < 1e-6)
        assert n in {0, size, 2 * size, 3 * size}
        taken[source] += n
    assert all(abs(taken[s] - targets[s]) <= 1 for s in order)
    again = source_mix.mix_sources(docs.repartition(5), (1, 2, 3)).collect()
    assert Counter(tuple(r) for r in again) == Counter(found)
    assert source_mix.mix_sources(docs.limit(0), (1, 2, 3)).count() == 0
