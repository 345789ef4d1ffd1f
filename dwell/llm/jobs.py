"""Jobs over the text tables: each applies one operator to a whole table of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_folder
from . import benchmark_search, disclosure, language_mix, license_scan, line_dedup, packing, simhash_groups, token_frames
from . import hard_negatives, source_mix, token_alignment, toxic_spans
from .tables import fold, read, stored
from .tokens import piece_model, tokenizer_file


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Places of all documents' pieces in training sequences of 2048 tokens, with a checksum of each piece's ids."""
    pieces = packing.pack_documents(read(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"), end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Main language of every document; a quarter of the documents is held out from learning."""
    docs = read(spark, root, "documents")
    held_out = fold("doc_id", 4) == 2
    model = language_mix.learn_languages(docs.where(~held_out))
    found = language_mix.with_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"),
                        F.col("language.score").alias("score"), F.col("language.languages").alias("languages"),
                        F.col("language.shares").alias("shares"))


def private_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document, counted by kind, and the spans to generalise, disclosing terms included."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    found = disclosure.with_private_spans(docs, disclosure.disclosing_terms(docs))
    base = F.filter("private", lambda s: s["kind"] != disclosure.TERM)

    def listed(spans: F.Column) -> F.Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> F.Column:
        return F.size(F.filter("private", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, disclosure.KINDS), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("private")).alias("spans"))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Which documents hold passages of the benchmark, and how many of their words lie in such passages."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    found = benchmark_search.find_items(docs, read(spark, root, "benchmark")).select("doc_id", "matches.*")
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, h: n + h["end"] - h["start"])
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"))


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """All documents without lines that an earlier document or line has, exactly or but for a fifth of the words."""
    found = line_dedup.without_repeated_lines(read(spark, root, "documents").select("doc_id", "text"), removed="removed_lines")
    return found.select("doc_id", "text", "removed_lines", F.size("removed_lines").cast("long").alias("n_removed"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest id of its group of near copies."""
    groups = simhash_groups.near_groups(read(spark, root, "documents"), radius=4, shingle_words=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document with the offending spans; a third of the labels is held out from learning."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    held_out = fold("doc_id", 3) == 1
    model = toxic_spans.learn_toxicity(docs, read(spark, root, "labels").where(~held_out))
    found = toxic_spans.with_toxicity(docs, model).select("doc_id", "toxicity.*")
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "spans")


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices found in documents, one row per document and notice."""
    return license_scan.find_licenses(read(spark, root, "documents"))


def stored_token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Writes all documents' token ids to a new dataset of zstandard frames and reads them back.

    The dataset lies in a new folder under ``spark.checkpoint.dir``.
    """
    folder = scratch_folder(spark, "token-ids")
    token_frames.write_frames(read(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"), end_id=2, folder=folder)
    ids = token_frames.read_frames(spark, folder)
    return ids.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def mined_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives for every fiftieth embedding and each of its five best positives."""
    return hard_negatives.hard_negatives(read(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers overlap in every document, and how usual its pairs of tokens are in the corpus."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    found = token_alignment.with_aligned_tokens(docs, tokenizer_file("byte_bpe_50k.json"), piece_model("piece_bpe_32k.model")).select(
        "doc_id", "tokens.*")
    sealed = found.withColumn("groups_sha256", F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")).drop("groups")
    weighed = token_alignment.with_link_weights(stored(sealed, "aligned-tokens"))
    return weighed.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mixture of all sources takes that weighs them 1, 2 and 3 in turn."""
    return source_mix.mix_sources(read(spark, root, "documents"), weights=(1, 2, 3), most_repeats=3)
