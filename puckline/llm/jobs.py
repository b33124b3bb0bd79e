"""Corpus jobs: each applies one operator to a stored table and returns its summary columns.

Every job takes the session and the folder of the tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from puckline.llm import (benchmark_suffixes, bpe, compression_toxicity, credentials,
                          order_minhash, periodic_runs, phrase_automata, quality_crf,
                          slot_sharding, source_mixing, suffix_index, warc_bundles)
from puckline.session import materialize, run_dir

RANK_FILE = "byte_bpe_50k.tiktoken"
SHARDS = 16
SOURCE_WEIGHTS = (5, 2, 1)


def corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def token_digests(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document, decode it again, and return digests of the ids and the bytes."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    vocabulary = bpe.read_vocabulary(os.path.join(folder, RANK_FILE))
    ids = bpe.encode_texts(corpus_table(spark, tables_dir, "documents"), vocabulary)
    return bpe.decode_ids(ids, vocabulary).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every document by plain rules and by the share of its words in content lines."""
    docs = corpus_table(spark, tables_dir, "documents")
    model = quality_crf.learn_line_model(docs, corpus_table(spark, tables_dir, "labels"))
    return quality_crf.judge_quality(docs, model).select(
        "doc_id", *quality_crf.COUNTS, "base_failed", "kept", "content_share")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Give every document the id of its near-duplicate group."""
    docs = corpus_table(spark, tables_dir, "documents")
    return order_minhash.group_near_duplicates(docs).select("doc_id", "group_id", "group_size")


def repeated_bytes_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove every 200-byte string that occurs more than once in the corpus."""
    docs = corpus_table(spark, tables_dir, "documents")
    return suffix_index.remove_long_repeats(docs).drop("kept")


def shard_assignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deal all documents into shards of near-equal size by a stored slot map."""
    sized = materialize(slot_sharding.sized_documents(corpus_table(spark, tables_dir, "documents")))
    used = slot_sharding.slot_bytes(sized)
    path = slot_sharding.write_slot_map(spark, run_dir(spark, "slot-map"), 1,
                                        slot_sharding.balance(used, SHARDS), used)
    placed = slot_sharding.place_documents(sized, spark.read.schema(
        slot_sharding.MAP_SCHEMA).parquet(path))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         F.col("position").alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
                         "virtual_slot")


def credential_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find secrets in every document: counts, and all spans as text."""
    found = credentials.find_credentials(corpus_table(spark, tables_dir, "documents"))

    def count(kind):
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    def written(spans):
        return F.array_join(F.transform(
            spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")

    strong = F.filter("spans", lambda s: s.kind.isin(*credentials.STRONG))
    return found.select("doc_id", *map(count, credentials.STRONG),
                        F.sha2(written(strong), 256).alias("base_sha256"),
                        written(F.col("spans")).alias("spans"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for toxicity with a model learned from the labels."""
    docs = corpus_table(spark, tables_dir, "documents")
    model = compression_toxicity.learn_toxicity(docs, corpus_table(spark, tables_dir, "labels"))
    return compression_toxicity.score_toxicity(docs, model).select(
        "doc_id", compression_toxicity.held_out("doc_id").alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def recurring_passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove every passage of 35 words that occurs more than once in the corpus."""
    docs = corpus_table(spark, tables_dir, "documents")
    return phrase_automata.remove_recurring_passages(docs).drop("kept")


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the words of every document that stand in benchmark passages."""
    return benchmark_suffixes.summarise_matches(benchmark_suffixes.find_benchmark_matches(
        corpus_table(spark, tables_dir, "documents"), corpus_table(spark, tables_dir, "benchmark")))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as WARC bundles and read them back."""
    folder = run_dir(spark, "warc")
    marked = warc_bundles.mark_revisits(corpus_table(spark, tables_dir, "pages"))
    warc_bundles.write_bundles(marked, f"{folder}/bundles").write.parquet(f"{folder}/index")
    return warc_bundles.read_bundles(spark.read.parquet(f"{folder}/index"))


def run_digests(docs: DataFrame) -> DataFrame:
    """Longest periodic run of every document, and digests of all its runs and of the words left.

    Of runs of one length the earliest counts, then that of the smallest period. Without a run the
    longest one's columns are NULL.
    """
    found = periodic_runs.collapse_runs(docs)
    longest = F.array_min(F.transform("runs", lambda r: F.struct(
        (-r.length).alias("order"), r.start.alias("start"), r.period.alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(
        ",", *[r[c].cast("string") for c in ("start", "length", "period")]), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("longest.start").alias("start"),
        (-F.col("longest.order")).alias("length"), F.col("longest.period").alias("period"),
        F.expr("-1000 * longest.order div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document enter a mix of all sources by weight."""
    measured = materialize(source_mixing.measured_documents(
        corpus_table(spark, tables_dir, "documents")))
    weighted = source_mixing.cycled_weights(source_mixing.source_sizes(measured), SOURCE_WEIGHTS)
    plan = source_mixing.mixing_plan(measured, source_mixing.source_targets(weighted))
    return source_mixing.planned_documents(measured, plan).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
        "source", "copies")
