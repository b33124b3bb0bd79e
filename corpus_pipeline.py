"""Whole corpus pipeline: quality, near-duplicates, benchmark passages, secrets, token ids.

Each stage takes the session, the documents that the stage before kept, and the tables' folder.
``run`` writes every stage's result as Parquet in the shared folder and reads it again for the
next one, so a lost executor never repeats earlier stages.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from puckline.llm import benchmark_suffixes, bpe, credentials, order_minhash, quality_crf
from puckline.llm.jobs import RANK_FILE, corpus_table
from puckline.session import run_dir


# Whole documents pass through Python in the first stages, so few of them travel at once.
ROWS_AT_ONCE = 1000


def few_rows_at_once(spark: SparkSession) -> None:
    """Bound the memory of Python tasks, for this session from now on."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_AT_ONCE))


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules or are mostly boilerplate.

    NULL and empty texts fail them.
    """
    few_rows_at_once(spark)
    model = quality_crf.learn_line_model(corpus_table(spark, sf_dir, "documents"),
                                         corpus_table(spark, sf_dir, "labels"))
    return quality_crf.keep_good_documents(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group; texts without words are left alone."""
    few_rows_at_once(spark)
    return order_minhash.keep_one_of_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark; NULL and empty texts stay."""
    return benchmark_suffixes.remove_contaminated(docs, corpus_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark; NULL and empty texts stay as they are."""
    return credentials.redact_credentials(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, checked by decoding them again; NULL and empty texts have none."""
    vocabulary = bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    decoded = bpe.decode_ids(bpe.encode_texts(docs, vocabulary), vocabulary)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids",
                          F.sha2("decoded", 256).alias("text_sha256"))


STAGES = [
    ("quality rules", keep_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_contaminated),
    ("secrets", redact_secrets),
    ("token ids", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table of documents and return the last one's result."""
    docs = corpus_table(spark, sf_dir, "documents")
    folder = run_dir(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
