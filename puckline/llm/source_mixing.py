"""Mixing of sources to target weights: how often each document of a source enters the mix.

Every source gets a share of all words by its weight, but no more than ``MAX_COPIES`` times what
it has. Its repetition rate is that target over its size. A document is taken floor(rate) times,
and once more with a probability equal to the rest, drawn from a hash of its id and text, so a
rerun takes the same documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from puckline.session import run_dir

MAX_COPIES = 3
# One long document can throw a small source off its target. So each source draws with several
# seeds and keeps the draw that comes nearest.
SEEDS = 32
WORD = r"[^\x20\x09-\x0D]+"


def measured_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source``, ``size`` in words and ``ticket``, a hash to draw with.

    Words are separated by ASCII white space. A NULL text has none. Repeated rows have the same
    ticket and are taken equally often.
    """
    return docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"),
                       F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                       F.xxhash64("doc_id", "text").alias("ticket"))


def source_sizes(measured: DataFrame) -> DataFrame:
    return measured.groupBy("source").agg(F.sum("size").alias("source_size"))


def cycled_weights(sizes: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Give the sources the weights in turn, in code point order, a NULL source last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sizes.withColumn("weight", F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int")))


def source_targets(weighted: DataFrame, max_copies: int = MAX_COPIES) -> DataFrame:
    """Add ``target``: words by weight, with what a full source cannot take dealt to the others.

    ``weighted`` has one small row for each source (``source_size``, a positive ``weight``). A
    source is full at ``max_copies`` times its size. Ordered by how early they fill up, the
    words left for one unit of weight rise with every full source and fall after the last, so
    their greatest value is the level that all sources share.
    """
    limit = F.col("source_size") * F.lit(float(max_copies))
    by_room = Window.orderBy(limit / F.col("weight"), F.col("source"))
    rest = by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = (F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0.0)))
    return (weighted.withColumn("level", left / F.sum("weight").over(rest))
            .withColumn("level", F.max("level").over(everything))
            .withColumn("target", F.least(limit, F.col("weight") * F.col("level"))).drop("level"))


def copies(rate: Column, ticket: Column, seed: Column) -> Column:
    """Whole repetitions, and one more with the probability of the fraction."""
    draw = F.shiftrightunsigned(F.xxhash64(ticket, seed), 11) / F.lit(float(1 << 53))
    return F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")


def mixing_plan(measured: DataFrame, targets: DataFrame) -> DataFrame:
    """Stored table of one row for each source: ``source_size``, ``target``, ``rate``, ``seed``.

    It is written to the shared folder, so that Spark knows its size before it joins documents
    to it: a small one is broadcast, a large one is not.
    """
    spark = measured.sparkSession
    folder = run_dir(spark, "mixing-plan")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets.withColumn("rate", rate).write.parquet(f"{folder}/targets")
    rates = spark.read.parquet(f"{folder}/targets")
    taken = [F.sum(F.col("size") * copies(F.col("rate"), F.col("ticket"), F.lit(seed))).alias(f"t{seed}")
             for seed in range(SEEDS)]
    drawn = join_plan(measured, rates).groupBy("source").agg(*taken)
    nearest = F.array_min(F.array(*[
        F.struct(F.abs(F.col(f"t{seed}") - F.col("target")).alias("miss"), F.lit(seed).alias("seed"))
        for seed in range(SEEDS)])).seed
    (join_plan(rates, drawn).withColumn("seed", nearest)
     .select("source", "source_size", "target", "rate", "seed").write.parquet(f"{folder}/plan"))
    return spark.read.parquet(f"{folder}/plan")


def join_plan(rows: DataFrame, by_source: DataFrame) -> DataFrame:
    """Add the columns of a table of sources; a NULL source matches a NULL source."""
    named = by_source.withColumnRenamed("source", "plan_source")
    return rows.join(named, F.col("source").eqNullSafe(F.col("plan_source"))).drop("plan_source")


def planned_documents(measured: DataFrame, plan: DataFrame) -> DataFrame:
    """Measured documents with the figures of their source and ``copies``, 0 for those left out."""
    return join_plan(measured, plan).withColumn(
        "copies", copies(F.col("rate"), F.col("ticket"), F.col("seed")))


def mix_documents(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """The mix itself: every document as often as the plan takes it, all columns kept."""
    row = docs.select(F.struct("*").alias("row"), F.col("source").cast("string").alias("source"),
                      F.xxhash64("doc_id", "text").alias("ticket"))
    taken = copies(F.col("rate"), F.col("ticket"), F.col("seed")).cast("int")
    return (join_plan(row, plan).withColumn("copy", F.explode(F.array_repeat(F.lit(1), taken)))
            .select("row.*"))
