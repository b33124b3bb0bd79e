"""The play store after re-landed, reordered, replayed and interrupted batches.

The games are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from puckline import session
from puckline.operators import live
from puckline.plans import pipelines
from puckline.sources import schemas
from test_examples import GAME, _play


def landed(game, name, hour, n_plays):
    plays = [_play(i, *row[:6], minutes=row[6]) for i, row in enumerate(GAME[:n_plays])]
    return {"source_file": f"{name}.json", "gamePk": game, "landed_ts": dt.datetime(2016, 1, 1, hour),
            "gameData": None, "liveData": {"plays": {"allPlays": plays}}}


def above(df, one, other):
    """Whether the plan works ``one`` after ``other``."""
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return 0 <= plan.find(one) < plan.find(other)


def test_latest_snapshots_are_chosen_after_their_shots_are_cut(spark):
    cut = spark.createDataFrame([], schemas.LIVE_SNAPSHOTS).withColumn("plays", live.shot_plays(F.col("plays")))
    assert above(live.latest_snapshots(cut), "Join", "lambdafunction")


def test_more_plays_make_more_tasks(spark, monkeypatch):
    least = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    before = int(spark.conf.get("spark.sql.shuffle.partitions"))
    with monkeypatch.context() as small:
        small.setattr(session, "EXCHANGED_BY_TASK", "1k")
        spark.conf.set(least, "1k")
        try:
            plays = pipelines.by_game(spark.range(200_000).selectExpr("id % 5000 as game_id"))
            assert plays.select(F.spark_partition_id()).distinct().count() > 2 * before
        finally:
            spark.conf.unset(least)
    session.split_exchanges(spark)
