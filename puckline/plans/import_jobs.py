"""Jobs that start from files as downloaded or kept by hand, and the export of live seasons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from puckline.operators import live, schedule, sides
from puckline.plans.write_jobs import read_feature_table, write_feature_table
from puckline.sources.tables import read_live_json, read_side_csv

SEASON_SHOT_SCHEMA = T.StructType([
    T.StructField("season", T.StringType()), T.StructField("game_id", T.LongType()),
    T.StructField("shot_idx", T.IntegerType()), T.StructField("period", T.IntegerType()),
    T.StructField("event_type", T.StringType()), T.StructField("team_id", T.IntegerType()),
    T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType()),
    T.StructField("zone_code", T.StringType()), T.StructField("situation_code", T.StringType()),
    T.StructField("is_goal", T.IntegerType()), T.StructField("empty_net", T.IntegerType()),
    T.StructField("rink_side", T.StringType()), T.StructField("distance", T.DoubleType()),
    T.StructField("angle", T.DoubleType()),
])


def load_live_payload_folder(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Featured shots of every game in a folder of live-game JSON payloads, one document a file.

    A game's latest snapshot counts. Broken files and documents without a game id are left out, and
    listed with the reason in the ``quarantine`` folder if given.
    """
    landed = read_live_json(spark, folder)
    if quarantine:
        (landed.where("reason is not null").select("source_file", F.col("id").alias("game_id"), "reason")
         .write.mode("overwrite").parquet(quarantine))
    whole = landed.where("reason is null").drop("source_file", "reason")
    shots = live.with_shot_features(live.snapshot_shots(live.latest_snapshots(whole)))
    return shots.select(*live.SHOT_FEATURE_COLUMNS)


def load_side_csv(spark: SparkSession, path: str) -> DataFrame:
    """One period-1 side for each game and club from a header CSV file; the last record wins."""
    return sides.reduce_side_table(read_side_csv(spark, path))


def export_live_seasons(spark: SparkSession, documents: DataFrame, club_schedules: DataFrame,
                        teams: DataFrame, folder: str) -> DataFrame:
    """Write the featured shots of every season's scheduled games, one header CSV a season.

    ``documents`` are live-feed documents; of several of a game the latest counts. Games without a
    document have no shots. A rerun replaces the files. Returns the rows as read back.
    """
    # Only shots are exchanged, not the other plays.
    with_shots = documents.withColumn("plays", live.shot_plays(F.col("plays")))
    shots = live.with_shot_features(live.snapshot_shots(live.latest_snapshots(with_shots)))
    listed = schedule.season_game_ids(club_schedules, teams)
    rows = listed.join(shots, "game_id").select(*SEASON_SHOT_SCHEMA.fieldNames())
    write_feature_table(rows.repartition("season"), folder, "csv", ("season",))
    return read_feature_table(spark, folder, "csv", SEASON_SHOT_SCHEMA)
