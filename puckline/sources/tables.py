"""Readers of the landed tables.

Each table is read with its declared schema. Parquet tables get column and nested-field pruning
and filter pushdown from the scan; JSON landing folders (one document per file, as fetched from
the league's feeds) are read with the same schema, so both paths feed the same operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from puckline.sources import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the stored table ``name`` of ``tables_dir`` with its declared schema."""
    return spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_archive_json(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read a folder of landed archive-feed JSON files as archive_games rows.

    Every file becomes one row, whatever its name, with ``source_file`` its path; name filtering
    and deduplication happen downstream, so ``.part`` or ``.tmp`` copies are visible to the
    quarantine. ``landed_ts`` is the document's own, else the file's modification time. A file
    that is no whole document becomes a row without a game id.
    """
    fields = T.StructType([*schemas.ARCHIVE_DOCUMENT, T.StructField("landed_ts", T.TimestampType())])
    docs = (spark.read.schema(fields)
            .option("multiLine", True).option("recursiveFileLookup", True)
            .option("mode", "PERMISSIVE")
            .json(landing_dir))
    return docs.select(
        F.col("_metadata.file_path").alias("source_file"),
        "gamePk",
        F.coalesce("landed_ts", "_metadata.file_modification_time").alias("landed_ts"),
        "gameData", "liveData")


def read_live_json(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read a folder of live-feed JSON files as live_snapshots rows with ``source_file``.

    ``reason`` tells why a file cannot be used: ``broken_document`` for one that is no whole
    document, ``no_game_id`` for one without a game; it is NULL for the others.
    """
    fields = T.StructType([*schemas.LIVE_SNAPSHOTS, T.StructField("broken_text", T.StringType())])
    docs = (spark.read.schema(fields).option("columnNameOfCorruptRecord", "broken_text")
            .option("multiLine", True).option("recursiveFileLookup", True).json(landing_dir))
    reason = (F.when(F.col("broken_text").isNotNull(), "broken_document")
              .when(F.col("id").isNull(), "no_game_id"))
    return docs.select(F.col("_metadata.file_path").alias("source_file"), reason.alias("reason"),
                       *schemas.LIVE_SNAPSHOTS.fieldNames())


# Text stays as it is: spaces are kept, quotes are doubled inside quotes, fields may hold line
# breaks. An empty field is NULL and "" is an empty text: the NULL mark never occurs in a file.
SIDE_CSV_OPTIONS = {"header": True, "multiLine": True, "escape": '"', "nullValue": "\u0000",
                    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def read_side_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a header CSV side table; ``line_no`` orders its records, files by their names.

    A file with line breaks inside fields cannot be split, so one task reads a file from start to
    end, and its rows are numbered in order.
    """
    rows = spark.read.schema(schemas.PERIOD_SIDES_CSV).options(**SIDE_CSV_OPTIONS).csv(path)
    place = F.struct(F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("row"))
    return rows.select(place.alias("line_no"), *schemas.PERIOD_SIDES_CSV.fieldNames())
