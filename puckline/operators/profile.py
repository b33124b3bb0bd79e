"""Shot profiles: the tables behind histograms and goal-rate charts, and export clean-up.

Histogram bins follow NumPy's rules: ``bins`` equal-width bins between the minimum and the
maximum of the values, closed on the left, the last also on the right; a zero range is widened
to +-0.5. The binned values (two narrow columns) are checkpointed once, so the pipeline that
makes them runs once; the range is one partial aggregate over that copy, read as a scalar
subquery, every value is binned in its own row, counts are partial aggregates, and the complete list of bins comes from a
``bins``-row range, so every bin appears and nothing is gathered on one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from puckline.operators.archive import PLAYER_ROLES
from puckline.session import materialize


def histogram_range(values: DataFrame, col: str) -> Column:
    """The histogram range of ``col`` as a ``struct<lo, hi>`` scalar subquery.

    One partial aggregate, evaluated once; its value is inlined into every task, so binning
    needs no join. A zero range is widened to +-0.5.
    """
    stats = values.where(F.col(col).isNotNull()).agg(
        F.min(col).cast("double").alias("_lo"), F.max(col).cast("double").alias("_hi"))
    same = F.col("_lo") == F.col("_hi")
    return stats.select(F.struct(
        F.when(same, F.col("_lo") - 0.5).otherwise(F.col("_lo")).alias("lo"),
        F.when(same, F.col("_hi") + 0.5).otherwise(F.col("_hi")).alias("hi")).alias("b")).scalar()


def _edge(k: Column, lo: Column, hi: Column, bins: int) -> Column:
    step = (hi - lo) / bins
    return F.when(k >= bins, hi).otherwise(k * step + lo)


def with_bin_index(df: DataFrame, value: str, lo: str, hi: str, bins: int, out: str) -> DataFrame:
    """Add the 0-based bin of ``value`` among ``bins`` equal-width bins of [lo, hi].

    NumPy's rule: the scaled index, then corrected against the exact bin edges.
    """
    v, lo_c, hi_c = F.col(value), F.col(lo), F.col(hi)
    raw = F.least(((v - lo_c) * (F.lit(float(bins)) / (hi_c - lo_c))).cast("int"), F.lit(bins - 1))
    df = df.withColumn("_i0", raw)
    i0 = F.col("_i0")
    df = df.withColumn("_i1", F.when(v < _edge(i0, lo_c, hi_c, bins), i0 - 1).otherwise(i0))
    i1 = F.col("_i1")
    df = df.withColumn(out, F.when(v.isNull(), F.lit(None).cast("int"))
                       .when((v >= _edge(i1 + 1, lo_c, hi_c, bins)) & (i1 != bins - 1), i1 + 1)
                       .otherwise(i1))
    return df.drop("_i0", "_i1")


def _all_bins(spark, bounds: Column, bins: int) -> DataFrame:
    """Every bin with its edges, from the range scalar."""
    ids = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    lo, hi = bounds["lo"], bounds["hi"]
    return ids.select("bin", _edge(F.col("bin"), lo, hi, bins).alias("lo"),
                      _edge(F.col("bin") + 1, lo, hi, bins).alias("hi"))


def split_histogram(values: DataFrame, col: str, condition: Column, names: tuple[str, str],
                    bins: int = 8) -> DataFrame:
    """Counts per bin of ``col`` for rows where ``condition`` holds and where it does not.

    Both series share one set of bins over their joint range; empty bins give 0.
    """
    rows = materialize(values.where(F.col(col).isNotNull()).select(
        F.col(col).cast("double").alias("_v"), F.coalesce(condition, F.lit(False)).alias("_yes")))
    bounds = histogram_range(rows, "_v")
    bounded = rows.withColumns({"lo": bounds["lo"], "hi": bounds["hi"]})
    binned = with_bin_index(bounded, "_v", "lo", "hi", bins, "bin")
    counts = binned.groupBy("bin").agg(
        F.count(F.when(F.col("_yes"), 1)).alias(names[0]),
        F.count(F.when(~F.col("_yes"), 1)).alias(names[1]))
    edges = _all_bins(values.sparkSession, bounds, bins)
    return (edges.join(counts, "bin", "left")
            .select("bin", "lo", "hi", *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n)
                                         for n in names]))


def goal_rate_histogram(values: DataFrame, col: str, bins: int = 8) -> DataFrame:
    """Shots, goals and goal rate per bin of ``col``; an empty bin has rate NULL."""
    hist = split_histogram(values, col, F.col("is_goal") == 1, ("goals", "_misses"), bins)
    shots = F.col("goals") + F.col("_misses")
    return hist.select("bin", "lo", "hi", shots.alias("shots"), "goals",
                       F.try_divide(F.col("goals"), shots).alias("goal_rate"))


def goal_rate_by_bin(values: DataFrame, features=("distance", "angle"), bins: int = 8) -> DataFrame:
    """Goal rate per bin of each feature, each feature binned over its own range.

    The values are computed once for all features, and one aggregate counts them.
    """
    rows = materialize(values.select(*[F.col(f).cast("double").alias(f) for f in features],
                                     F.col("is_goal").eqNullSafe(1).cast("int").alias("_goal")))
    ranges = {feature: histogram_range(rows, feature) for feature in features}
    entries = F.explode(F.array(*[
        F.struct(F.lit(feature).alias("feature"), F.col(feature).alias("_v"),
                 bounds["lo"].alias("lo"), bounds["hi"].alias("hi")) for feature, bounds in ranges.items()]))
    binned = with_bin_index(rows.select("_goal", entries.alias("e")).select("_goal", "e.*")
                            .where(F.col("_v").isNotNull()), "_v", "lo", "hi", bins, "bin")
    counts = binned.groupBy("feature", "bin").agg(F.count("*").alias("n"), F.sum("_goal").alias("_goals"))
    every = values.sparkSession.range(bins).select(
        F.explode(F.array(*map(F.lit, features))).alias("feature"), F.col("id").cast("int").alias("bin"))
    return every.join(counts, ["feature", "bin"], "left").select(
        "feature", "bin", F.coalesce("n", F.lit(0)).cast("bigint").alias("shots"),
        F.try_divide("_goals", "n").alias("goal_rate"))


def range_drift(shots: DataFrame, features: tuple[str, ...], bins: int = 8) -> DataFrame:
    """Counts, shares and goal rates of two feeds over the range that the first one covers.

    ``feed`` is ``train`` or ``live``. Bins 1 to ``bins`` divide the range of the training values
    evenly; bin 0 lies below it and the last one above, open to the outside. Every bin appears. Rows
    without a value are left out for that feature; without training values there are no rows.
    """
    entries = shots.select("feed", "is_goal", F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).alias("v")) for f in features])).alias("e")) \
        .select("feed", "is_goal", "e.*").where("v is not null")
    # One row for each feature.
    ranges = entries.where("feed = 'train'").groupBy("feature").agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    lo, hi, v = F.col("lo"), F.col("hi"), F.col("v")
    inside = with_bin_index(entries.join(F.broadcast(ranges), "feature")
                            .withColumn("top", F.when(hi > lo, hi)), "v", "lo", "top", bins, "bin")
    placed = inside.withColumn("bin", F.when(v < lo, 0).when(v > hi, bins + 1)
                               .otherwise(F.coalesce(F.col("bin") + 1, F.lit(bins))))
    feeds = ("train", "live")
    counts = placed.groupBy("feature", "bin").agg(*[
        made for feed in feeds for made in (
            F.count_if(F.col("feed") == feed).alias(f"{feed}_shots"),
            F.sum(F.when(F.col("feed") == feed, F.col("is_goal"))).alias(f"{feed}_goals"))])
    k = F.col("bin")
    edges = ranges.withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(bins + 1)))).select(
        "feature", "bin", F.when(k > 0, _edge(k - 1, lo, hi, bins)).alias("lo"),
        F.when(k <= bins, _edge(k, lo, hi, bins)).alias("hi"))
    rows = edges.join(counts, ["feature", "bin"], "left").fillna(0, [f"{feed}_shots" for feed in feeds])
    every = Window.partitionBy("feature")
    return rows.select(
        "feature", "bin", "lo", "hi", *[f"{feed}_shots" for feed in feeds],
        *[F.try_divide(f"{feed}_shots", F.sum(f"{feed}_shots").over(every)).alias(f"{feed}_share") for feed in feeds],
        *[F.try_divide(f"{feed}_goals", f"{feed}_shots").alias(f"{feed}_goal_rate") for feed in feeds])


def joint_histogram(values: DataFrame, x: str, y: str, x_bins: int = 10,
                    y_bins: int = 10) -> DataFrame:
    """Two-dimensional counts with both marginals (rows whose other bin is NULL).

    Only rows where both values are present count; each axis is binned over its own range.
    """
    xb, yb = f"{_short(x)}_bin", f"{_short(y)}_bin"
    both = materialize(values.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select(
        F.col(x).cast("double").alias("_x"), F.col(y).cast("double").alias("_y")))
    xr, yr = histogram_range(both, "_x"), histogram_range(both, "_y")
    bounded = both.withColumns({"x_lo": xr["lo"], "x_hi": xr["hi"],
                                "y_lo": yr["lo"], "y_hi": yr["hi"]})
    binned = with_bin_index(bounded, "_x", "x_lo", "x_hi", x_bins, xb)
    binned = with_bin_index(binned, "_y", "y_lo", "y_hi", y_bins, yb)
    return (binned.groupingSets([[xb, yb], [xb], [yb]], xb, yb)
            .agg(F.count(F.lit(1)).alias("n")))


def _short(name: str) -> str:
    return {"distance": "dist"}.get(name, name)


def farthest_goals(tidy: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` longest goals on a guarded net; long ones usually mean wrong coordinates.

    A top-k: each task keeps its own ``k`` best rows before they are merged.
    """
    goals = tidy.where((F.col("is_goal") == 1) & (F.col("empty_net") == 0)
                       & F.col("distance").isNotNull())
    return (goals.orderBy(F.col("distance").desc(), "game_id", "event_idx").limit(k)
            .select("game_id", "event_idx", "distance", "x", "y", "rink_side"))


# Player, link and descriptor columns the export leaves out; the faceoff winner and loser ids
# stay, as in the source export.
KEPT_ROLE_IDS = ("Winner_id", "Loser_id")
EXPORT_DROP = tuple(f"{role}_{field}" for role in PLAYER_ROLES for field in ("id", "name", "link")
                    if f"{role}_{field}" not in KEPT_ROLE_IDS) + (
    "team_link", "team_tri", "secondary_type", "description", "players")


def export_columns(df: DataFrame, drop=EXPORT_DROP) -> DataFrame:
    """Drop the listed player, link and descriptor columns that are present."""
    return df.drop(*[c for c in drop if c in df.columns])
