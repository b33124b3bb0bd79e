"""Model evaluation tables: accuracy, ROC curve and area, percentile goal rates, calibration.

Every metric takes optional group columns (usually ``model_name``), so one pass serves several
models. Curves need running sums in score order; a window over all scores would run in one
task, so distinct scores are cut into score-range buckets at approximate quantiles, running
sums are taken inside each bucket, and each bucket's offset comes from the small table of
bucket totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LEAST_BUCKETS = 64


def _bucket_count(spark) -> int:
    """As many score buckets as the session has shuffle partitions, so they grow with the data."""
    return max(LEAST_BUCKETS, int(spark.conf.get("spark.sql.shuffle.partitions")))


def _score_table(scored: DataFrame, score: str, label: str, groups) -> DataFrame:
    """Per group and distinct score: rows and positives (rows without a score dropped)."""
    return (scored.where(F.col(score).isNotNull())
            .groupBy(*groups, F.col(score).alias("score"))
            .agg(F.count(F.lit(1)).alias("n"),
                 F.sum(F.col(label).cast("long")).alias("pos")))


def _running_totals(table: DataFrame, groups, ascending: bool) -> DataFrame:
    """Add ``n_before`` and ``pos_before``: totals of the scores before each one in the order,
    plus the group totals ``n_all`` and ``pos_all`` and the score's bucket ``_bk``."""
    g = list(groups)
    n_buckets = _bucket_count(table.sparkSession)
    qs = [i / n_buckets for i in range(1, n_buckets)]
    cuts = table.groupBy(*g).agg(F.percentile_approx("score", qs, 16 * n_buckets).alias("_cuts"))
    bucket = F.size(F.filter("_cuts", lambda c: c < F.col("score")))
    if not ascending:
        bucket = F.lit(n_buckets) - bucket
    # One row of cut points per group: a keyed broadcast join, or a scalar without groups.
    joined = table.join(F.broadcast(cuts), g) if g else \
        table.withColumn("_cuts", cuts.select("_cuts").scalar())
    bucketed = joined.withColumn("_bk", bucket).drop("_cuts")
    order = F.col("score").asc() if ascending else F.col("score").desc()
    inside = Window.partitionBy(*g, "_bk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = bucketed.withColumns({"_n_in": F.coalesce(F.sum("n").over(inside), F.lit(0)),
                                  "_p_in": F.coalesce(F.sum("pos").over(inside), F.lit(0))})
    totals = bucketed.groupBy(*g, "_bk").agg(F.sum("n").alias("_bn"), F.sum("pos").alias("_bp"))
    # One row per group and bucket.
    before = Window.partitionBy(*g).orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy(*g).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = totals.select(*g, "_bk",
                            F.coalesce(F.sum("_bn").over(before), F.lit(0)).alias("_bo_n"),
                            F.coalesce(F.sum("_bp").over(before), F.lit(0)).alias("_bo_p"),
                            F.sum("_bn").over(every).alias("n_all"),
                            F.sum("_bp").over(every).alias("pos_all"))
    out = local.join(F.broadcast(offsets), [*g, "_bk"])
    return out.select(*g, "score", "n", "pos",
                      (F.col("_bo_n") + F.col("_n_in")).alias("n_before"),
                      (F.col("_bo_p") + F.col("_p_in")).alias("pos_before"),
                      "n_all", "pos_all", "_bk")


def accuracy(scored: DataFrame, label: str = "is_goal", score: str = "goal_prob",
             groups=("model_name",), threshold: float = 0.5) -> DataFrame:
    """Share of rows whose predicted label (score > threshold) equals the label."""
    rows = scored.where(F.col(score).isNotNull())
    hit = ((F.col(score) > threshold).cast("int") == F.col(label)).cast("double")
    return rows.groupBy(*groups).agg(F.count(F.lit(1)).alias("n"), F.avg(hit).alias("accuracy"))


def roc_curve(scored: DataFrame, label: str = "is_goal", score: str = "goal_prob",
              groups=("model_name",)) -> DataFrame:
    """False and true positive rates at every distinct score, from the (0, 0) point.

    Point at threshold t counts rows scoring >= t.
    """
    g = list(groups)
    table = _running_totals(_score_table(scored, score, label, g), g, ascending=False)
    neg_all = F.col("n_all") - F.col("pos_all")
    tp = F.col("pos_before") + F.col("pos")
    fp = (F.col("n_before") + F.col("n")) - tp
    points = table.select(*g, F.col("score").alias("threshold"),
                          F.try_divide(fp, neg_all).alias("fpr"),
                          F.try_divide(tp, F.col("pos_all")).alias("tpr"))
    origin = table.select(*g).distinct().select(
        *g, F.lit(None).cast("double").alias("threshold"),
        F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    return origin.unionByName(points)


def roc_corners(scored: DataFrame, label: str = "is_goal", score: str = "goal_prob",
                groups=("model_name",)) -> DataFrame:
    """The ROC curve's first and last point and those where it changes direction.

    Counts and rates at each point; groups that lack a class give no rows. The area under the
    returned points equals that of the full curve.
    """
    g = list(groups)
    table = _running_totals(_score_table(scored, score, label, g), g, ascending=False) \
        .where("pos_all > 0 and pos_all < n_all")
    true_pos = F.col("pos_before") + F.col("pos")
    # Each score is one step of the curve, right by its negatives and up by its positives.
    steps = table.select(
        *g, "_bk", F.col("score").alias("threshold"),
        F.struct((F.col("n") - F.col("pos")).alias("right"), F.col("pos").alias("up")).alias("step"),
        (F.col("n_before") + F.col("n") - true_pos).alias("false_pos"), true_pos.alias("true_pos"),
        (F.col("n_all") - F.col("pos_all")).alias("neg"), F.col("pos_all").alias("all_pos"))
    # One row per group and bucket: the step that follows the bucket's last score.
    follows = Window.partitionBy(*g).orderBy("_bk")
    borders = steps.groupBy(*g, "_bk").agg(F.max_by("step", "threshold").alias("first")) \
        .select(*g, "_bk", F.lead("first").over(follows).alias("beyond"))
    inside = Window.partitionBy(*g, "_bk").orderBy(F.col("threshold").desc())
    after = F.coalesce(F.lead("step").over(inside), F.col("beyond"))
    corners = (steps.join(F.broadcast(borders), [*g, "_bk"]).withColumn("after", after)
               .where("after is null or step.right * after.up <> step.up * after.right"))
    origin = table.groupBy(*g).agg(F.max(F.col("n_all") - F.col("pos_all")).alias("neg"),
                                   F.max("pos_all").alias("all_pos")) \
        .select(*g, F.lit(0).cast("long").alias("false_pos"), F.lit(0).cast("long").alias("true_pos"),
                F.lit(None).cast("double").alias("threshold"), "neg", "all_pos")
    return (origin.unionByName(corners.select(origin.columns))
            .select(*g, "false_pos", "true_pos", "threshold",
                    (F.col("false_pos") / F.col("neg")).alias("fpr"),
                    (F.col("true_pos") / F.col("all_pos")).alias("tpr")))


def roc_auc(scored: DataFrame, label: str = "is_goal", score: str = "goal_prob",
            groups=("model_name",)) -> DataFrame:
    """Trapezoid area under the ROC curve; equal scores form one diagonal step.

    Each distinct score knows the point before it from its running totals, so the area is a
    plain sum of per-score trapezoids. NULL when a class is absent.
    """
    g = list(groups)
    table = _running_totals(_score_table(scored, score, label, g), g, ascending=False)
    neg_all = F.col("n_all") - F.col("pos_all")
    tp1 = F.col("pos_before") + F.col("pos")
    fp1 = F.col("n_before") + F.col("n") - tp1
    tp0 = F.col("pos_before")
    fp0 = F.col("n_before") - tp0
    area = (fp1 - fp0).cast("double") * (tp1 + tp0).cast("double") / 2.0
    agg = table.groupBy(*g).agg(F.sum(area).alias("_a"), F.first("n_all").alias("_n"),
                                F.first("pos_all").alias("_p"))
    denom = F.col("_p").cast("double") * (F.col("_n") - F.col("_p")).cast("double")
    return agg.select(*g, F.when(denom > 0, F.col("_a") / denom).alias("auc"))


def _lerp(a, b, t):
    """NumPy's linear interpolation between order statistics."""
    d = b - a
    return F.when(a == b, a).when(t >= 0.5, b - d * (1.0 - t)).otherwise(a + d * t)


def percentile_table(scored: DataFrame, label: str = "is_goal", score: str = "goal_prob",
                     groups=("model_name",), qs=range(101)) -> DataFrame:
    """For each q: the q-th percentile (linear interpolation) of the scores, and the rows and
    goals scoring at or above it, with the group totals.

    Each distinct score holds the ranks ``[n_before, n_before + n)`` in ascending order, so it
    emits only the q whose lower or upper order statistic falls in that range (at most two
    rows per q in total): no join, no collection of the scores.
    """
    g = list(groups)
    table = _running_totals(_score_table(scored, score, label, g), g, ascending=True)
    q_list = list(qs)
    q_min, q_max = min(q_list), max(q_list)
    m = (F.col("n_all") - 1).cast("double")
    c0, c1 = F.col("n_before"), F.col("n_before") + F.col("n")

    def q_bound(rank):
        # Smallest q whose index (n - 1) * q / 100 reaches rank, less one for rounding slack.
        return F.when(m > 0, F.ceil(rank * 100.0 / m) - 1).otherwise(F.lit(q_min))

    lo_q = F.greatest(F.lit(q_min), q_bound(c0 - 1))
    hi_q = F.least(F.lit(q_max), F.when(m > 0, q_bound(c1) + 1).otherwise(F.lit(q_max)))
    cand = table.withColumn("q", F.explode(F.sequence(lo_q.cast("int"),
                                                      F.greatest(lo_q, hi_q).cast("int"))))
    cand = cand.where(F.col("q").isin(*q_list))
    h = (F.col("q") / 100.0) * m
    lo = F.floor(h)
    ge_n = F.col("n_all") - F.col("n_before")
    ge_p = F.col("pos_all") - F.col("pos_before")
    info = F.struct(F.col("score").alias("v"), ge_n.alias("ge_n"), ge_p.alias("ge_p"))
    is_lo = (lo >= c0) & (lo < c1)
    is_hi = (lo + 1 >= c0) & (lo + 1 < c1)
    parts = cand.select(*g, "q", "n_all", "pos_all", (h - lo).alias("frac"),
                        F.when(is_lo, info).alias("lo"), F.when(is_hi, info).alias("hi"))
    parts = parts.where(F.col("lo").isNotNull() | F.col("hi").isNotNull())
    per_q = parts.groupBy(*g, "q").agg(
        F.max("lo").alias("lo"), F.max("hi").alias("hi"), F.max("frac").alias("frac"),
        F.first("n_all").alias("n_all"), F.first("pos_all").alias("pos_all"))
    has_hi = F.col("hi").isNotNull() & (F.col("frac") > 0)
    threshold = F.when(has_hi, _lerp(F.col("lo.v"), F.col("hi.v"), F.col("frac"))) \
        .otherwise(F.col("lo.v"))
    at = F.when(F.col("threshold") <= F.col("lo.v"), F.col("lo")).otherwise(F.col("hi"))
    return (per_q.withColumn("threshold", threshold)
            .select(*g, F.col("q").cast("int").alias("q"), "threshold",
                    at["ge_n"].alias("n_at_or_above"), at["ge_p"].alias("goals_at_or_above"),
                    "n_all", "pos_all"))


def goal_rate_by_percentile(scored: DataFrame, **kw) -> DataFrame:
    """Mean label of rows scoring at or above each percentile of the scores."""
    g = list(kw.get("groups", ("model_name",)))
    t = percentile_table(scored, **kw)
    return t.select(*g, "q", "threshold",
                    (F.col("goals_at_or_above") / F.col("n_at_or_above")).alias("goal_rate"))


def cumulative_goal_share(scored: DataFrame, **kw) -> DataFrame:
    """Share of all goals scoring at or above each percentile; NULL without goals."""
    g = list(kw.get("groups", ("model_name",)))
    t = percentile_table(scored, **kw)
    return t.select(*g, "q", "threshold",
                    F.try_divide(F.col("goals_at_or_above").cast("double"),
                                 F.col("pos_all")).alias("goal_share"))


def approx_goal_rate_by_percentile(scored: DataFrame, label: str = "is_goal",
                                   score: str = "goal_prob", groups=("model_name",),
                                   accuracy: int = 10_000) -> DataFrame:
    """As ``goal_rate_by_percentile`` with approximate percentiles (rank error <= n/accuracy).

    The thresholds are observed scores, so the rates come from an equi-join with the running
    totals of the distinct scores.
    """
    g = list(groups)
    table = _running_totals(_score_table(scored, score, label, g), g, ascending=True)
    qs = [q / 100.0 for q in range(101)]
    cuts = (scored.where(F.col(score).isNotNull()).groupBy(*g)
            .agg(F.percentile_approx(score, qs, accuracy).alias("_t")))
    thresholds = cuts.select(*g, F.posexplode("_t").alias("q", "threshold"))
    rates = table.select(*g, F.col("score").alias("threshold"),
                         ((F.col("pos_all") - F.col("pos_before"))
                          / (F.col("n_all") - F.col("n_before"))).alias("goal_rate"))
    return (thresholds.join(rates, [*g, "threshold"], "left")
            .select(*g, F.col("q").cast("int").alias("q"), "threshold", "goal_rate"))


CALIBRATION_EDGES = (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9)


def calibration_curve(scored: DataFrame, label: str = "is_goal", score: str = "goal_prob",
                      groups=("model_name",)) -> DataFrame:
    """Mean label and mean score in ten uniform score bins of [0, 1], closed on the right.

    The bin is the number of inner edges strictly below the score; empty bins are omitted.
    """
    edges = F.array(*[F.lit(e) for e in CALIBRATION_EDGES])
    bin_ = F.size(F.filter(edges, lambda e: e < F.col(score)))
    return (scored.where(F.col(score).isNotNull())
            .groupBy(*groups, bin_.cast("int").alias("bin"))
            .agg(F.avg(F.col(label).cast("double")).alias("goal_rate"),
                 F.avg(score).alias("mean_score"), F.count(F.lit(1)).alias("n")))


def class_counts(scored: DataFrame, label: str = "is_goal", predicted: str = "predicted") -> DataFrame:
    """Rows per true label and per predicted label; labels with no rows give 0."""
    sums = scored.agg(*[F.count(F.when(F.col(c) == v, 1)).alias(f"{k}_{v}")
                        for k, c in (("true", label), ("predicted", predicted)) for v in (0, 1)])
    return sums.select(F.explode(F.array(*[
        F.struct(F.lit(k).alias("kind"), F.lit(v).alias("label"), F.col(f"{k}_{v}").alias("n"))
        for k in ("true", "predicted") for v in (0, 1)])).alias("r")).select("r.*")
