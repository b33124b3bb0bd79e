"""Modelling jobs over the stored tables: splits, fits, scores and evaluation tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from puckline.operators import evaluation, models
from puckline.plans import archive_jobs, feed_sql
from puckline.session import materialize, run_dir
from puckline.sources.tables import read_table

SEED = 42


def modelling_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train-split shots with distance, angle and label present."""
    return models.complete_cases(archive_jobs.train_shot_geometry(spark, tables_dir))


def split_rows(spark: SparkSession, tables_dir: str, seed: int = SEED,
               stratify: str | None = None) -> DataFrame:
    return models.seeded_split(modelling_rows(spark, tables_dir), seed=seed, stratify=stratify)


def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return split_rows(spark, tables_dir, stratify="is_goal") \
        .select("game_id", "event_idx", "is_goal", "part")


def random_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return split_rows(spark, tables_dir).select("game_id", "event_idx", "part")


def stored(spark: SparkSession, tables_dir: str) -> dict[str, dict]:
    return models.stored_models(read_table(spark, tables_dir, "goal_models"))


def score_by_model_name(spark: SparkSession, tables_dir: str,
                        model_name: str = models.DEFAULT_MODEL) -> DataFrame:
    """Shot-table rows scored with the stored model ``model_name``; unknown names fail."""
    model = models.choose_model(stored(spark, tables_dir), model_name)
    shots = archive_jobs.shot_geometry(spark, tables_dir)
    return models.score(shots, model, model_name).select(
        "game_id", "event_idx", "model_name", "goal_prob", "p_no_goal", "predicted")


# What score_by_model_name returns for simple_both, in DuckDB SQL over the shot rows.
SCORE_BY_MODEL_NAME_SQL = "WITH " + feed_sql.SHOTS + """,
model AS (SELECT intercept, features, weights FROM goal_models
          WHERE model_name = 'simple_both'),
scored AS (
  SELECT game_id, event_idx, 1.0 / (1.0 + exp(-((SELECT intercept FROM model)
    + (SELECT weights[list_position(features, 'distance')] FROM model) * distance
    + (SELECT weights[list_position(features, 'angle')] FROM model) * angle))) AS goal_prob
  FROM split_shots)
SELECT game_id, event_idx, 'simple_both' AS model_name, goal_prob, 1 - goal_prob AS p_no_goal,
       CASE WHEN goal_prob > 0.5 THEN 1 WHEN goal_prob IS NOT NULL THEN 0 END AS predicted
FROM scored"""


def score_shots(spark: SparkSession, tables_dir: str,
                model_name: str = models.DEFAULT_MODEL) -> DataFrame:
    model = models.choose_model(stored(spark, tables_dir), model_name)
    scored = models.score(archive_jobs.shot_geometry(spark, tables_dir), model, prob_col="p_goal")
    return scored.select("game_id", "event_idx", "p_goal", "p_no_goal", "predicted")


# What score_shots returns, in DuckDB SQL over the stored tables.
SCORE_SHOTS_SQL = ("WITH " + feed_sql.SHOTS + "," + feed_sql.scored_shots("split_shots") + """
SELECT game_id, event_idx, p_goal, 1.0 - p_goal AS p_no_goal,
       CASE WHEN p_goal IS NULL THEN NULL WHEN p_goal > 0.5 THEN 1 ELSE 0 END AS predicted
FROM scored""")


def validation_scores(spark: SparkSession, tables_dir: str,
                      model_name: str = models.DEFAULT_MODEL) -> DataFrame:
    """Validation rows of the random split scored with a stored model."""
    model = models.choose_model(stored(spark, tables_dir), model_name)
    valid = split_rows(spark, tables_dir).where(F.col("part") == "valid")
    return models.score(valid, model, model_name)


def accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.accuracy(validation_scores(spark, tables_dir)) \
        .select("model_name", "n", "accuracy")


def roc_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.roc_curve(validation_scores(spark, tables_dir))


def roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.roc_auc(validation_scores(spark, tables_dir))


def goal_rate_by_percentile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.goal_rate_by_percentile(validation_scores(spark, tables_dir))


def cumulative_goal_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.cumulative_goal_share(validation_scores(spark, tables_dir))


def approx_goal_rate_by_percentile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.approx_goal_rate_by_percentile(validation_scores(spark, tables_dir))


def calibration_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.calibration_curve(validation_scores(spark, tables_dir))


def class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.class_counts(validation_scores(spark, tables_dir))


def random_baseline(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """Seeded uniform scores for the validation rows: the floor any model must beat."""
    valid = split_rows(spark, tables_dir).where(F.col("part") == "valid")
    return valid.select("game_id", "event_idx",
                        models.seeded_uniform(seed, salt="random").alias("score"))


def fit_goal_model(spark: SparkSession, tables_dir: str,
                   model_name: str = models.DEFAULT_MODEL) -> DataFrame:
    """Fit one logistic goal model on the train part of the random split."""
    features = models.FEATURE_SETS[model_name]
    train = materialize(split_rows(spark, tables_dir).where(F.col("part") == "train"))
    fitted = models.fit_logistic(train, features)
    c = models.coefficients(fitted, model_name, features)
    return spark.createDataFrame([(c["model_name"], c["intercept"], c["weights"])],
                                 "model_name string, intercept double, weights array<double>")


def _fit_all(spark: SparkSession, tables_dir: str, out_dir: str | None):
    """Fit the three feature sets on the shared split; score its validation rows."""
    split = materialize(split_rows(spark, tables_dir).select(
        "game_id", "event_idx", "distance", "angle", "is_goal", "part"))
    train = split.where(F.col("part") == "train")
    valid = split.where(F.col("part") == "valid")
    fitted, scored = [], []
    for name, features in models.FEATURE_SETS.items():
        model = models.fit_logistic(train, features)
        if out_dir:
            model.write().overwrite().save(f"{out_dir}/{name}")
        fitted.append(models.coefficients(model, name, features))
        scored.append(models.score_with_fitted(valid, model).withColumn("model_name", F.lit(name)))
    return split, train, valid, fitted, reduce(DataFrame.unionByName, scored)


def train_goal_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit, evaluate and save the three goal models; one metrics row per model."""
    out = run_dir(spark, "goal_models")
    split, train, valid, fitted, scored = _fit_all(spark, tables_dir, out)
    n_train, n_valid = train.count(), valid.count()
    coef = spark.createDataFrame(
        [(c["model_name"], c["intercept"], c["weights"]) for c in fitted],
        "model_name string, intercept double, weights array<double>")
    metrics = (evaluation.accuracy(scored).join(evaluation.roc_auc(scored), "model_name")
               .select("model_name", "accuracy", F.col("auc").alias("roc_auc")))
    result = (coef.join(metrics, "model_name")
              .select("model_name", "intercept", "weights",
                      F.lit(n_train).cast("bigint").alias("n_train"),
                      F.lit(n_valid).cast("bigint").alias("n_valid"), "accuracy", "roc_auc"))
    table = f"{out}/metrics"
    result.write.mode("overwrite").parquet(table)
    return spark.read.parquet(table)


def compare_feature_sets(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """Accuracy and AUC of the three models and the random baseline on one validation set.

    The curve tables of the same scores are ``comparison_curves``.
    """
    out = run_dir(spark, "compare_feature_sets")
    # All tables below read the scores; they are computed once.
    scored = materialize(comparison_scores(spark, tables_dir, seed))
    acc = evaluation.accuracy(scored)
    auc = evaluation.roc_auc(scored)
    result = acc.join(auc, "model_name").select(
        "model_name", F.col("n").alias("n_valid"), "accuracy", F.col("auc").alias("roc_auc"))
    result.write.mode("overwrite").parquet(f"{out}/metrics")
    for name, table in comparison_curves(scored).items():
        table.write.mode("overwrite").parquet(f"{out}/{name}")
    return spark.read.parquet(f"{out}/metrics")


def comparison_scores(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    _, _, valid, _, scored = _fit_all(spark, tables_dir, None)
    rand = valid.select("game_id", "event_idx", "is_goal",
                        models.seeded_uniform(seed, salt="random").alias("goal_prob"),
                        F.lit("random").alias("model_name"))
    cols = ["game_id", "event_idx", "is_goal", "goal_prob", "model_name"]
    return scored.select(*cols).unionByName(rand.select(*cols))


def comparison_curves(scored: DataFrame) -> dict[str, DataFrame]:
    return {
        "roc_curve": evaluation.roc_curve(scored),
        "goal_rate_by_percentile": evaluation.goal_rate_by_percentile(scored),
        "cumulative_goal_share": evaluation.cumulative_goal_share(scored),
        "calibration_curve": evaluation.calibration_curve(scored),
    }


def team_season_xg(spark: SparkSession, tables_dir: str,
                   model_name: str = models.DEFAULT_MODEL) -> DataFrame:
    """Per club and season: shots, goals and expected goals for and against.

    Each shot counts once for its club and once against its opponent; both land in one
    aggregation keyed by (season, club), so there is no join.
    """
    model = models.choose_model(stored(spark, tables_dir), model_name)
    scored = models.score(archive_jobs.shot_geometry(spark, tables_dir, opponent=True), model)
    sides_of_shot = F.explode(F.array(
        F.struct(F.col("team_id").alias("club"), F.lit(True).alias("is_for")),
        F.struct(F.col("opposing_team_id").alias("club"), F.lit(False).alias("is_for"))))
    rows = scored.select("season", "is_goal", "goal_prob", sides_of_shot.alias("s")) \
        .where(F.col("s.club").isNotNull())
    is_for = F.col("s.is_for")

    def total(cond, value):
        return F.sum(F.when(cond, value).otherwise(F.lit(0)))

    return (rows.groupBy("season", F.col("s.club").alias("team_id"))
            .agg(F.count(F.when(is_for, 1)).alias("shots_for"),
                 total(is_for, F.col("is_goal")).cast("bigint").alias("goals_for"),
                 F.coalesce(F.sum(F.when(is_for, F.col("goal_prob"))), F.lit(0.0)).alias("xg_for"),
                 F.count(F.when(~is_for, 1)).alias("shots_against"),
                 total(~is_for, F.col("is_goal")).cast("bigint").alias("goals_against"),
                 F.coalesce(F.sum(F.when(~is_for, F.col("goal_prob"))), F.lit(0.0))
                 .alias("xg_against")))


# What team_season_xg returns, in DuckDB SQL over the stored tables.
TEAM_SEASON_XG_SQL = ("WITH " + feed_sql.SHOTS + "," + feed_sql.PENALTIES + """,
with_opp AS (SELECT s.*, o.opposing_team_id FROM split_shots s
             JOIN opp o ON o.game_id = s.game_id AND o.event_idx = s.event_idx),""" +
                      feed_sql.scored_shots("with_opp") + """,
sides_of_shot AS (
  SELECT season, team_id AS club, true AS is_for, is_goal, p_goal FROM scored
  WHERE team_id IS NOT NULL
  UNION ALL
  SELECT season, opposing_team_id, false, is_goal, p_goal FROM scored
  WHERE opposing_team_id IS NOT NULL)
SELECT season, club AS team_id,
       CAST(count(*) FILTER (WHERE is_for) AS BIGINT) AS shots_for,
       CAST(coalesce(sum(is_goal) FILTER (WHERE is_for), 0) AS BIGINT) AS goals_for,
       coalesce(sum(p_goal) FILTER (WHERE is_for), 0.0) AS xg_for,
       CAST(count(*) FILTER (WHERE NOT is_for) AS BIGINT) AS shots_against,
       CAST(coalesce(sum(is_goal) FILTER (WHERE NOT is_for), 0) AS BIGINT) AS goals_against,
       coalesce(sum(p_goal) FILTER (WHERE NOT is_for), 0.0) AS xg_against
FROM sides_of_shot GROUP BY season, club""")


def refit_on_new_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refit the three goal models each time a season has landed, and compare them with the
    served models on the following season's shots.

    For each season s with a following season: fit on the modelling shots of seasons up to s
    (regular-season games, distance, angle and label present), then evaluate the refit and
    the served coefficients on season s + 1. One row per (season, model).
    """
    shots = archive_jobs.shot_geometry(spark, tables_dir)
    rows = materialize(models.complete_cases(shots).select(
        "season", "game_type", "game_id", "event_idx", "distance", "angle", "is_goal"))
    seasons = sorted(r.season for r in rows.select("season").distinct().collect())
    served = stored(spark, tables_dir)
    out = run_dir(spark, "refit_on_new_season")
    results = []
    for season, following in zip(seasons, seasons[1:]):
        train = rows.where((F.col("season") <= season) & (F.col("game_type") == "02"))
        held_out = rows.where(F.col("season") == following)
        scored_parts = []
        for name, features in models.FEATURE_SETS.items():
            fitted = models.fit_logistic(train, features)
            c = models.coefficients(fitted, name, features)
            results.append((season, following, name, c["intercept"], c["weights"]))
            refit = models.score(held_out, c)
            scored_parts.append(refit.select("is_goal", "goal_prob",
                                             F.lit(name).alias("model_name"),
                                             F.lit("refit").alias("version")))
            if name in served:
                scored_parts.append(models.score(held_out, served[name]).select(
                    "is_goal", "goal_prob", F.lit(name).alias("model_name"),
                    F.lit("served").alias("version")))
        scored = reduce(DataFrame.unionByName, scored_parts)
        groups = ("model_name", "version")
        metrics = evaluation.accuracy(scored, groups=groups).join(
            evaluation.roc_auc(scored, groups=groups), list(groups))
        metrics.withColumn("season", F.lit(season)).write.mode("overwrite") \
            .parquet(f"{out}/metrics/season={season}")
    coef = spark.createDataFrame(results, "season string, eval_season string, model_name string, "
                                          "intercept double, weights array<double>")
    metrics = spark.read.parquet(f"{out}/metrics").withColumn("season", F.col("season").cast("string"))
    wide = metrics.groupBy("season", "model_name").agg(
        *[F.max(F.when(F.col("version") == v, F.col(m))).alias(f"{v}_{m}")
          for v in ("refit", "served") for m in ("accuracy", "auc")],
        F.max("n").alias("n_eval"))
    return coef.join(wide, ["season", "model_name"], "left")
