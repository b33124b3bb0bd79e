"""Goal models: modelling rows, seeded splits, logistic fits with MLlib, and scoring.

Scoring with stored coefficients is a plain column expression (it stays in generated code);
fitted MLlib models are saved and reloaded as ``PipelineModel``s.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from puckline.session import materialize

# Feature sets of the three served goal models.
FEATURE_SETS = {
    "simple_dist": ("distance",),
    "simple_angle": ("angle",),
    "simple_both": ("distance", "angle"),
}
DEFAULT_MODEL = "simple_both"
KEY = ("game_id", "event_idx")


def complete_cases(df: DataFrame, cols=("distance", "angle", "is_goal")) -> DataFrame:
    """Rows usable for modelling: every model input and the label present."""
    return df.dropna(subset=list(cols))


def seeded_uniform(seed: int, key_cols=KEY, salt: str = "") -> Column:
    """A repeatable uniform number in [0, 1) from the row key, independent of partitioning.

    The first 13 hex digits of ``md5(salt:seed:key...)``, so any engine can reproduce it.
    """
    parts = [F.lit(salt), F.lit(str(seed))] + [F.col(c).cast("string") for c in key_cols]
    digest = F.md5(F.concat_ws(":", *parts))
    return F.conv(F.substring(digest, 1, 13), 16, 10).cast("double") / float(16 ** 13)


def seeded_split(df: DataFrame, seed: int = 42, valid_fraction: float = 0.2,
                 stratify: str | None = None, key_cols=KEY) -> DataFrame:
    """Add ``part`` = ``valid`` for ``ceil(fraction * n)`` rows (per label when stratified).

    Rows are ranked by a seeded hash of their key. A global rank would run in one task, so the
    hash range is cut into buckets sized to the data: rows are ranked inside their bucket and
    the small table of bucket counts gives each bucket its offset. Hash values are uniform, so
    buckets are even whatever the keys.
    """
    groups = [stratify] if stratify else []
    u = seeded_uniform(seed, key_cols)
    keyed = materialize(df.withColumn("_u", u))
    n_total = keyed.count()
    n_buckets = max(1, math.ceil(n_total / 200_000))
    hashed = keyed.withColumn("_b", F.floor(F.col("_u") * n_buckets).cast("int"))
    counts = hashed.groupBy(*groups, "_b").agg(F.count(F.lit(1)).alias("_nb"))
    # counts has at most (labels x buckets) rows.
    by_group = Window.partitionBy(*groups) if groups else Window.partitionBy()
    offsets = counts.select(
        *groups, "_b",
        (F.sum("_nb").over(by_group.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_off"),
        F.sum("_nb").over(by_group.rowsBetween(Window.unboundedPreceding,
                                               Window.unboundedFollowing)).alias("_n"))
    in_bucket = Window.partitionBy(*groups, "_b").orderBy("_u", *key_cols)
    ranked = (hashed.withColumn("_r", F.row_number().over(in_bucket))
              .join(F.broadcast(offsets), [*groups, "_b"]))
    rank = F.coalesce(F.col("_off"), F.lit(0)) + F.col("_r")
    n_valid = F.ceil(F.col("_n") * valid_fraction)
    return (ranked.withColumn("part", F.when(rank <= n_valid, F.lit("valid"))
                              .otherwise(F.lit("train")))
            .drop("_u", "_b", "_r", "_off", "_n", "_nb"))


def stored_models(goal_models: DataFrame) -> dict[str, dict]:
    """The stored models as ``{name: {features, intercept, weights}}``; a fixed, tiny table."""
    rows = goal_models.select("model_name", "features", "intercept", "weights").collect()
    return {r.model_name: {"features": list(r.features), "intercept": r.intercept,
                           "weights": list(r.weights)} for r in rows}


def choose_model(models: dict[str, dict], name: str = DEFAULT_MODEL) -> dict:
    """The stored model called ``name``; an unknown name is an error."""
    if name not in models:
        raise ValueError(f"unknown goal model {name!r}; known: {sorted(models)}")
    return models[name]


def goal_probability(model: dict) -> Column:
    """``1 / (1 + exp(-(intercept + sum(weight * feature))))``; NULL when an input is NULL."""
    z = F.lit(float(model["intercept"]))
    for feature, weight in zip(model["features"], model["weights"]):
        z = z + F.lit(float(weight)) * F.col(feature).cast("double")
    return 1.0 / (1.0 + F.exp(-z))


def score(df: DataFrame, model: dict, name: str | None = None, prob_col: str = "goal_prob",
          threshold: float = 0.5) -> DataFrame:
    """Add the goal probability, its complement and the predicted label (p > threshold)."""
    out = df.withColumn(prob_col, goal_probability(model))
    out = out.withColumns({
        "p_no_goal": 1.0 - F.col(prob_col),
        "predicted": F.when(F.col(prob_col).isNotNull(),
                            (F.col(prob_col) > threshold).cast("int")),
    })
    return out.withColumn("model_name", F.lit(name)) if name else out


def fit_logistic(train: DataFrame, features, label: str = "is_goal", c: float = 1.0,
                 tol: float = 1e-10, max_iter: int = 1000) -> PipelineModel:
    """L2 logistic regression with a free intercept on unscaled inputs.

    The objective is ``0.5 * |w|^2 + C * sum(log loss)``; MLlib averages the loss, so the
    same optimum needs ``regParam = 1 / (C * n)``.
    """
    n = train.count()
    if n == 0:
        raise ValueError("no training rows")
    assembler = VectorAssembler(inputCols=list(features), outputCol="_features")
    lr = LogisticRegression(featuresCol="_features", labelCol="_label",
                            regParam=1.0 / (c * n), elasticNetParam=0.0, fitIntercept=True,
                            standardization=False, tol=tol, maxIter=max_iter)
    rows = train.withColumn("_label", F.col(label).cast("double"))
    return Pipeline(stages=[assembler, lr]).fit(rows)


def coefficients(model: PipelineModel, name: str, features) -> dict:
    lr = model.stages[-1]
    return {"model_name": name, "features": list(features),
            "intercept": float(lr.intercept), "weights": [float(w) for w in lr.coefficients]}


def score_with_fitted(df: DataFrame, model: PipelineModel, prob_col: str = "goal_prob") -> DataFrame:
    """Goal probability from a fitted pipeline (class-1 probability)."""
    scored = model.transform(df)
    return scored.withColumn(prob_col, vector_to_array("probability")[1]) \
        .drop("_features", "rawPrediction", "probability", "prediction")
