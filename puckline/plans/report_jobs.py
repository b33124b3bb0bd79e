"""Reports across games and seasons, and the serving of trained models.

Each job is a function of ``(spark, tables_dir)``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from puckline.functions import clock
from puckline.operators import archive, evaluation, live, models, sequence, sides
from puckline.plans import archive_jobs, feed_sql, live_jobs, model_jobs, pipelines, write_jobs
from puckline.session import materialize, run_dir
from puckline.sources.tables import read_archive_json, read_table

PREVIOUS_EVENT_COLUMNS = ["game_id", "event_idx", "last_event_type", "last_x", "last_y",
                          "last_clock_s", "last_angle", "time_from_last", "dist_from_last",
                          "rebound", "change_in_angle", "speed"]


def game_time_previous_event(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Previous-event features with plays in game-time order, so periods do not interleave."""
    plays = pipelines.by_game(archive_jobs.tidy(spark, tables_dir, ()))
    return sequence.with_previous_event(plays, order="game").select(*PREVIOUS_EVENT_COLUMNS)


GAME_TIME_PREVIOUS_EVENT_SQL = "WITH " + feed_sql.TIDY + """,
t AS (SELECT *, (period - 1) * 1200 + clock_s AS gt FROM tidy),
l AS (SELECT *, lag(event_type) OVER w AS last_event_type, lag(x) OVER w AS last_x,
             lag(y) OVER w AS last_y, lag(clock_s) OVER w AS last_clock_s,
             lag(angle) OVER w AS last_angle, gt - lag(gt) OVER w AS time_from_last
      FROM t WINDOW w AS (PARTITION BY game_id ORDER BY period NULLS LAST, clock_s NULLS LAST,
                                                        event_idx)),
d AS (SELECT *, sqrt((x - last_x) ** 2 + (y - last_y) ** 2) AS dist_from_last FROM l)
SELECT game_id, event_idx, last_event_type, last_x, last_y, last_clock_s, last_angle,
       time_from_last, dist_from_last, coalesce(event_type = last_event_type, false) AS rebound,
       abs(angle - last_angle) AS change_in_angle,
       CASE WHEN time_from_last + 1 <> 0 THEN dist_from_last / (time_from_last + 1) END AS speed
FROM d"""


def tidy_plays_inferred_sides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tidy plays for those without a side table: sides come from where shots were taken."""
    return pipelines.tidy_plays(archive_jobs.plays(spark, tables_dir),
                                archive_jobs.inferred_side_table(spark, tables_dir)) \
        .select(*pipelines.TIDY_COLUMNS)


def shot_dataset_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the shot dataset and return the game files that it set aside, with the reason."""
    out = run_dir(spark, "shot_dataset")
    write_jobs.build_shot_dataset(spark, read_table(spark, tables_dir, "archive_games"),
                                  archive_jobs.side_table(spark, tables_dir), out)
    return spark.read.parquet(f"{out}/quarantine").select("source_file", "game_id", "reason")


SHOT_DATASET_QUARANTINE_SQL = "WITH " + feed_sql.KEPT + """
SELECT source_file, gamePk AS game_id,
       CASE WHEN gamePk IS NULL THEN 'no_game_id' ELSE 'superseded' END AS reason
FROM archive_games WHERE source_file LIKE '%.json'
  AND source_file NOT IN (SELECT source_file FROM kept)"""


def rink_side_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare each club's recorded side in a period with where its shots were taken.

    A contradiction points at a wrong side or at mirrored coordinates. The share of contradicted
    periods of each season is written beside the audit.
    """
    folder = run_dir(spark, "rink_side_audit")
    audited_periods(spark, tables_dir).write.parquet(f"{folder}/periods")
    audit = spark.read.parquet(f"{folder}/periods")
    contradicted_share(audit).write.parquet(f"{folder}/seasons")
    return audit


def audited_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row for each club and period with its recorded side and the side its shots imply."""
    shots = pipelines.shots_only(archive_jobs.plays(spark, tables_dir)).where(
        "team_name is not null and period is not null")
    seen = shots.groupBy("game_id", "period", "team_name").agg(
        F.count("x").alias("shots"), F.median("x").alias("median_x"))
    audited = sides.side_from_table(seen, archive_jobs.side_table(spark, tables_dir))
    shot_side = F.when(F.col("median_x") > 0, "left").when(F.col("median_x") < 0, "right")
    return audited.select(
        "game_id", "period", "team_name", clock.season_of(F.col("game_id")).alias("season"),
        "shots", "median_x", shot_side.alias("shot_side"), F.col("rink_side").alias("recorded_side"),
        (shot_side == F.col("rink_side")).alias("agrees"))


def contradicted_share(audit: DataFrame) -> DataFrame:
    """Share of audited periods per season whose recorded side contradicts the shots."""
    return audit.where("agrees is not null").groupBy("season").agg(
        F.count("*").alias("periods"), F.avg((~F.col("agrees")).cast("double")).alias("contradicted"))


RINK_SIDE_AUDIT_SQL = "WITH " + feed_sql.TIDY + """,
seen AS (SELECT game_id, period, team_name, count(x) AS shots, median(x) AS median_x,
                any_value(rink_side) AS recorded_side
         FROM tidy WHERE event_type IN ('SHOT', 'GOAL') AND team_name IS NOT NULL
           AND period IS NOT NULL GROUP BY ALL),
judged AS (SELECT *, CASE WHEN median_x > 0 THEN 'left' WHEN median_x < 0 THEN 'right' END
                      AS shot_side FROM seen)
SELECT game_id, period, team_name, substr(CAST(game_id AS VARCHAR), 1, 4) AS season, shots,
       median_x, shot_side, recorded_side, shot_side = recorded_side AS agrees FROM judged"""


def player_season_xg(spark: SparkSession, tables_dir: str,
                     model_name: str = models.DEFAULT_MODEL) -> DataFrame:
    """Shots, goals and expected goals of every shooter, and those faced by every goalie."""
    plays = archive.pivot_player_roles(
        pipelines.with_season_split(archive_jobs.plays(spark, tables_dir, ("players",))),
        roles=("Shooter", "Scorer", "Goalie"), fields=("id", "name"))
    shots = pipelines.shots_only(pipelines.tidy_plays(plays, archive_jobs.side_table(spark, tables_dir)))
    scored = models.score(shots, models.choose_model(model_jobs.stored(spark, tables_dir), model_name))
    goal = F.col("event_type") == "GOAL"
    players = F.explode(F.array(*[
        F.struct(F.lit(role).alias("role"), number.alias("id"), name.alias("name"))
        for role, number, name in (
            ("shooter", F.when(goal, F.col("Scorer_id")).otherwise(F.col("Shooter_id")),
             F.when(goal, F.col("Scorer_name")).otherwise(F.col("Shooter_name"))),
            ("goalie", F.col("Goalie_id"), F.col("Goalie_name")))]))
    return (scored.select("season", "is_goal", "goal_prob", players.alias("p"))
            .where("p.id is not null")
            .groupBy("season", F.col("p.role").alias("role"), F.col("p.id").alias("player_id"))
            .agg(F.max("p.name").alias("player_name"), F.count("*").alias("shots"),
                 F.sum("is_goal").cast("bigint").alias("goals"),
                 F.coalesce(F.sum("goal_prob"), F.lit(0.0)).alias("xg")))


def final_season_roc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC curve of every stored model on the test season, without points on straight lines."""
    shots = archive_jobs.shot_geometry(spark, tables_dir).where("split = 'test'")
    # All models score a shot in its own row, and the curve reads the stored scores.
    scores = F.explode(F.array(*[
        F.struct(F.lit(name).alias("model_name"),
                 F.round(models.goal_probability(model), 9).alias("goal_prob"))
        for name, model in model_jobs.stored(spark, tables_dir).items()]))
    scored = materialize(shots.select("is_goal", scores.alias("s")).select("is_goal", "s.*"))
    return evaluation.roc_corners(scored)


def same_team_neutral_zone_side(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rink sides of live shots; neutral-zone shots follow their club's first known shot.

    Clubs change ends between periods, so the period of each shot is counted from the
    snapshot's own period starts.
    """
    return live.with_same_team_side(live_jobs.latest(spark, tables_dir))


def live_score_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the streamed scores of every live game with a rescore of its latest snapshot."""
    model = live_jobs.simple_both(spark, tables_dir)
    compared = ["event_type", "team_id", "x", "y"]

    def packed(scored: DataFrame, name: str) -> DataFrame:
        return scored.select("game_id", "shot_idx", F.struct(*compared).alias(name),
                             F.col("goal_prob").alias(f"{name}_xg"))

    both = packed(live_jobs.stream_scored_shots(spark, tables_dir), "streamed").join(
        packed(models.score(live_jobs.latest_features(spark, tables_dir), model), "rescored"),
        ["game_id", "shot_idx"], "full")
    there = {name: F.col(name).isNotNull() for name in ("streamed", "rescored")}
    matched = there["streamed"] & there["rescored"]
    changed = matched & ~F.col("streamed").eqNullSafe(F.col("rescored"))
    return both.groupBy("game_id").agg(
        *[F.count_if(there[name]).alias(f"{name}_shots") for name in there],
        F.count_if(~matched).alias("unmatched_shots"), F.count_if(changed).alias("changed_shots"),
        *[F.coalesce(F.sum(f"{name}_xg"), F.lit(0.0)).alias(f"{name}_xg") for name in there])


def load_goal_model(folder: str, name: str) -> PipelineModel:
    """Load the saved model ``name``; an unknown name is an error."""
    if name not in models.FEATURE_SETS:
        raise ValueError(f"unknown goal model {name!r}; known: {sorted(models.FEATURE_SETS)}")
    return PipelineModel.load(f"{folder}/{name}")


def score_with_loaded(shots: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``goal_prob`` by a loaded model; shots with a NULL input stay, without a score."""
    inputs = model.stages[0].getInputCols()
    missing = sorted(set(inputs) - set(shots.columns))
    if missing:
        raise ValueError(f"the shots lack the model's inputs {missing}")
    lr = model.stages[-1]
    return shots.withColumn("goal_prob", models.goal_probability(
        {"features": inputs, "intercept": lr.intercept, "weights": list(lr.coefficients)}))


def serve_trained_model(spark: SparkSession, tables_dir: str,
                        model_name: str = models.DEFAULT_MODEL) -> DataFrame:
    """Train a goal model, save it, load it by name, and score the test season and live games."""
    if model_name not in models.FEATURE_SETS:
        raise ValueError(f"unknown goal model {model_name!r}")
    folder = run_dir(spark, "served_models")
    rows = models.complete_cases(archive_jobs.train_shot_geometry(spark, tables_dir))
    models.fit_logistic(rows, models.FEATURE_SETS[model_name]).write().save(f"{folder}/{model_name}")
    model = load_goal_model(folder, model_name)
    feeds = {"archive": archive_jobs.shot_geometry(spark, tables_dir).where("split = 'test'")
             .withColumn("idx", F.col("event_idx")),
             "live": live_jobs.latest_features(spark, tables_dir).withColumn("idx", F.col("shot_idx"))}
    return reduce(DataFrame.unionByName, [
        score_with_loaded(shots, model).select(
            F.lit(feed).alias("feed"), "game_id", "idx", F.lit(model_name).alias("model_name"),
            "goal_prob") for feed, shots in feeds.items()])


CONTEXT_INPUTS = ("distance", "angle", "time_from_last", "dist_from_last", "rebound",
                  "change_in_angle", "speed", "own_skaters", "opp_skaters", "powerplay_elapsed")


def train_context_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit a goal model on the context features and one on distance and angle, save both, and
    compare them on the test season.

    Both see the same rows, those with every input. No running power play counts as 0 seconds.
    """
    out = run_dir(spark, "context_model")
    shots = pipelines.shot_table(archive_jobs.plays(spark, tables_dir, ("start", "end")),
                                 archive_jobs.side_table(spark, tables_dir), order="game")
    rows = materialize(shots.withColumns({
        "rebound": F.col("rebound").cast("int"),
        "powerplay_elapsed": F.coalesce("powerplay_elapsed", F.lit(0))})
        .select("split", "is_goal", *CONTEXT_INPUTS).dropna(subset=list(CONTEXT_INPUTS)))
    train, test = (rows.where(F.col("split") == part) for part in ("train", "test"))
    scored = []
    for name, features in (("context", CONTEXT_INPUTS), ("simple_both", ("distance", "angle"))):
        fitted = models.fit_logistic(train, features)
        fitted.write().save(f"{out}/{name}")
        scored.append(models.score(test, models.coefficients(fitted, name, features), name)
                      .select("model_name", "is_goal", F.round("goal_prob", 9).alias("rounded"),
                              "goal_prob"))
    scored = reduce(DataFrame.unionByName, scored)
    return (evaluation.accuracy(scored)
            .join(evaluation.roc_auc(scored, score="rounded"), "model_name")
            .select("model_name", F.lit(train.count()).cast("long").alias("n_train"), F.col("n").alias("n_test"),
                    "accuracy", F.col("auc").alias("roc_auc")))


def load_json_game_folder(spark: SparkSession, folder: str, side_table: DataFrame,
                          quarantine: str | None = None) -> DataFrame:
    """All tidy plays of a folder of JSON game files, one document a file, as downloaded.

    Broken and superseded files are set aside, and listed in the ``quarantine`` folder if given.
    """
    landed = read_archive_json(spark, folder)
    if quarantine:
        archive.quarantined_files(landed).write.mode("overwrite").parquet(quarantine)
    return pipelines.tidy_plays(archive.kept_plays(landed), side_table).select(*pipelines.TIDY_COLUMNS)
