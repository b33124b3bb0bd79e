"""Reports and served models: small made-up rows, and cross-checks over the stored tables."""

import pytest
from pyspark.sql import functions as F

from puckline.operators import evaluation, flatten, live, models
from puckline.plans import archive_jobs, live_jobs, model_jobs, report_jobs
from puckline.session import run_dir
from puckline.sources import schemas
from test_examples import _live_play, _snapshot


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/sf0.001"


def test_roc_corners_drop_points_on_straight_lines(spark):
    rows = [(0.9, 1), (0.8, 1), (0.7, 0), (0.6, 1), (0.6, 0), (0.5, 0), (0.4, 0)]
    scored = spark.createDataFrame([("m", *r) for r in rows] + [("one class", 0.5, 1)],
                                   "model_name string, goal_prob double, is_goal int")
    found = [(r.false_pos, r.true_pos, r.threshold) for r in
             evaluation.roc_corners(scored).orderBy("false_pos", "true_pos").collect()]
    # 0.9 lies between the origin and 0.8, 0.5 between 0.6 and 0.4.
    assert found == [(0, 0, None), (0, 2, 0.8), (1, 2, 0.7), (2, 3, 0.6), (4, 3, 0.4)]


def test_roc_corners_over_many_buckets_of_scores(spark):
    # More distinct scores than buckets, with straight stretches over their borders.
    rows = [("m", i / 1000, int(i % 5 == 0 or 300 < i < 420)) for i in range(1000)]
    scored = spark.createDataFrame(rows, "model_name string, goal_prob double, is_goal int")
    points, at = [(0, 0)], [0, 0]
    for _, _, goal in reversed(rows):
        at[goal] += 1
        points.append(tuple(at))
    want = [q for p, q, r in zip(points, points[1:], points[2:])
            if (q[0] - p[0]) * (r[1] - q[1]) != (q[1] - p[1]) * (r[0] - q[0])]
    corners = evaluation.roc_corners(scored).orderBy("false_pos", "true_pos").collect()
    assert [(r.false_pos, r.true_pos) for r in corners] == [points[0], *want, points[-1]]


def test_neutral_zone_shots_follow_their_club(spark):
    snap = _snapshot(0, 1)
    start = {**_live_play("period-start", 1, 0.0, 0.0, None, None), "details": None}
    snap["plays"] = [start, _live_play("shot-on-goal", 1, 5.0, 0.0, "N", "1551"),
                     _live_play("shot-on-goal", 2, -60.0, 0.0, "O", "1551"),
                     _live_play("goal", 1, 70.0, 0.0, "O", "1551"),
                     start, _live_play("shot-on-goal", 1, 5.0, 0.0, "N", "1551")]
    rows = live.with_same_team_side(spark.createDataFrame([snap], schemas.LIVE_SNAPSHOTS)).collect()
    found = {r.shot_idx: (r.play_period, r.team_id, r.rink_side) for r in rows}
    assert found[0] == (1, 1, found[2][2]) and found[1][2] != found[2][2] is not None
    assert found[3] == (2, 1, None)


def test_player_totals_add_up_to_the_shots(spark, tables):
    players = report_jobs.player_season_xg(spark, tables)
    assert players.count() == players.select("season", "role", "player_id").distinct().count()
    scored = model_jobs.score_by_model_name(spark, tables)
    shooters = players.where("role = 'shooter'").agg(F.sum("shots"), F.sum("xg")).first()
    every = scored.agg(F.count("*"), F.sum("goal_prob")).first()
    assert tuple(shooters) == pytest.approx(tuple(every), rel=1e-9)
    goalies = players.where("role = 'goalie'").agg(F.sum("shots")).first()[0]
    assert 0 < goalies <= every[0]


def test_streamed_scores_reconcile(spark, tables):
    found = report_jobs.live_score_reconciliation(spark, tables)
    streamed = live_jobs.first_seen_scored(spark, tables).groupBy("game_id").count()
    assert {(r.game_id, r.streamed_shots) for r in found.where("streamed_shots > 0").collect()} == \
        {tuple(r) for r in streamed.collect()}
    same = found.where("changed_shots = 0 and unmatched_shots = 0")
    assert same.count() > 0
    assert all(r.streamed_xg == pytest.approx(r.rescored_xg) for r in same.collect())


def test_inferred_sides_keep_every_play(spark, tables):
    plays = report_jobs.tidy_plays_inferred_sides(spark, tables)
    assert plays.count() == archive_jobs.archive_plays(spark, tables).count()
    assert plays.where("rink_side is not null").count() > 0


def test_a_saved_model_scores_as_it_was_fitted(spark, tables):
    rows = models.complete_cases(archive_jobs.train_shot_geometry(spark, tables))
    fitted = models.fit_logistic(rows, models.FEATURE_SETS["simple_dist"])
    folder = run_dir(spark, "models")
    fitted.write().save(f"{folder}/simple_dist")
    loaded = report_jobs.load_goal_model(folder, "simple_dist")
    key = ["game_id", "event_idx"]
    before = {tuple(r[:2]): r[2] for r in
              models.score_with_fitted(rows, fitted).select(*key, "goal_prob").collect()}
    after = {tuple(r[:2]): r[2] for r in
             report_jobs.score_with_loaded(rows, loaded).select(*key, "goal_prob").collect()}
    assert after == pytest.approx(before, rel=1e-12)
    with pytest.raises(ValueError, match="unknown goal model"):
        report_jobs.load_goal_model(folder, "no such model")
    with pytest.raises(ValueError, match="lack"):
        report_jobs.score_with_loaded(rows.drop("distance"), loaded)
    served = report_jobs.serve_trained_model(spark, tables)
    assert {r.feed for r in served.select("feed").distinct().collect()} == {"archive", "live"}


def test_context_model_learns_from_the_same_rows(spark, tables):
    rows = {r.model_name: r for r in report_jobs.train_context_model(spark, tables).collect()}
    assert set(rows) == {"context", "simple_both"}
    assert rows["context"].n_train == rows["simple_both"].n_train > 0
    assert all(0 <= r.accuracy <= 1 for r in rows.values())


def test_flattened_structs_keep_lists(spark):
    nested = spark.sql("select 1 as id, named_struct('a', 2, 'b', named_struct('c', 'x', 'd', array(3, 4))) as s")
    flat = flatten.flatten_structs(nested, prefix="p_")
    assert flat.columns == ["p_id", "p_s_a", "p_s_b_c", "p_s_b_d"]
    assert tuple(flat.first()) == (1, 2, "x", [3, 4])


def test_share_of_contradicted_periods(spark):
    audit = spark.createDataFrame([("2015", True), ("2015", False), ("2015", None), ("2016", True)],
                                  "season string, agrees boolean")
    found = {r.season: (r.periods, r.contradicted) for r in report_jobs.contradicted_share(audit).collect()}
    assert found == {"2015": (2, 0.5), "2016": (1, 0.0)}


def test_random_scores_are_even_and_repeatable(spark, tables):
    scores = {(r.game_id, r.event_idx): r.score for r in model_jobs.random_baseline(spark, tables).collect()}
    valid = model_jobs.split_rows(spark, tables).where("part = 'valid'").select("game_id", "event_idx").collect()
    assert scores.keys() == {tuple(r) for r in valid}
    assert len(set(scores.values())) == len(scores) and all(0 <= s < 1 for s in scores.values())
    assert sum(scores.values()) / len(scores) == pytest.approx(0.5, abs=2 / len(scores) ** 0.5)
    assert scores == {(r.game_id, r.event_idx): r.score for r in model_jobs.random_baseline(spark, tables).collect()}


def test_approximate_percentiles_come_near_the_exact_ones(spark):
    scored = spark.range(4000).selectExpr("id / 4000 as goal_prob", "cast(id % 4000 > 3000 as int) as is_goal",
                                          "'m' as model_name")
    exact = {r.q: r.goal_rate for r in evaluation.goal_rate_by_percentile(scored).collect()}
    near = {r.q: r.goal_rate for r in evaluation.approx_goal_rate_by_percentile(scored).collect()}
    assert exact.keys() == near.keys()
    assert all(near[q] == pytest.approx(exact[q], abs=0.02) for q in exact if exact[q] is not None)
