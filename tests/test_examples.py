"""Hand-checked examples: one archive game, one live game, a small scored set.

All rows here are made up for the tests.
"""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from puckline.operators import archive, evaluation, live, models, profile, sequence, sides
from puckline.plans import pipelines
from puckline.sources import schemas

TEAMS = {1: "TEAM_1", 2: "TEAM_2"}


def _play(idx, period, clock, kind, team, x, y, minutes=None):
    return {
        "players": None,
        "result": {"event": kind, "eventCode": None, "eventTypeId": kind, "description": None,
                   "secondaryType": None, "penaltyMinutes": minutes, "emptyNet": None},
        "about": {"eventIdx": idx, "eventId": idx, "period": period, "periodType": "REGULAR",
                  "ordinalNum": None, "periodTime": clock, "periodTimeRemaining": None,
                  "dateTime": None},
        "coordinates": {"x": x, "y": y},
        "team": None if team is None else {"id": team, "name": TEAMS[team], "link": None,
                                           "triCode": None},
    }


# (period, clock, type, team, x, y, penalty minutes)
GAME = [
    (1, "00:00", "FACEOFF", 1, 0.0, 0.0, None),
    (1, "00:10", "SHOT", 1, 59.0, 40.0, None),
    (1, "00:12", "SHOT", 1, 86.0, 4.0, None),
    (1, "00:13", "GOAL", 1, 89.0, 0.0, None),
    (1, "05:00", "PENALTY", 2, 0.0, 0.0, 2),
    (1, "05:00", "SHOT", 1, 93.0, 3.0, None),
    (1, "06:00", "PENALTY", 2, 0.0, 0.0, 2),
    (1, "06:30", "SHOT", 2, -59.0, 0.0, None),
    (1, "07:30", "SHOT", 1, 89.0, 10.0, None),
    (1, "08:00", "STOP", None, None, None, None),
    (1, "08:00", "SHOT", 1, 77.0, 5.0, None),
    (1, "19:00", "PENALTY", 1, 0.0, 0.0, 2),
    (2, "00:30", "SHOT", 1, -81.0, 6.0, None),
]

# idx -> (distance, angle, prev idx, dt, speed, rebound, own, opp, powerplay_elapsed)
EXPECTED = {
    0: (89, 0, None, None, None, False, 5, 5, None),
    1: (50, 53.13, 0, 10, 6.48, False, 5, 5, None),
    2: (5, 53.13, 1, 2, 15, True, 5, 5, None),
    3: (0, None, 2, 1, 2.5, False, 5, 5, None),
    4: (89, 0, 12, 270, 0.3, False, 4, 5, None),
    5: (5, 36.87, 4, 0, 93.05, False, 5, 4, None),
    6: (89, 0, 5, 60, 1.53, False, 3, 5, 60),
    7: (30, 0, 6, 30, 1.9, False, 3, 5, 90),
    8: (10, 90, 7, 60, 2.43, True, 5, 4, 150),
    9: (None, None, 8, 30, None, False, 5, 5, None),
    10: (13, 22.62, 9, 0, None, False, 5, 5, None),
    11: (89, 0, 10, 660, 0.12, False, 4, 5, None),
    12: (10, 36.87, 3, 17, 9.45, False, 5, 5, None),
}


@pytest.fixture(scope="module")
def archive_game(spark):
    plays = [_play(i, *row[:6], minutes=row[6]) for i, row in enumerate(GAME)]
    row = {"source_file": "raw/2015020001.json", "gamePk": 2015020001,
           "landed_ts": None,
           "gameData": {"datetime": {"dateTime": "2015-10-07T23:00:00Z",
                                     "endDateTime": "2015-10-08T01:45:00Z"},
                        "game": None, "teams": None},
           "liveData": {"plays": {"allPlays": plays}}}
    return spark.createDataFrame([row], schemas.ARCHIVE_GAMES)


@pytest.fixture(scope="module")
def side_table(spark):
    return spark.createDataFrame(
        [(2015020001, "TEAM_1", 80.0, "left", 1), (2015020001, "TEAM_2", -60.0, "right", 1)],
        "game_id bigint, team_name string, norm_x double, period_1_side string, n_lines bigint")


def _r(v, places=2):
    return None if v is None else round(v, places)


def test_archive_game_features(archive_game, side_table):
    plays = archive.explode_plays(archive.kept_games(archive_game), ("start", "end"))
    rows = {r.event_idx: r for r in pipelines.context_features(
        pipelines.tidy_plays(plays, side_table)).collect()}
    assert len(rows) == len(GAME)
    clocks = {i: r.clock_s for i, r in rows.items()}
    for idx, (dist, ang, prev, dt, speed, rebound, own, opp, pp) in EXPECTED.items():
        r = rows[idx]
        assert _r(r.distance) == dist, idx
        assert _r(r.angle) == ang, idx
        assert r.last_clock_s == (None if prev is None else clocks[prev]), idx
        assert r.time_from_last == dt, idx
        assert _r(r.speed) == speed, idx
        assert r.rebound == rebound, idx
        assert (r.own_skaters, r.opp_skaters, r.powerplay_elapsed) == (own, opp, pp), idx
    assert {r.game_seconds for r in rows.values()} == {85125}
    assert {r.duration_s for r in rows.values()} == {9900}


def test_shots_keep_context_of_all_plays(archive_game, side_table):
    plays = archive.explode_plays(archive.kept_games(archive_game), ("start", "end"))
    shots = pipelines.shots_only(pipelines.context_features(
        pipelines.tidy_plays(plays, side_table))).collect()
    by_idx = {r.event_idx: r for r in shots}
    assert sorted(by_idx) == [1, 2, 3, 5, 7, 8, 10, 12]
    assert by_idx[5].last_event_type == "PENALTY"
    assert by_idx[10].last_event_type == "STOP"


def test_inferred_sides(archive_game):
    plays = archive.explode_plays(archive.kept_games(archive_game))
    inferred = {r.team_name: (r.norm_x, r.period_1_side) for r in
                sides.infer_sides(pipelines.shots_only(plays)).collect()}
    assert inferred == {"TEAM_1": (84.25, "left"), "TEAM_2": (-59.0, "right")}


def _brute_powerplay(intervals, t):
    a = t
    while True:
        starts = [s for s, e in intervals if s < a < e]
        if not starts:
            break
        a = min(starts)
    return None if a == t else t - a


def _live_play(kind, team, x, y, zone, code):
    return {"eventId": None, "typeDescKey": kind, "situationCode": code, "timeRemaining": "10:00",
            "details": {"xCoord": x, "yCoord": y, "zoneCode": zone, "eventOwnerTeamId": team,
                        "shotType": None}}


LIVE_SHOTS = [
    ("shot-on-goal", 1, 59.0, 40.0, "O", "1551"),
    ("missed-shot", 2, -77.0, 5.0, "O", "1551"),
    ("shot-on-goal", 2, -11.0, 0.0, "N", None),
    ("goal", 1, -31.0, 0.0, "D", "0651"),
    ("goal", 2, -86.0, 4.0, "O", "1560"),
    ("shot-on-goal", 1, 50.0, 0.0, None, "1560"),
]
# shot_idx -> (side, empty_net, distance, angle)
LIVE_EXPECTED = {0: ("left", 0, 50, 53.13), 1: ("right", 0, 13, 22.62), 2: ("left", 0, 100, 0),
                 3: ("left", 1, 120, 0), 4: ("right", 1, 5, 53.13), 5: (None, 0, 139, 0)}


def _snapshot(n_shots, minute, received_delay=0):
    import datetime as dt
    plays = [_live_play("faceoff", 1, 0.0, 0.0, "N", "1551")]
    for i, shot in enumerate(LIVE_SHOTS[:n_shots]):
        plays.append(_live_play(*shot))
        if i == 1:
            plays.append(_live_play("blocked-shot", 2, 20.0, 5.0, "D", "1551"))
    ts = dt.datetime(2024, 2, 9, 1, minute)
    return {"id": 2023020001, "period": 1, "snapshot_ts": ts,
            "received_ts": ts + dt.timedelta(seconds=received_delay), "gameState": "LIVE",
            "awayTeam": {"id": 2, "name": {"default": "TEAM_2"}, "abbrev": "T2"},
            "homeTeam": {"id": 1, "name": {"default": "TEAM_1"}, "abbrev": "T1"},
            "plays": plays}


def test_live_shot_features(spark):
    snaps = spark.createDataFrame([_snapshot(6, 30)], schemas.LIVE_SNAPSHOTS)
    rows = {r.shot_idx: r for r in live.with_shot_features(live.snapshot_shots(snaps)).collect()}
    assert sorted(rows) == list(LIVE_EXPECTED)
    for idx, (side, empty, dist, ang) in LIVE_EXPECTED.items():
        r = rows[idx]
        assert (r.rink_side, r.empty_net, _r(r.distance), _r(r.angle)) == (side, empty, dist, ang)
    same_team = {r.shot_idx: r.rink_side for r in live.with_shot_features(
        live.snapshot_shots(snaps), fill="none").collect()}
    assert same_team[2] is None


METRIC_SCORES = [0.1, 0.2, 0.2, 0.4, 0.6, 0.9]
METRIC_LABELS = [0, 0, 1, 0, 1, 1]


@pytest.fixture(scope="module")
def scored(spark):
    rows = [("m", i, s, y) for i, (s, y) in enumerate(zip(METRIC_SCORES, METRIC_LABELS))]
    return spark.createDataFrame(rows, "model_name string, event_idx int, goal_prob double, "
                                       "is_goal int")


def test_accuracy_and_auc(scored):
    acc = evaluation.accuracy(scored).collect()[0]
    auc = evaluation.roc_auc(scored).collect()[0]
    assert acc.n == 6 and math.isclose(acc.accuracy, 5 / 6)
    assert math.isclose(auc.auc, 5 / 6)


def test_roc_points(scored):
    points = sorted((r.fpr, r.tpr) for r in evaluation.roc_curve(scored).collect())
    expected = sorted([(0, 0), (0, 1 / 3), (0, 2 / 3), (1 / 3, 2 / 3), (2 / 3, 1), (1, 1)])
    assert len(points) == len(expected)
    for (a, b), (c, d) in zip(points, expected):
        assert math.isclose(a, c, abs_tol=1e-12) and math.isclose(b, d, abs_tol=1e-12)


def test_percentile_tables(scored):
    rates = {r.q: r for r in evaluation.goal_rate_by_percentile(scored).collect()}
    shares = {r.q: r for r in evaluation.cumulative_goal_share(scored).collect()}
    assert sorted(rates) == list(range(101))
    for q, t, rate, share in [(0, 0.1, 1 / 2, 1), (50, 0.3, 2 / 3, 2 / 3), (100, 0.9, 1, 1 / 3)]:
        assert math.isclose(rates[q].threshold, t)
        assert math.isclose(rates[q].goal_rate, rate)
        assert math.isclose(shares[q].goal_share, share)
    thresholds = np.percentile(METRIC_SCORES, list(range(101)))
    for q in range(101):
        assert math.isclose(rates[q].threshold, thresholds[q], rel_tol=1e-12)
        above = [y for s, y in zip(METRIC_SCORES, METRIC_LABELS) if s >= rates[q].threshold]
        assert math.isclose(rates[q].goal_rate, sum(above) / len(above))
    ordered = [shares[q].goal_share for q in range(101)]
    assert all(a >= b for a, b in zip(ordered, ordered[1:]))


def test_calibration_bins(scored):
    bins = {r.bin: r.goal_rate for r in evaluation.calibration_curve(scored).collect()}
    assert bins == {0: 0.0, 1: 0.5, 3: 0.0, 5: 1.0, 8: 1.0}


def test_class_counts(scored):
    counted = models.score(scored.drop("goal_prob").withColumn("distance", F.lit(10.0))
                           .withColumn("angle", F.lit(0.0)),
                           {"features": ["distance"], "intercept": 0.0, "weights": [1.0]})
    counts = {(r.kind, r.label): r.n for r in evaluation.class_counts(counted).collect()}
    assert counts == {("true", 0): 3, ("true", 1): 3, ("predicted", 0): 0, ("predicted", 1): 6}


def test_histogram_matches_numpy(spark):
    values = [0.0, 1.5, 3.0, 3.0, 7.25, 9.0, 12.0, 12.0, 2.2, None]
    df = spark.createDataFrame([(v, i % 2) for i, v in enumerate(values)],
                               "distance double, is_goal int")
    hist = {r.bin: r for r in profile.split_histogram(df, "distance", F.col("is_goal") == 1,
                                                      ("goals", "non_goals")).collect()}
    present = [v for v in values if v is not None]
    counts, edges = np.histogram(present, bins=8)
    assert [hist[b].goals + hist[b].non_goals for b in range(8)] == list(counts)
    assert [round(hist[b].lo, 9) for b in range(8)] == [round(e, 9) for e in edges[:-1]]


def _newton(x, y, iters=50):
    """Minimise 0.5*|w|^2 + sum log loss with a free intercept by Newton steps."""
    xb = np.hstack([np.ones((len(x), 1)), x])
    beta = np.zeros(xb.shape[1])
    reg = np.eye(xb.shape[1])
    reg[0, 0] = 0.0
    for _ in range(iters):
        p = 1 / (1 + np.exp(-xb @ beta))
        grad = xb.T @ (p - y) + reg @ beta
        hess = xb.T @ (xb * (p * (1 - p))[:, None]) + reg
        beta -= np.linalg.solve(hess, grad)
    return beta


def test_logistic_fit_matches_newton(spark):
    rng = np.random.default_rng(7)
    dist = rng.uniform(0, 90, 400)
    ang = rng.uniform(0, 90, 400)
    p = 1 / (1 + np.exp(-(0.5 - 0.05 * dist - 0.01 * ang)))
    goal = (rng.uniform(size=400) < p).astype(int)
    df = spark.createDataFrame([(float(a), float(b), int(c)) for a, b, c in zip(dist, ang, goal)],
                               "distance double, angle double, is_goal int")
    fitted = models.coefficients(models.fit_logistic(df, ("distance", "angle")), "m",
                                 ("distance", "angle"))
    beta = _newton(np.column_stack([dist, ang]), goal)
    got = np.array([fitted["intercept"], *fitted["weights"]])
    assert np.allclose(got, beta, rtol=1e-4, atol=1e-6)


def test_unknown_model_name_fails():
    with pytest.raises(ValueError):
        models.choose_model({"simple_both": {}}, "simple_nothing")


def test_seeded_split_sizes(spark):
    rows = [(g, e, int((g * 7 + e) % 5 == 0)) for g in range(30) for e in range(17)]
    df = spark.createDataFrame(rows, "game_id bigint, event_idx int, is_goal int")
    split = models.seeded_split(df, seed=42).collect()
    again = {(r.game_id, r.event_idx): r.part for r in models.seeded_split(
        df.repartition(5), seed=42).collect()}
    assert len(split) == len(rows)
    assert sum(r.part == "valid" for r in split) == math.ceil(0.2 * len(rows))
    assert all(again[(r.game_id, r.event_idx)] == r.part for r in split)
    strat = models.seeded_split(df, seed=42, stratify="is_goal").collect()
    for label in (0, 1):
        n = sum(1 for r in strat if r.is_goal == label)
        assert sum(1 for r in strat if r.is_goal == label and r.part == "valid") == math.ceil(0.2 * n)
