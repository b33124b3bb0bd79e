"""Shared DuckDB common table expressions over the stored tables (registered as views).

The jobs' modules state what each deterministic job returns as a top-level ``*_SQL``
constant built from these parts. They are independent statements of the same rules
(row-by-row lookups and correlated subqueries instead of sweeps and partial aggregates),
used by the tests to check the Spark jobs.
"""

# Kept archive files: a .json name and a game id; per game the latest landing, then the
# greatest file name.
KEPT = """
kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY gamePk
                                 ORDER BY landed_ts DESC, source_file DESC) AS rn
    FROM archive_games WHERE source_file LIKE '%.json' AND gamePk IS NOT NULL)
  WHERE rn = 1)"""

# One row per play of the kept games, in feed order.
PLAYS = KEPT + """,
idx AS (
  SELECT gamePk AS game_id, liveData.plays.allPlays AS arr,
         gameData.datetime.dateTime AS start_txt, gameData.datetime.endDateTime AS end_txt,
         unnest(generate_series(1, len(liveData.plays.allPlays))) AS i
  FROM kept),
raw AS (SELECT game_id, CAST(i - 1 AS INTEGER) AS event_idx, arr[i] AS p, start_txt, end_txt
        FROM idx),
plays AS (
  SELECT game_id, event_idx, p.about.period AS period,
         CASE WHEN len(string_split(p.about.periodTime, ':')) = 2
              THEN TRY_CAST(string_split(p.about.periodTime, ':')[1] AS INTEGER) * 60
                   + TRY_CAST(string_split(p.about.periodTime, ':')[2] AS INTEGER) END AS clock_s,
         p.result.eventTypeId AS event_type, p.team.id AS team_id, p.team.name AS team_name,
         p.team.triCode AS team_tri,
         CASE WHEN isnan(p.coordinates.x) THEN NULL ELSE p.coordinates.x END AS x,
         CASE WHEN isnan(p.coordinates.y) THEN NULL ELSE p.coordinates.y END AS y,
         p.result.emptyNet AS empty_net_raw, p.result.penaltyMinutes AS penalty_minutes,
         p.result.secondaryType AS secondary_type, start_txt, end_txt
  FROM raw)"""

# The side table reduced to its last line per (game, club name).
SIDES = """
side_lines AS (
  SELECT gamePk AS game_id, team_name, norm_x, period_1_side,
         row_number() OVER (PARTITION BY gamePk, team_name ORDER BY line_no DESC) AS rn,
         count(*) OVER (PARTITION BY gamePk, team_name) AS n_lines
  FROM period_sides WHERE gamePk IS NOT NULL),
sides AS (SELECT game_id, team_name, norm_x, period_1_side, n_lines FROM side_lines
          WHERE rn = 1)"""

TIDY = PLAYS + "," + SIDES + """,
sided AS (
  SELECT pl.*, CASE WHEN pl.period IS NULL THEN NULL
                    WHEN pl.period % 2 = 1 THEN s.period_1_side
                    WHEN s.period_1_side IS NULL THEN NULL
                    WHEN s.period_1_side = 'left' THEN 'right' ELSE 'left' END AS rink_side
  FROM plays pl LEFT JOIN sides s ON s.game_id = pl.game_id AND s.team_name = pl.team_name),
geo AS (
  SELECT *, CASE WHEN rink_side = 'left' THEN 89.0 ELSE -89.0 END AS net_x FROM sided),
tidy AS (
  SELECT game_id, event_idx, period, clock_s, event_type, team_id, team_name, x, y,
         CASE WHEN event_type = 'GOAL' THEN 1 ELSE 0 END AS is_goal,
         CASE WHEN empty_net_raw THEN 1 ELSE 0 END AS empty_net, rink_side,
         sqrt((x - net_x) * (x - net_x) + y * y) AS distance,
         CASE WHEN sqrt((x - net_x) * (x - net_x) + y * y) > 0
              THEN degrees(acos(least(abs(net_x - x) / sqrt((x - net_x) * (x - net_x) + y * y),
                                      1.0))) END AS angle,
         penalty_minutes, start_txt, end_txt
  FROM geo)"""

PREVIOUS = TIDY + """,
prev AS (
  SELECT *,
         lag(event_type) OVER w AS last_event_type, lag(x) OVER w AS last_x,
         lag(y) OVER w AS last_y, lag(clock_s) OVER w AS last_clock_s,
         lag(angle) OVER w AS last_angle
  FROM tidy
  WINDOW w AS (PARTITION BY game_id ORDER BY clock_s NULLS LAST, event_idx)),
seq AS (
  SELECT *, clock_s - last_clock_s AS time_from_last,
         sqrt((x - last_x) * (x - last_x) + (y - last_y) * (y - last_y)) AS dist_from_last,
         coalesce(event_type = last_event_type, false) AS rebound,
         abs(angle - last_angle) AS change_in_angle
  FROM prev)"""

PENALTIES = """
pens AS (
  SELECT game_id, event_idx, period, team_id, clock_s AS start_s,
         clock_s + 60 * penalty_minutes AS end_s
  FROM plays WHERE event_type = 'PENALTY' AND team_id IS NOT NULL AND clock_s IS NOT NULL
       AND penalty_minutes IS NOT NULL AND period IS NOT NULL),
clubs AS (
  SELECT game_id, min(team_id) AS t1 FROM plays WHERE team_id IS NOT NULL GROUP BY game_id),
pairs AS (
  SELECT c.game_id, c.t1, (SELECT min(team_id) FROM plays q
                           WHERE q.game_id = c.game_id AND q.team_id > c.t1) AS t2
  FROM clubs c),
opp AS (
  SELECT pl.game_id, pl.event_idx,
         CASE WHEN pl.team_id = pr.t1 THEN pr.t2 WHEN pl.team_id = pr.t2 THEN pr.t1 END
           AS opposing_team_id
  FROM plays pl LEFT JOIN pairs pr ON pr.game_id = pl.game_id),
ordered AS (
  SELECT *, max(end_s) OVER (PARTITION BY game_id, period ORDER BY start_s, end_s, event_idx
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end
  FROM pens),
flagged AS (
  SELECT *, sum(CASE WHEN prev_end IS NULL OR start_s >= prev_end THEN 1 ELSE 0 END)
              OVER (PARTITION BY game_id, period ORDER BY start_s, end_s, event_idx
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS island
  FROM ordered),
islands AS (
  SELECT game_id, period, island, min(start_s) AS i_start, max(end_s) AS i_end
  FROM flagged GROUP BY game_id, period, island),
penalty_features AS (
  SELECT pl.game_id, pl.event_idx,
         CASE WHEN pl.team_id IS NULL OR pl.clock_s IS NULL THEN 5
              ELSE 5 - (SELECT count(*) FROM pens q WHERE q.game_id = pl.game_id
                        AND q.period = pl.period AND q.team_id = pl.team_id
                        AND q.start_s <= pl.clock_s AND pl.clock_s < q.end_s) END AS own_skaters,
         CASE WHEN pl.team_id IS NULL OR pl.clock_s IS NULL OR o.opposing_team_id IS NULL THEN 5
              ELSE 5 - (SELECT count(*) FROM pens q WHERE q.game_id = pl.game_id
                        AND q.period = pl.period AND q.team_id = o.opposing_team_id
                        AND q.start_s <= pl.clock_s AND pl.clock_s < q.end_s) END AS opp_skaters,
         CASE WHEN pl.team_id IS NOT NULL THEN
              (SELECT min(q.start_s) FROM pens q WHERE q.game_id = pl.game_id
               AND q.period = pl.period AND q.start_s < pl.clock_s AND pl.clock_s < q.end_s)
              END AS active_penalty_start,
         CASE WHEN pl.team_id IS NOT NULL THEN
              (SELECT max(pl.clock_s - i.i_start) FROM islands i WHERE i.game_id = pl.game_id
               AND i.period = pl.period AND i.i_start < pl.clock_s AND pl.clock_s < i.i_end)
              END AS powerplay_elapsed,
         o.opposing_team_id
  FROM plays pl JOIN opp o ON o.game_id = pl.game_id AND o.event_idx = pl.event_idx)"""

# Every tidy play with its game-time, previous-event, opponent and penalty features.
CONTEXT = PREVIOUS + "," + PENALTIES + """,
timed AS (
  SELECT *,
         CASE WHEN try_strptime(start_txt, '%Y-%m-%dT%H:%M:%SZ') IS NOT NULL
                   AND try_strptime(end_txt, '%Y-%m-%dT%H:%M:%SZ') IS NOT NULL THEN
              CAST((CAST(substr(end_txt, 1, 10) AS DATE)
                    - CAST(substr(start_txt, 1, 10) AS DATE)) * 86400
                   + (CAST(substr(end_txt, 12, 2) AS INTEGER)
                      - CAST(substr(start_txt, 12, 2) AS INTEGER)) * 60
                   + (CAST(substr(end_txt, 15, 2) AS INTEGER)
                      - CAST(substr(start_txt, 15, 2) AS INTEGER))
                   AS BIGINT) END AS game_seconds,
         CAST(epoch(try_strptime(end_txt, '%Y-%m-%dT%H:%M:%SZ'))
              - epoch(try_strptime(start_txt, '%Y-%m-%dT%H:%M:%SZ')) AS BIGINT) AS duration_s
  FROM seq),
context AS (
  SELECT t.game_id, t.event_idx, t.period, t.clock_s, t.event_type, t.team_id, t.team_name,
         t.x, t.y, t.is_goal, t.empty_net, t.rink_side, t.distance, t.angle,
         t.game_seconds, t.duration_s, t.last_event_type, t.last_x, t.last_y, t.last_clock_s,
         t.last_angle, t.time_from_last, t.dist_from_last, t.rebound, t.change_in_angle,
         t.dist_from_last / (t.time_from_last + 1) AS speed, pf.opposing_team_id,
         pf.own_skaters, pf.opp_skaters, pf.powerplay_elapsed
  FROM timed t JOIN penalty_features pf ON pf.game_id = t.game_id AND pf.event_idx = t.event_idx)"""

# Shots and goals of the context plays with season, game type and split; train is the
# 2015-2018 regular seasons, test is 2019 of any game type, other rows are dropped.
SHOT_DATASET = CONTEXT + """,
shot_dataset AS (
  SELECT * FROM (
    SELECT *, CASE WHEN season IN ('2015', '2016', '2017', '2018') AND game_type = '02'
                   THEN 'train' WHEN season = '2019' THEN 'test' END AS split
    FROM (SELECT *, substr(CAST(game_id AS VARCHAR), 1, 4) AS season,
                 substr(CAST(game_id AS VARCHAR), 5, 2) AS game_type
          FROM context WHERE event_type IN ('SHOT', 'GOAL')))
  WHERE split IS NOT NULL)"""


def live_features(source: str) -> str:
    """CTEs ending in ``live_final``: featured shots of every snapshot row of ``source``.

    Zone sides, the neutral-zone fill from the snapshot's first shot, the empty-net flag from
    the situation code, and distance and angle to the target net.
    """
    return """
shot_lists AS (
  SELECT *, list_filter(plays, lambda p: p.typeDescKey IN ('shot-on-goal', 'goal', 'missed-shot'))
            AS shots
  FROM {source}),
lidx AS (SELECT *, unnest(generate_series(1, len(shots))) AS i FROM shot_lists),
live_rows AS (
  SELECT id AS game_id, CAST(i - 1 AS INTEGER) AS shot_idx, period,
         CASE shots[i].typeDescKey WHEN 'shot-on-goal' THEN 'SHOT' WHEN 'goal' THEN 'GOAL'
              ELSE 'MISSED_SHOT' END AS event_type,
         shots[i].details.eventOwnerTeamId AS team_id,
         shots[i].details.xCoord AS x, shots[i].details.yCoord AS y,
         shots[i].details.zoneCode AS zone_code, shots[i].situationCode AS situation_code,
         homeTeam.id AS home_team_id, awayTeam.id AS away_team_id,
         homeTeam.name.default AS home_team_name, awayTeam.name.default AS away_team_name,
         snapshot_ts, received_ts,
         shots[1].details.zoneCode AS first_zone, shots[1].details.xCoord AS first_x
  FROM lidx),
zoned AS (
  SELECT *,
         CASE WHEN zone_code = 'O' AND x < 0 THEN 'right' WHEN zone_code = 'O' AND x > 0 THEN 'left'
              WHEN zone_code = 'D' AND x < 0 THEN 'left' WHEN zone_code = 'D' AND x > 0 THEN 'right'
              END AS zone_side,
         CASE WHEN first_zone = 'O' AND first_x < 0 THEN 'right'
              WHEN first_zone = 'O' AND first_x > 0 THEN 'left'
              WHEN first_zone = 'D' AND first_x < 0 THEN 'left'
              WHEN first_zone = 'D' AND first_x > 0 THEN 'right' END AS first_side
  FROM live_rows),
live_feat AS (
  SELECT game_id, shot_idx, period, event_type, team_id, x, y, zone_code, situation_code,
         CASE WHEN event_type = 'GOAL' THEN 1 ELSE 0 END AS is_goal,
         CASE WHEN situation_code IS NULL OR situation_code = '' THEN 0
              WHEN team_id IS NOT DISTINCT FROM away_team_id THEN
                   CASE WHEN substr(situation_code, 4, 1) NOT IN ('', '1') THEN 1 ELSE 0 END
              ELSE CASE WHEN substr(situation_code, 1, 1) NOT IN ('', '1') THEN 1 ELSE 0 END
              END AS empty_net,
         CASE WHEN zone_code = 'N' THEN first_side ELSE zone_side END AS rink_side,
         zone_side, home_team_id, away_team_id, home_team_name, away_team_name,
         snapshot_ts, received_ts
  FROM zoned),
live_geo AS (
  SELECT *, CASE WHEN rink_side = 'left' THEN 89.0 ELSE -89.0 END AS net_x FROM live_feat),
live_final AS (
  SELECT game_id, shot_idx, period, event_type, team_id, x, y, zone_code, situation_code,
         is_goal, empty_net, rink_side,
         sqrt((x - net_x) * (x - net_x) + y * y) AS distance,
         CASE WHEN sqrt((x - net_x) * (x - net_x) + y * y) > 0
              THEN degrees(acos(least(abs(net_x - x) / sqrt((x - net_x) * (x - net_x) + y * y),
                                      1.0))) END AS angle,
         zone_side, home_team_id, away_team_id, home_team_name, away_team_name,
         snapshot_ts, received_ts
  FROM live_geo)""".format(source=source)


# Snapshots with a game id (exact repeats once), each game's latest snapshot, and its shots.
LIVE = """
snaps AS (SELECT DISTINCT * FROM live_snapshots WHERE id IS NOT NULL),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY snapshot_ts DESC,
                                 received_ts DESC) AS rn
    FROM snaps) WHERE rn = 1),""" + live_features("latest")

# The first-seen version of every live shot: from the earliest snapshot, ties to the
# earliest landing; a snapshot without a poll time comes last.
FIRST_SEEN = """
snaps AS (SELECT DISTINCT * FROM live_snapshots WHERE id IS NOT NULL),""" + \
    live_features("snaps") + """,
first_seen AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY game_id, shot_idx
                                 ORDER BY snapshot_ts, received_ts) AS fs_rn
    FROM live_final) WHERE fs_rn = 1)"""

# Shot and goal rows of the train and test games, with season, game type and split.
SHOTS = TIDY + """,
shot_rows AS (
  SELECT *, substr(CAST(game_id AS VARCHAR), 1, 4) AS season,
         substr(CAST(game_id AS VARCHAR), 5, 2) AS game_type
  FROM tidy WHERE event_type IN ('SHOT', 'GOAL')),
split_shots AS (
  SELECT * FROM (
    SELECT *, CASE WHEN season IN ('2015', '2016', '2017', '2018') AND game_type = '02'
                   THEN 'train'
                   WHEN season = '2019' THEN 'test' END AS split
    FROM shot_rows) WHERE split IS NOT NULL),
train_shots AS (SELECT * FROM split_shots WHERE split = 'train')"""


def scored_shots(source: str, model_name: str = "simple_both") -> str:
    """CTEs ``model`` and ``scored``: rows of ``source`` with ``p_goal`` under a stored model.

    The model's inputs are named in its ``features`` list (at most two: distance, angle).
    """
    def value(i):
        return (f"CASE m.features[{i}] WHEN 'distance' THEN s.distance "
                f"WHEN 'angle' THEN s.angle END")
    z = (f"m.intercept + m.weights[1] * {value(1)} + "
         f"CASE WHEN len(m.features) > 1 THEN m.weights[2] * {value(2)} ELSE 0 END")
    return f"""
model AS (SELECT intercept, features, weights FROM goal_models
          WHERE model_name = '{model_name}'),
scored AS (SELECT s.*, 1.0 / (1.0 + exp(-({z}))) AS p_goal FROM {source} s, model m)"""


def histogram(prefix: str, source: str, value: str, condition: str, bins: int = 8) -> str:
    """CTEs ending in ``{prefix}h(bin, lo, hi, n_yes, n_no)``: counts per equal-width bin.

    Bins span the minimum to the maximum of the non-NULL values (a zero range widened to
    +-0.5). A value's bin is the number of inner edges at or below it, so bins are closed on
    the left and the last also on the right. Every bin appears.
    """
    p = prefix
    return f"""
{p}v AS (SELECT CAST({value} AS DOUBLE) AS v, coalesce({condition}, false) AS yes
         FROM {source} WHERE {value} IS NOT NULL),
{p}r AS (SELECT CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
                CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi FROM {p}v),
{p}b AS (SELECT (SELECT count(*) FROM range(1, {bins}) e(k)
                 WHERE k * ((r.hi - r.lo) / {bins}) + r.lo <= x.v) AS bin, x.yes
         FROM {p}v x, {p}r r),
{p}e AS (SELECT CAST(b AS INTEGER) AS bin, b * ((hi - lo) / {bins}) + lo AS lo,
                CASE WHEN b + 1 >= {bins} THEN hi ELSE (b + 1) * ((hi - lo) / {bins}) + lo END
                  AS hi
         FROM {p}r, range({bins}) t(b)),
{p}h AS (SELECT e.bin, e.lo, e.hi,
                CAST(count(x.yes) FILTER (WHERE x.yes) AS BIGINT) AS n_yes,
                CAST(count(x.yes) FILTER (WHERE NOT x.yes) AS BIGINT) AS n_no
         FROM {p}e e LEFT JOIN {p}b x ON x.bin = e.bin GROUP BY e.bin, e.lo, e.hi)"""
