"""Jobs over the stored live-feed snapshots, each a function of ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from puckline.operators import live, models, scoreboard
from puckline.plans import feed_sql
from puckline.session import run_dir
from puckline.sources.tables import read_table, table_path
from puckline.streaming import live_stream


def snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "live_snapshots")


def latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return live.latest_snapshots(snapshots(spark, tables_dir))


def latest_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return live.with_shot_features(live.snapshot_shots(latest(spark, tables_dir)))


def simple_both(spark: SparkSession, tables_dir: str, name: str = models.DEFAULT_MODEL) -> dict:
    return models.choose_model(models.stored_models(read_table(spark, tables_dir, "goal_models")),
                               name)


def read_live_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshots with a game id, exact repeats once (``failed_live_payloads`` counts the rest)."""
    return live.snapshot_summaries(snapshots(spark, tables_dir))


# What read_live_snapshots returns, in DuckDB SQL over the stored tables.
READ_LIVE_SNAPSHOTS_SQL = """
SELECT DISTINCT id AS game_id, snapshot_ts, received_ts, period, gameState AS game_state,
       homeTeam.id AS home_team_id, awayTeam.id AS away_team_id,
       coalesce(len(plays), 0) AS n_plays
FROM (SELECT DISTINCT * FROM live_snapshots WHERE id IS NOT NULL)"""


def failed_live_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return live.failed_payloads(snapshots(spark, tables_dir))


# What failed_live_payloads returns, in DuckDB SQL.
FAILED_LIVE_PAYLOADS_SQL = """
SELECT count(*) AS n_failed FROM live_snapshots WHERE id IS NULL"""


def live_shots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return live.distinct_snapshot_shots(snapshots(spark, tables_dir)).select(*live.LIVE_SHOT_COLUMNS)


# What live_shots returns, in DuckDB SQL over the stored tables.
LIVE_SHOTS_SQL = """
WITH snaps AS (SELECT DISTINCT * FROM live_snapshots WHERE id IS NOT NULL),
sl AS (SELECT *, list_filter(plays, lambda p: p.typeDescKey IN ('shot-on-goal', 'goal',
                                                                'missed-shot')) AS shots
       FROM snaps),
li AS (SELECT *, unnest(generate_series(1, len(shots))) AS i FROM sl)
SELECT id AS game_id, snapshot_ts, received_ts, CAST(i - 1 AS INTEGER) AS shot_idx, period,
       CASE shots[i].typeDescKey WHEN 'shot-on-goal' THEN 'SHOT' WHEN 'goal' THEN 'GOAL'
            ELSE 'MISSED_SHOT' END AS event_type,
       shots[i].details.eventOwnerTeamId AS team_id, shots[i].details.xCoord AS x,
       shots[i].details.yCoord AS y, shots[i].details.zoneCode AS zone_code,
       shots[i].situationCode AS situation_code,
       homeTeam.id AS home_team_id, homeTeam.name.default AS home_team_name,
       homeTeam.abbrev AS home_abbrev, awayTeam.id AS away_team_id,
       awayTeam.name.default AS away_team_name, awayTeam.abbrev AS away_abbrev
FROM li"""


def live_shot_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_features(spark, tables_dir).select(*live.SHOT_FEATURE_COLUMNS)


# What live_shot_features returns, in DuckDB SQL over the stored tables.
LIVE_SHOT_FEATURES_SQL = "WITH " + feed_sql.LIVE + """
SELECT game_id, shot_idx, period, event_type, team_id, x, y, zone_code, situation_code,
       is_goal, empty_net, rink_side, distance, angle FROM live_final"""


def situation_empty_net(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_features(spark, tables_dir).select("game_id", "shot_idx", "empty_net")


# What situation_empty_net returns, in DuckDB SQL over the stored tables.
SITUATION_EMPTY_NET_SQL = "WITH " + feed_sql.LIVE + """
SELECT game_id, shot_idx, empty_net FROM live_final"""


def side_from_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    return live.with_shot_features(live.snapshot_shots(latest(spark, tables_dir)), fill="none") \
        .select("game_id", "shot_idx", "rink_side")


# What side_from_zone returns, in DuckDB SQL over the stored tables.
SIDE_FROM_ZONE_SQL = "WITH " + feed_sql.LIVE + """
SELECT game_id, shot_idx, zone_side AS rink_side FROM live_final"""


def neutral_zone_side(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_features(spark, tables_dir).select("game_id", "shot_idx", "rink_side")


# What neutral_zone_side returns, in DuckDB SQL over the stored tables.
NEUTRAL_ZONE_SIDE_SQL = "WITH " + feed_sql.LIVE + """
SELECT game_id, shot_idx, rink_side FROM live_final"""


def latest_shot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return live.latest_shot(latest(spark, tables_dir))


# What latest_shot returns, in DuckDB SQL over the stored tables.
LATEST_SHOT_SQL = "WITH " + feed_sql.LIVE + """
SELECT id AS game_id, CAST(len(shots) AS BIGINT) AS n_shots,
       CAST(len(shots) - 1 AS INTEGER) AS last_shot_idx,
       CASE shots[len(shots)].typeDescKey WHEN 'shot-on-goal' THEN 'SHOT' WHEN 'goal' THEN 'GOAL'
            ELSE 'MISSED_SHOT' END AS last_event_type,
       shots[len(shots)].details.xCoord AS last_x, shots[len(shots)].details.yCoord AS last_y
FROM shot_lists WHERE len(shots) > 0"""


def game_clock(spark: SparkSession, tables_dir: str) -> DataFrame:
    return live.game_clock(latest(spark, tables_dir))


# What game_clock returns, in DuckDB SQL over the stored tables.
GAME_CLOCK_SQL = "WITH " + feed_sql.LIVE + """
SELECT id AS game_id, period, coalesce(plays[len(plays)].timeRemaining, 'N/A') AS time_remaining
FROM latest"""


def team_goal_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoreboard.team_goal_totals(live.snapshot_shots(latest(spark, tables_dir)))


# What team_goal_totals returns, in DuckDB SQL over the stored tables.
TEAM_GOAL_TOTALS_SQL = "WITH " + feed_sql.LIVE + """,
t AS (SELECT game_id,
             count(*) FILTER (WHERE team_id = home_team_id AND event_type = 'GOAL') AS home,
             count(*) FILTER (WHERE team_id = away_team_id AND event_type = 'GOAL') AS away
      FROM live_rows GROUP BY game_id)
SELECT game_id, 'Home' AS label, CAST(home AS BIGINT) AS goals FROM t
UNION ALL SELECT game_id, 'Away', CAST(away AS BIGINT) FROM t"""


def first_seen_scored(spark: SparkSession, tables_dir: str,
                      model_name: str = models.DEFAULT_MODEL) -> DataFrame:
    """Batch form of the scored-shot stream: first-seen version of every shot, scored."""
    first = live_stream.first_seen_shots(snapshots(spark, tables_dir))
    return live_stream.scored_shots(first, simple_both(spark, tables_dir, model_name))


def xg_scoreboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoreboard.xg_scoreboard(first_seen_scored(spark, tables_dir))


# The first-seen shots scored with the stored simple_both model (NULL when an input is NULL).
SCORED_FIRST_SEEN = "WITH " + feed_sql.FIRST_SEEN + """,
model AS (SELECT intercept, features, weights FROM goal_models
          WHERE model_name = 'simple_both'),
scored AS (
  SELECT *, 1.0 / (1.0 + exp(-((SELECT intercept FROM model)
    + (SELECT weights[list_position(features, 'distance')] FROM model) * distance
    + (SELECT weights[list_position(features, 'angle')] FROM model) * angle))) AS goal_prob
  FROM first_seen)"""

# What xg_scoreboard returns, in DuckDB SQL; rounding is half-to-even at two places.
XG_SCOREBOARD_SQL = SCORED_FIRST_SEEN + """,
totals AS (
  SELECT game_id,
         min(home_team_name) AS home_name, min(away_team_name) AS away_name,
         count(*) FILTER (WHERE team_id = home_team_id AND event_type = 'GOAL') AS home_goals,
         count(*) FILTER (WHERE team_id = away_team_id AND event_type = 'GOAL') AS away_goals,
         coalesce(sum(goal_prob) FILTER (WHERE team_id = home_team_id), 0.0) AS home_xg,
         coalesce(sum(goal_prob) FILTER (WHERE team_id = away_team_id), 0.0) AS away_xg
  FROM scored GROUP BY game_id),
board AS (
  SELECT game_id, 'home' AS side, home_name AS team_name, home_goals AS goals,
         round_even(home_xg * 100, 0) / 100 AS xg FROM totals
  UNION ALL
  SELECT game_id, 'away', away_name, away_goals, round_even(away_xg * 100, 0) / 100 FROM totals)
SELECT game_id, side, team_name, CAST(goals AS BIGINT) AS goals, xg,
       round_even((goals - xg) * 100, 0) / 100 AS diff
FROM board"""


def running_xg(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoreboard.running_xg(first_seen_scored(spark, tables_dir))


# What running_xg returns, in DuckDB SQL.
RUNNING_XG_SQL = SCORED_FIRST_SEEN + """
SELECT game_id, shot_idx, team_id,
       CAST(count(*) FILTER (WHERE event_type = 'GOAL') OVER w AS BIGINT) AS cum_goals,
       coalesce(sum(goal_prob) OVER w, 0.0) AS cum_xg
FROM scored
WINDOW w AS (PARTITION BY game_id, team_id ORDER BY shot_idx
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""


# ---------------------------------------------------------------- streaming jobs

STREAM_SHOT_COLUMNS = ["game_id", "shot_idx", "period", "event_type", "team_id", "x", "y",
                       "zone_code", "is_goal", "empty_net", "rink_side", "distance", "angle",
                       "snapshot_ts", "received_ts"]
NEW_SHOT_COLUMNS = STREAM_SHOT_COLUMNS[:-2]
SCORING_COLUMNS = NEW_SHOT_COLUMNS[:8] + ["situation_code"] + NEW_SHOT_COLUMNS[8:]


def stream_shot_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = live_stream.run_shot_features(spark, table_path(tables_dir, "live_snapshots"),
                                           run_dir(spark, "stream_shot_features"))
    return spark.read.parquet(folder).select(*STREAM_SHOT_COLUMNS)


# What stream_shot_features ends with, in DuckDB SQL: every distinct snapshot's own shots.
STREAM_SHOT_FEATURES_SQL = """WITH
snaps AS (SELECT DISTINCT * FROM live_snapshots WHERE id IS NOT NULL),""" + \
    feed_sql.live_features("snaps") + """
SELECT """ + ", ".join(STREAM_SHOT_COLUMNS) + " FROM live_final"


def stream_new_shots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _scored_shots(spark, tables_dir).select(*NEW_SHOT_COLUMNS)


# What stream_new_shots ends with, in DuckDB SQL.
STREAM_NEW_SHOTS_SQL = "WITH " + feed_sql.FIRST_SEEN + """
SELECT """ + ", ".join(NEW_SHOT_COLUMNS) + " FROM first_seen"


def _live_scoring(spark: SparkSession, tables_dir: str):
    out = run_dir(spark, "live_scoring")
    return live_stream.run_live_scoring(spark, table_path(tables_dir, "live_snapshots"),
                                        simple_both(spark, tables_dir), out)


def _scored_shots(spark: SparkSession, tables_dir: str) -> DataFrame:
    scored_path, _ = _live_scoring(spark, tables_dir)
    return live_stream.current_shots(spark, scored_path)


def stream_scored_shots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _scored_shots(spark, tables_dir).select(*NEW_SHOT_COLUMNS, "goal_prob")


# What stream_scored_shots ends with, in DuckDB SQL.
STREAM_SCORED_SHOTS_SQL = SCORED_FIRST_SEEN + """
SELECT """ + ", ".join(NEW_SHOT_COLUMNS) + ", goal_prob FROM scored"


def live_scoring_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole scoring job; returns the appended scored shots (the scoreboard is written
    beside them)."""
    return _scored_shots(spark, tables_dir).select(*SCORING_COLUMNS, "goal_prob")


# The scored shots with the situation code of each.
LIVE_SCORING_STREAM_SQL = SCORED_FIRST_SEEN + """
SELECT """ + ", ".join(SCORING_COLUMNS) + ", goal_prob FROM scored"


def score_landed(spark: SparkSession, tables_dir: str, landing: str, out_dir: str,
                 model_name: str = models.DEFAULT_MODEL) -> DataFrame:
    """Score what landed since the last run with a stored model, and return all scored shots.

    The stream goes on from ``out_dir``, also with another model: then only shots not seen before
    are scored with it. An unknown name is an error, and nothing is written.
    """
    model = simple_both(spark, tables_dir, model_name)
    scored_path, _ = live_stream.run_live_scoring(spark, landing, model, out_dir, model_name=model_name)
    return live_stream.current_shots(spark, scored_path).select(
        "game_id", "shot_idx", "event_type", "distance", "angle", "model_name", "goal_prob")


def stream_scoreboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, board_path = _live_scoring(spark, tables_dir)
    return live_stream.current_scoreboard(spark, board_path)


# The scoreboard after the whole table has streamed equals the batch scoreboard.
STREAM_SCOREBOARD_SQL = XG_SCOREBOARD_SQL

