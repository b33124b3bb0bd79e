"""Jobs over the stored archive-feed tables, each a function of ``(spark, tables_dir)``.

``tables_dir`` holds one Parquet table per landed source: ``archive_games``,
``period_sides``, ``league_schedules``, ``club_schedules``, ``teams``, ``goal_models``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from puckline.functions import clock, flags
from puckline.operators import archive, penalties, profile, schedule, sequence, sides
from puckline.plans import feed_sql, pipelines
from puckline.sources.tables import read_table


# ---------------------------------------------------------------- shared building blocks

def kept_games(spark: SparkSession, tables_dir: str, *columns) -> DataFrame:
    """``game_id`` and the given columns of each game's kept file."""
    games = read_table(spark, tables_dir, "archive_games")
    narrow = archive.valid_game_files(games).select(F.col("gamePk").alias("game_id"), "source_file", *columns)
    return archive.only_kept(narrow, games).drop("source_file")


def plays(spark: SparkSession, tables_dir: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """All plays of the kept games, with NaN coordinates read as NULL."""
    return archive.kept_plays(read_table(spark, tables_dir, "archive_games"), extra)


def side_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sides.reduce_side_table(read_table(spark, tables_dir, "period_sides"))


def tidy(spark: SparkSession, tables_dir: str, extra=("start", "end")) -> DataFrame:
    return pipelines.tidy_plays(plays(spark, tables_dir, extra), side_table(spark, tables_dir))


def context(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pipelines.context_features(tidy(spark, tables_dir))


def shots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shot and goal rows of both splits with all features (the shot table)."""
    return pipelines.shot_table(plays(spark, tables_dir, ("start", "end")),
                                side_table(spark, tables_dir))


def train_shots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shots(spark, tables_dir).where(F.col("split") == "train")


def shot_geometry(spark: SparkSession, tables_dir: str, opponent: bool = False) -> DataFrame:
    """The rows of the shot table with their split, flags, side, distance and angle only.

    Context features never add or drop rows, so jobs that need only geometry and the label
    (profiles, model fits, scoring) take this plan, which has no play windows at all: plays
    are scanned, joined to the side table at the game grain and filtered, with no exchange
    of plays. ``opponent`` adds ``opposing_team_id``, taken over all plays of the game (one
    window partitioned by game).
    """
    split_plays = pipelines.with_season_split(plays(spark, tables_dir))
    if opponent:
        split_plays = sequence.with_opposing_team(split_plays)
    return pipelines.shots_only(pipelines.tidy_plays(split_plays, side_table(spark, tables_dir)))


def train_shot_geometry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shot_geometry(spark, tables_dir).where(F.col("split") == "train")


# ---------------------------------------------------------------- reading

def read_archive_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per kept game file; the rest go to ``archive_quarantine``."""
    games = read_table(spark, tables_dir, "archive_games")
    return archive.only_kept(archive.game_summary(archive.valid_game_files(games)), games)


# What read_archive_games returns, in DuckDB SQL over the stored tables.
READ_ARCHIVE_GAMES_SQL = "WITH " + feed_sql.KEPT + """
SELECT gamePk AS game_id, source_file,
       try_strptime(gameData.datetime.dateTime, '%Y-%m-%dT%H:%M:%SZ') AS start_ts,
       try_strptime(gameData.datetime.endDateTime, '%Y-%m-%dT%H:%M:%SZ') AS end_ts,
       coalesce(len(liveData.plays.allPlays), 0) AS n_plays
FROM kept"""


def archive_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Game files set aside: failed downloads and superseded copies, with the reason."""
    return archive.quarantined_files(read_table(spark, tables_dir, "archive_games"))


# What archive_quarantine returns, in DuckDB SQL: .json files other than each game's kept one.
ARCHIVE_QUARANTINE_SQL = "WITH " + feed_sql.KEPT + """
SELECT source_file, gamePk AS game_id, landed_ts,
       CASE WHEN gamePk IS NULL THEN 'no_game_id' ELSE 'superseded' END AS reason
FROM archive_games
WHERE source_file LIKE '%.json' AND source_file NOT IN (SELECT source_file FROM kept)"""


def read_side_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return side_table(spark, tables_dir)


# What read_side_table returns, in DuckDB SQL over the stored tables.
READ_SIDE_TABLE_SQL = "WITH " + feed_sql.SIDES + """
SELECT game_id, team_name, norm_x, period_1_side, CAST(n_lines AS BIGINT) AS n_lines FROM sides"""


def archive_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plays(spark, tables_dir).select(
        "game_id", "event_idx", "period", "clock_s", "event_type", "team_id", "team_name",
        "team_tri", "x", "y", "empty_net_raw", "penalty_minutes", "secondary_type")


# What archive_plays returns, in DuckDB SQL over the stored tables.
ARCHIVE_PLAYS_SQL = "WITH " + feed_sql.PLAYS + """
SELECT game_id, event_idx, period, clock_s, event_type, team_id, team_name, team_tri, x, y,
       empty_net_raw, penalty_minutes, secondary_type FROM plays"""


def flatten_structs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every nested field of the archive table as an underscore-joined column."""
    from puckline.operators.flatten import flatten_structs as flatten
    return flatten(read_table(spark, tables_dir, "archive_games"))


def flatten_live_structs(spark: SparkSession, tables_dir: str) -> DataFrame:
    from puckline.operators.flatten import flatten_structs as flatten
    return flatten(read_table(spark, tables_dir, "live_snapshots"))


# The roles that matter to a shot, of all that the operator can pivot.
SHOWN_ROLES = ("Shooter", "Goalie", "Scorer", "Assist")


def pivot_player_roles(spark: SparkSession, tables_dir: str) -> DataFrame:
    roles = archive.pivot_player_roles(plays(spark, tables_dir, ("players",)),
                                       fields=("id", "name"))
    return roles.select("game_id", "event_idx", *[f"{role}_{field}" for role in SHOWN_ROLES
                                                  for field in ("id", "name")])


# What pivot_player_roles returns, in DuckDB SQL: per role, the last listed player of it.
PIVOT_PLAYER_ROLES_SQL = "WITH " + feed_sql.PLAYS + """
SELECT game_id, event_idx, """ + ",\n       ".join(
    f"list_filter(p.players, lambda q: q.playerType = '{role}')[-1].player.{field} AS {role}_{name}"
    for role in SHOWN_ROLES for field, name in (("id", "id"), ("fullName", "name"))) + """
FROM raw"""


# ---------------------------------------------------------------- per-play columns

def season_and_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    games = kept_games(spark, tables_dir)
    return games.select("game_id", clock.season_of(F.col("game_id")).alias("season"),
                        clock.game_type_of(F.col("game_id")).alias("game_type"))


# What season_and_type returns, in DuckDB SQL over the stored tables.
SEASON_AND_TYPE_SQL = "WITH " + feed_sql.KEPT + """
SELECT gamePk AS game_id, substr(CAST(gamePk AS VARCHAR), 1, 4) AS season,
       substr(CAST(gamePk AS VARCHAR), 5, 2) AS game_type FROM kept"""


def season_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    games = kept_games(spark, tables_dir)
    return pipelines.with_season_split(games).select("game_id", "split")


# What season_split returns, in DuckDB SQL over the stored tables.
SEASON_SPLIT_SQL = "WITH " + feed_sql.KEPT + """
SELECT game_id, split FROM (
  SELECT gamePk AS game_id,
         CASE WHEN substr(CAST(gamePk AS VARCHAR), 1, 4) IN ('2015', '2016', '2017', '2018')
                   AND substr(CAST(gamePk AS VARCHAR), 5, 2) = '02' THEN 'train'
              WHEN substr(CAST(gamePk AS VARCHAR), 1, 4) = '2019' THEN 'test' END AS split
  FROM kept) WHERE split IS NOT NULL"""


def game_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    games = kept_games(spark, tables_dir, F.col("gameData.datetime.dateTime").alias("start"),
                       F.col("gameData.datetime.endDateTime").alias("end"))
    return pipelines.with_game_times(games).select("game_id", "game_seconds", "duration_s")


# What game_duration returns, in DuckDB SQL over the stored tables.
GAME_DURATION_SQL = "WITH " + feed_sql.KEPT + """,
t AS (SELECT gamePk AS game_id, gameData.datetime.dateTime AS s, gameData.datetime.endDateTime AS e
      FROM kept)
SELECT game_id,
       CASE WHEN try_strptime(s, '%Y-%m-%dT%H:%M:%SZ') IS NOT NULL
                 AND try_strptime(e, '%Y-%m-%dT%H:%M:%SZ') IS NOT NULL THEN
            CAST((CAST(substr(e, 1, 10) AS DATE) - CAST(substr(s, 1, 10) AS DATE)) * 86400
                 + (CAST(substr(e, 12, 2) AS INTEGER) - CAST(substr(s, 12, 2) AS INTEGER)) * 60
                 + (CAST(substr(e, 15, 2) AS INTEGER) - CAST(substr(s, 15, 2) AS INTEGER))
                 AS BIGINT) END AS game_seconds,
       CAST(epoch(try_strptime(e, '%Y-%m-%dT%H:%M:%SZ'))
            - epoch(try_strptime(s, '%Y-%m-%dT%H:%M:%SZ')) AS BIGINT) AS duration_s
FROM t"""


def goal_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plays(spark, tables_dir).select(
        "game_id", "event_idx", flags.goal_flag(F.col("event_type")).alias("is_goal"))


# What goal_flag returns, in DuckDB SQL over the stored tables.
GOAL_FLAG_SQL = "WITH " + feed_sql.PLAYS + """
SELECT game_id, event_idx, CASE WHEN event_type = 'GOAL' THEN 1 ELSE 0 END AS is_goal FROM plays"""


def empty_net_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plays(spark, tables_dir).select(
        "game_id", "event_idx", flags.empty_net_flag(F.col("empty_net_raw")).alias("empty_net"))


# What empty_net_flag returns, in DuckDB SQL over the stored tables.
EMPTY_NET_FLAG_SQL = "WITH " + feed_sql.PLAYS + """
SELECT game_id, event_idx, CASE WHEN empty_net_raw THEN 1 ELSE 0 END AS empty_net FROM plays"""


def side_from_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sides.side_from_table(plays(spark, tables_dir), side_table(spark, tables_dir)) \
        .select("game_id", "event_idx", "rink_side")


# What side_from_table returns, in DuckDB SQL over the stored tables.
SIDE_FROM_TABLE_SQL = "WITH " + feed_sql.TIDY + """
SELECT game_id, event_idx, rink_side FROM tidy"""


def side_from_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sides.side_from_schedule(plays(spark, tables_dir),
                                    read_table(spark, tables_dir, "league_schedules")) \
        .select("game_id", "event_idx", "home_away", "rink_side")


# What side_from_schedule returns, in DuckDB SQL: per game the last listing (fetch time,
# then date and game position) that has a line score.
SIDE_FROM_SCHEDULE_SQL = "WITH " + feed_sql.PLAYS + """,
fetched AS (SELECT fetched_ts, dates, unnest(generate_series(1, len(dates))) AS di
            FROM league_schedules),
listed AS (SELECT fetched_ts, di, dates[di].games AS games,
                  unnest(generate_series(1, len(dates[di].games))) AS gi
           FROM fetched),
listings AS (
  SELECT games[gi].gamePk AS game_id, fetched_ts, di, gi,
         games[gi].teams.home.team.name AS home_name,
         games[gi].teams.away.team.name AS away_name, games[gi].linescore.periods AS periods
  FROM listed WHERE games[gi].linescore IS NOT NULL),
picked AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY game_id
                                 ORDER BY fetched_ts DESC, di DESC, gi DESC) AS rn
    FROM listings) WHERE rn = 1),
labelled AS (
  SELECT pl.game_id, pl.event_idx,
         CASE WHEN pl.team_name = k.home_name THEN 'Home'
              WHEN pl.team_name = k.away_name THEN 'Away' ELSE '' END AS home_away,
         list_filter(k.periods, lambda q: q.num = pl.period)[1] AS per
  FROM plays pl LEFT JOIN picked k ON k.game_id = pl.game_id)
SELECT game_id, event_idx, home_away,
       CASE WHEN per IS NULL THEN ''
            WHEN home_away = 'Home' THEN coalesce(per.home.rinkSide, 'N/A')
            WHEN home_away = 'Away' THEN coalesce(per.away.rinkSide, 'N/A')
            ELSE '' END AS rink_side
FROM labelled"""


def shot_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tidy(spark, tables_dir).select("game_id", "event_idx", "rink_side", "distance")


# What shot_distance returns, in DuckDB SQL over the stored tables.
SHOT_DISTANCE_SQL = "WITH " + feed_sql.TIDY + """
SELECT game_id, event_idx, rink_side, distance FROM tidy"""


def shot_angle(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tidy(spark, tables_dir).select("game_id", "event_idx", "angle")


# What shot_angle returns, in DuckDB SQL over the stored tables.
SHOT_ANGLE_SQL = "WITH " + feed_sql.TIDY + """
SELECT game_id, event_idx, angle FROM tidy"""


def tidy_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tidy(spark, tables_dir).select(*pipelines.TIDY_COLUMNS)


# What tidy_plays returns, in DuckDB SQL over the stored tables.
TIDY_PLAYS_SQL = "WITH " + feed_sql.TIDY + """
SELECT game_id, event_idx, period, clock_s, event_type, team_id, team_name, x, y, is_goal,
       empty_net, rink_side, distance, angle FROM tidy"""


# ---------------------------------------------------------------- sequence and penalties

def _previous(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sequence.with_previous_event(tidy(spark, tables_dir))


def previous_event(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _previous(spark, tables_dir).select(
        "game_id", "event_idx", "last_event_type", "last_x", "last_y", "last_clock_s",
        "last_angle")


# What previous_event returns, in DuckDB SQL over the stored tables.
PREVIOUS_EVENT_SQL = "WITH " + feed_sql.PREVIOUS + """
SELECT game_id, event_idx, last_event_type, last_x, last_y, last_clock_s, last_angle FROM seq"""


def time_from_last_event(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sequence.with_previous_event(plays(spark, tables_dir), angle_col=None) \
        .select("game_id", "event_idx", "time_from_last")


# What time_from_last_event returns, in DuckDB SQL over the stored tables.
TIME_FROM_LAST_EVENT_SQL = "WITH " + feed_sql.PREVIOUS + """
SELECT game_id, event_idx, time_from_last FROM seq"""


def dist_from_last_event(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sequence.with_previous_event(plays(spark, tables_dir), angle_col=None) \
        .select("game_id", "event_idx", "dist_from_last")


# What dist_from_last_event returns, in DuckDB SQL over the stored tables.
DIST_FROM_LAST_EVENT_SQL = "WITH " + feed_sql.PREVIOUS + """
SELECT game_id, event_idx, dist_from_last FROM seq"""


def rebound(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sequence.with_previous_event(plays(spark, tables_dir), angle_col=None) \
        .select("game_id", "event_idx", "rebound")


# What rebound returns, in DuckDB SQL over the stored tables.
REBOUND_SQL = "WITH " + feed_sql.PREVIOUS + """
SELECT game_id, event_idx, rebound FROM seq"""


def change_in_angle(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _previous(spark, tables_dir).select("game_id", "event_idx", "change_in_angle")


# What change_in_angle returns, in DuckDB SQL over the stored tables.
CHANGE_IN_ANGLE_SQL = "WITH " + feed_sql.PREVIOUS + """
SELECT game_id, event_idx, change_in_angle FROM seq"""


def event_speed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sequence.with_previous_event(plays(spark, tables_dir), angle_col=None) \
        .select("game_id", "event_idx", "speed")


# What event_speed returns, in DuckDB SQL over the stored tables.
EVENT_SPEED_SQL = "WITH " + feed_sql.PREVIOUS + """
SELECT game_id, event_idx, dist_from_last / (time_from_last + 1) AS speed FROM seq"""


def opposing_team(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sequence.opposing_teams(plays(spark, tables_dir))


# What opposing_team returns, in DuckDB SQL over the stored tables.
OPPOSING_TEAM_SQL = "WITH " + feed_sql.PLAYS + "," + feed_sql.PENALTIES + """
SELECT DISTINCT pl.game_id, pl.team_id, o.opposing_team_id
FROM plays pl JOIN opp o ON o.game_id = pl.game_id AND o.event_idx = pl.event_idx
WHERE pl.team_id IS NOT NULL"""


def penalty_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return penalties.penalty_intervals(plays(spark, tables_dir))


# What penalty_intervals returns, in DuckDB SQL over the stored tables.
PENALTY_INTERVALS_SQL = "WITH " + feed_sql.PLAYS + "," + feed_sql.PENALTIES + """
SELECT game_id, event_idx, period, team_id, start_s, end_s FROM pens"""


def _penalty_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    by_game = pipelines.by_game(plays(spark, tables_dir))
    return penalties.with_penalty_features(sequence.with_opposing_team(by_game))


def own_skaters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _penalty_features(spark, tables_dir).select("game_id", "event_idx", "own_skaters")


# What own_skaters returns, in DuckDB SQL over the stored tables.
OWN_SKATERS_SQL = "WITH " + feed_sql.PLAYS + "," + feed_sql.PENALTIES + """
SELECT game_id, event_idx, CAST(own_skaters AS INTEGER) AS own_skaters FROM penalty_features"""


def opposing_skaters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _penalty_features(spark, tables_dir).select("game_id", "event_idx", "opp_skaters")


# What opposing_skaters returns, in DuckDB SQL over the stored tables.
OPPOSING_SKATERS_SQL = "WITH " + feed_sql.PLAYS + "," + feed_sql.PENALTIES + """
SELECT game_id, event_idx, CAST(opp_skaters AS INTEGER) AS opp_skaters FROM penalty_features"""


def active_penalty_start(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _penalty_features(spark, tables_dir).select("game_id", "event_idx",
                                                       "active_penalty_start")


# What active_penalty_start returns, in DuckDB SQL over the stored tables.
ACTIVE_PENALTY_START_SQL = "WITH " + feed_sql.PLAYS + "," + feed_sql.PENALTIES + """
SELECT game_id, event_idx, active_penalty_start FROM penalty_features"""


def powerplay_elapsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _penalty_features(spark, tables_dir).select("game_id", "event_idx",
                                                       "powerplay_elapsed")


# What powerplay_elapsed returns, in DuckDB SQL over the stored tables.
POWERPLAY_ELAPSED_SQL = "WITH " + feed_sql.PLAYS + "," + feed_sql.PENALTIES + """
SELECT game_id, event_idx, CAST(powerplay_elapsed AS INTEGER) AS powerplay_elapsed
FROM penalty_features"""


def context_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return context(spark, tables_dir).select(*pipelines.CONTEXT_COLUMNS)


# What context_features returns, in DuckDB SQL: the tidy plays beside the game-time,
# previous-event and penalty statements above, joined on the play.
CONTEXT_FEATURES_SQL = "WITH " + feed_sql.CONTEXT + """
SELECT * FROM context"""


def shots_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pipelines.shots_only(context(spark, tables_dir)).select("game_id", "event_idx",
                                                                   "event_type")


# What shots_only returns, in DuckDB SQL over the stored tables.
SHOTS_ONLY_SQL = "WITH " + feed_sql.PLAYS + """
SELECT game_id, event_idx, event_type FROM plays WHERE event_type IN ('SHOT', 'GOAL')"""


def complete_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    from puckline.operators.models import complete_cases as complete
    return complete(train_shot_geometry(spark, tables_dir)).select(
        "game_id", "event_idx", "distance", "angle", "is_goal")


# What complete_cases returns, in DuckDB SQL over the stored tables.
COMPLETE_CASES_SQL = "WITH " + feed_sql.SHOTS + """
SELECT game_id, event_idx, distance, angle, is_goal FROM train_shots
WHERE distance IS NOT NULL AND angle IS NOT NULL AND is_goal IS NOT NULL"""


def export_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shot table with player roles, player names, links and descriptors dropped.

    The ids of the players are picked inside each game's row, before any exchange.
    """
    carry = ("description", "team_link", "team_tri", "secondary_type", *profile.KEPT_ROLE_IDS)
    rows = archive.kept_plays(read_table(spark, tables_dir, "archive_games"),
                              ("start", "end", "description", "team_link"),
                              roles=tuple(name.removesuffix("_id") for name in profile.KEPT_ROLE_IDS))
    shot_rows = pipelines.shot_table(rows, side_table(spark, tables_dir), carry=carry)
    return profile.export_columns(shot_rows).select("game_id", "event_idx", *profile.KEPT_ROLE_IDS)


# What export_columns returns, in DuckDB SQL: the shot rows' last listed Winner and Loser.
EXPORT_COLUMNS_SQL = "WITH " + feed_sql.SHOTS + """
SELECT s.game_id, s.event_idx,
       list_filter(r.p.players, lambda q: q.playerType = 'Winner')[-1].player.id AS Winner_id,
       list_filter(r.p.players, lambda q: q.playerType = 'Loser')[-1].player.id AS Loser_id
FROM split_shots s JOIN raw r ON r.game_id = s.game_id AND r.event_idx = s.event_idx"""


# ---------------------------------------------------------------- schedules

def schedule_game_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return schedule.schedule_game_ids(read_table(spark, tables_dir, "league_schedules"))


# What schedule_game_ids returns, in DuckDB SQL over the stored tables.
SCHEDULE_GAME_IDS_SQL = """
WITH d AS (SELECT season, unnest(dates) AS d FROM league_schedules),
g AS (SELECT season, d.date AS date, unnest(d.games) AS g FROM d)
SELECT season, date, g.gamePk AS game_id FROM g"""


def schedule_period_sides(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sides.schedule_period_sides(read_table(spark, tables_dir, "league_schedules"))


# What schedule_period_sides returns, in DuckDB SQL over the stored tables.
SCHEDULE_PERIOD_SIDES_SQL = """
WITH d AS (SELECT unnest(dates) AS d FROM league_schedules),
g AS (SELECT unnest(d.games) AS g FROM d),
p AS (SELECT g.gamePk AS game_id, g.teams.home.team.name AS home_name,
             g.teams.away.team.name AS away_name,
             unnest(CASE WHEN len(g.linescore.periods) > 0 THEN g.linescore.periods
                         ELSE [NULL] END) AS p
      FROM g)
SELECT game_id, p.num AS period, home_name, away_name,
       coalesce(p.home.rinkSide, 'N/A') AS home_side, coalesce(p.away.rinkSide, 'N/A') AS away_side
FROM p"""


def season_game_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return schedule.season_game_ids(read_table(spark, tables_dir, "club_schedules"),
                                    read_table(spark, tables_dir, "teams"))


# What season_game_ids returns, in DuckDB SQL over the stored tables.
SEASON_GAME_IDS_SQL = """
WITH c AS (SELECT season, unnest(games) AS g FROM club_schedules
           WHERE team_abbr IN (SELECT triCode FROM teams))
SELECT DISTINCT season, g.id AS game_id FROM c WHERE g.id IS NOT NULL"""


def pending_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    return schedule.pending_games(read_table(spark, tables_dir, "league_schedules"),
                                  read_table(spark, tables_dir, "archive_games"))


# What pending_games returns, in DuckDB SQL over the stored tables.
PENDING_GAMES_SQL = """
WITH d AS (SELECT unnest(dates) AS d FROM league_schedules),
g AS (SELECT unnest(d.games) AS g FROM d)
SELECT DISTINCT g.gamePk AS game_id FROM g
WHERE g.gamePk IS NOT NULL AND g.gamePk NOT IN (
  SELECT gamePk FROM archive_games WHERE source_file LIKE '%.json' AND gamePk IS NOT NULL)"""


# ---------------------------------------------------------------- sides inferred from shots

def inferred_side_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Side table inferred from the SHOT and GOAL plays of kept games of seasons 2015-2019."""
    all_plays = plays(spark, tables_dir)
    season = clock.season_of(F.col("game_id"))
    shot_rows = all_plays.where(F.col("event_type").isin(*flags.SHOT_TYPES)
                                & season.isin("2015", "2016", "2017", "2018", "2019"))
    return sides.infer_sides(shot_rows)


def goal_rate_by_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Goal rate per distance bin, with rink sides inferred from the shots themselves."""
    inferred = inferred_side_table(spark, tables_dir)
    shot_rows = pipelines.with_flags(pipelines.shots_only(plays(spark, tables_dir)))
    featured = pipelines.with_geometry(sides.side_from_table(shot_rows, inferred))
    return profile.goal_rate_histogram(featured.where(F.col("distance").isNotNull()),
                                       "distance", bins=8)


# What goal_rate_by_distance returns, in DuckDB SQL over the stored tables.
GOAL_RATE_BY_DISTANCE_SQL = ("WITH " + feed_sql.PLAYS + """,
infer_rows AS (
  SELECT * FROM plays WHERE event_type IN ('SHOT', 'GOAL')
       AND substr(CAST(game_id AS VARCHAR), 1, 4) IN ('2015', '2016', '2017', '2018', '2019')),
per_period AS (
  SELECT game_id, period, team_name,
         CASE WHEN period % 2 = 0 THEN -median(x) ELSE median(x) END AS mx
  FROM infer_rows WHERE x IS NOT NULL GROUP BY game_id, period, team_name),
norm AS (
  SELECT c.game_id, c.team_name, n.norm_x
  FROM (SELECT DISTINCT game_id, team_name FROM infer_rows WHERE team_name IS NOT NULL) c
  LEFT JOIN (SELECT game_id, team_name, median(mx) AS norm_x FROM per_period
             GROUP BY game_id, team_name) n
    ON n.game_id = c.game_id AND n.team_name = c.team_name),
inferred AS (
  SELECT game_id, team_name,
         CASE WHEN norm_x = min(norm_x) OVER (PARTITION BY game_id) THEN 'right' ELSE 'left' END
           AS period_1_side
  FROM norm),
sided AS (
  SELECT pl.*, CASE WHEN pl.period IS NULL THEN NULL
                    WHEN pl.period % 2 = 1 THEN s.period_1_side
                    WHEN s.period_1_side IS NULL THEN NULL
                    WHEN s.period_1_side = 'left' THEN 'right' ELSE 'left' END AS rink_side
  FROM plays pl LEFT JOIN inferred s ON s.game_id = pl.game_id AND s.team_name = pl.team_name
  WHERE pl.event_type IN ('SHOT', 'GOAL')),
dist AS (
  SELECT CASE WHEN event_type = 'GOAL' THEN 1 ELSE 0 END AS is_goal,
         sqrt((x - CASE WHEN rink_side = 'left' THEN 89.0 ELSE -89.0 END)
              * (x - CASE WHEN rink_side = 'left' THEN 89.0 ELSE -89.0 END) + y * y) AS distance
  FROM sided),""" + feed_sql.histogram("g", "dist", "distance", "is_goal = 1") + """
SELECT bin, lo, hi, n_yes + n_no AS shots, n_yes AS goals,
       CASE WHEN n_yes + n_no > 0 THEN n_yes / (n_yes + n_no) END AS goal_rate FROM gh""")


# ---------------------------------------------------------------- profiles of the train shots

def distance_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.split_histogram(train_shot_geometry(spark, tables_dir), "distance",
                                   F.col("is_goal") == 1, ("goals", "non_goals"))


# What distance_histogram returns, in DuckDB SQL over the stored tables.
DISTANCE_HISTOGRAM_SQL = ("WITH " + feed_sql.SHOTS + "," + feed_sql.histogram("d", "train_shots", "distance", "is_goal = 1") + """
SELECT bin, lo, hi, n_yes AS goals, n_no AS non_goals FROM dh""")


def angle_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.split_histogram(train_shot_geometry(spark, tables_dir), "angle",
                                   F.col("is_goal") == 1, ("goals", "non_goals"))


# What angle_histogram returns, in DuckDB SQL over the stored tables.
ANGLE_HISTOGRAM_SQL = ("WITH " + feed_sql.SHOTS + "," + feed_sql.histogram("a", "train_shots", "angle", "is_goal = 1") + """
SELECT bin, lo, hi, n_yes AS goals, n_no AS non_goals FROM ah""")


def empty_net_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    goals = train_shot_geometry(spark, tables_dir).where(F.col("is_goal") == 1)
    return profile.split_histogram(goals, "distance", F.col("empty_net") == 1,
                                   ("empty_net_goals", "guarded_goals"))


# What empty_net_histogram returns, in DuckDB SQL over the stored tables.
EMPTY_NET_HISTOGRAM_SQL = ("WITH " + feed_sql.SHOTS + """,
goals AS (SELECT * FROM train_shots WHERE is_goal = 1),""" + feed_sql.histogram("e", "goals", "distance", "empty_net = 1") + """
SELECT bin, lo, hi, n_yes AS empty_net_goals, n_no AS guarded_goals FROM eh""")


def distance_angle_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.joint_histogram(train_shot_geometry(spark, tables_dir), "distance", "angle")


# What distance_angle_histogram returns, in DuckDB SQL: ten equal-width bins per axis over
# the shots with both values; a value's bin is the number of inner edges at or below it.
DISTANCE_ANGLE_HISTOGRAM_SQL = "WITH " + feed_sql.SHOTS + """,
both_v AS (SELECT CAST(distance AS DOUBLE) AS dv, CAST(angle AS DOUBLE) AS av FROM train_shots
           WHERE distance IS NOT NULL AND angle IS NOT NULL),
rng AS (SELECT CASE WHEN min(dv) = max(dv) THEN min(dv) - 0.5 ELSE min(dv) END AS dlo,
               CASE WHEN min(dv) = max(dv) THEN max(dv) + 0.5 ELSE max(dv) END AS dhi,
               CASE WHEN min(av) = max(av) THEN min(av) - 0.5 ELSE min(av) END AS alo,
               CASE WHEN min(av) = max(av) THEN max(av) + 0.5 ELSE max(av) END AS ahi
        FROM both_v),
binned AS (
  SELECT CAST((SELECT count(*) FROM range(1, 10) e(k)
               WHERE k * ((r.dhi - r.dlo) / 10) + r.dlo <= b.dv) AS INTEGER) AS dist_bin,
         CAST((SELECT count(*) FROM range(1, 10) e(k)
               WHERE k * ((r.ahi - r.alo) / 10) + r.alo <= b.av) AS INTEGER) AS angle_bin
  FROM both_v b, rng r)
SELECT dist_bin, angle_bin, count(*) AS n FROM binned
GROUP BY GROUPING SETS ((dist_bin, angle_bin), (dist_bin), (angle_bin))"""


def goal_rate_by_bin(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.goal_rate_by_bin(train_shot_geometry(spark, tables_dir), ("distance", "angle"))


# What goal_rate_by_bin returns, in DuckDB SQL over the stored tables.
GOAL_RATE_BY_BIN_SQL = ("WITH " + feed_sql.SHOTS + ","
                    + feed_sql.histogram("d", "train_shots", "distance", "is_goal = 1") + ","
                    + feed_sql.histogram("a", "train_shots", "angle", "is_goal = 1") + """
SELECT 'distance' AS feature, bin, n_yes + n_no AS shots,
       CASE WHEN n_yes + n_no > 0 THEN n_yes / (n_yes + n_no) END AS goal_rate FROM dh
UNION ALL
SELECT 'angle', bin, n_yes + n_no,
       CASE WHEN n_yes + n_no > 0 THEN n_yes / (n_yes + n_no) END FROM ah""")


def farthest_goals(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return profile.farthest_goals(tidy(spark, tables_dir), k)


# What farthest_goals returns, in DuckDB SQL over the stored tables.
FARTHEST_GOALS_SQL = "WITH " + feed_sql.TIDY + """
SELECT game_id, event_idx, distance, x, y, rink_side FROM tidy
WHERE is_goal = 1 AND empty_net = 0 AND distance IS NOT NULL
ORDER BY distance DESC, game_id, event_idx LIMIT 10"""
