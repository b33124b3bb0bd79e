"""League and club schedules: which games exist, and which are still to be fetched."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from puckline.operators import archive


def schedule_game_ids(league_schedules: DataFrame) -> DataFrame:
    """One row per game listing of the league schedules, repeats kept."""
    dates = league_schedules.select("season", F.explode("dates").alias("d"))
    games = dates.select("season", F.col("d.date").alias("date"),
                         F.explode("d.games").alias("g"))
    return games.select("season", "date", F.col("g.gamePk").alias("game_id"))


def season_game_ids(club_schedules: DataFrame, teams: DataFrame,
                    season: str | None = None) -> DataFrame:
    """Distinct game ids per season from the schedules of clubs in the team list.

    Clubs match on the exact three-letter code, inactive clubs included; a game listed by both
    clubs, or twice by one, appears once. The team list is a fixed, small dimension.
    """
    clubs = teams.select(F.col("triCode").alias("team_abbr")).where(F.col("team_abbr").isNotNull())
    listed = club_schedules if season is None else club_schedules.where(F.col("season") == season)
    kept = listed.join(F.broadcast(clubs.distinct()), "team_abbr", "left_semi")
    ids = kept.select("season", F.explode("games.id").alias("game_id"))
    return ids.where(F.col("game_id").isNotNull()).distinct()


def pending_games(league_schedules: DataFrame, archive_games: DataFrame) -> DataFrame:
    """Scheduled games without a stored game file (any ``.json`` file with a game id)."""
    scheduled = schedule_game_ids(league_schedules).select("game_id") \
        .where(F.col("game_id").isNotNull()).distinct()
    stored = archive.valid_game_files(archive_games).select(F.col("gamePk").alias("game_id"))
    return scheduled.join(stored, "game_id", "left_anti")
