"""Rink sides: which net a club attacks in each period.

Three sources: the side table (period-1 side per game and club name), the league schedule's
line scores (side per game, period and home/away club), and inference from where a club's
shots were taken. Lookups are reduced to one row per key before joining, so plays never
multiply, and they join at the game grain: plays already partitioned by game keep their
partitioning, and only the small lookup moves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from puckline.functions import flags


def reduce_side_table(period_sides: DataFrame) -> DataFrame:
    """One row per ``(game_id, team_name)`` exactly as stored: the last line wins.

    The last line's side and ``norm_x`` are kept even when NULL; ``n_lines`` counts the lines.
    Partial aggregation reduces repeated keys inside each map task before the shuffle.
    """
    return (period_sides
            .groupBy(F.col("gamePk").alias("game_id"), "team_name")
            .agg(F.max_by(F.struct("norm_x", "period_1_side"), "line_no").alias("last"),
                 F.count(F.lit(1)).alias("n_lines"))
            .select("game_id", "team_name", "last.norm_x", "last.period_1_side", "n_lines"))


def _sides_by_game(side_table: DataFrame) -> DataFrame:
    """Per game, the list of its clubs' period-1 sides (a few entries per game)."""
    return (side_table.groupBy("game_id")
            .agg(F.collect_list(F.struct("team_name", "period_1_side")).alias("_sides")))


def side_from_table(plays: DataFrame, side_table: DataFrame) -> DataFrame:
    """Add ``rink_side`` from a reduced side table, matched on game and exact club name.

    Odd periods take the period-1 side, even periods the other side; no match, a NULL club
    or a NULL period give NULL.
    """
    joined = plays.join(_sides_by_game(side_table), "game_id", "left")
    match = F.try_element_at(
        F.filter("_sides", lambda s: s.team_name == F.col("team_name")), F.lit(1))
    return (joined.withColumn("rink_side", flags.side_in_period(match["period_1_side"],
                                                                F.col("period")))
            .drop("_sides"))


def schedule_listings(league_schedules: DataFrame) -> DataFrame:
    """One row per game listing of the league schedules, with its listing order."""
    dates = league_schedules.select("season", "fetched_ts",
                                    F.posexplode("dates").alias("date_pos", "d"))
    games = dates.select("season", "fetched_ts", "date_pos", F.col("d.date").alias("date"),
                         F.posexplode("d.games").alias("game_pos", "g"))
    return games.select(
        "season", "date",
        F.col("g.gamePk").alias("game_id"),
        F.struct("fetched_ts", "date_pos", "game_pos").alias("listing_order"),
        F.col("g.teams.home.team.name").alias("home_name"),
        F.col("g.teams.away.team.name").alias("away_name"),
        F.col("g.linescore").alias("linescore"))


def schedule_period_sides(league_schedules: DataFrame) -> DataFrame:
    """Per game listing and period: home and away names and the sides they defend.

    A listing without a line score or periods gives one row with period NULL; a missing side
    reads ``N/A``; repeated listings give repeated rows.
    """
    listings = schedule_listings(league_schedules)
    rows = listings.select("game_id", "home_name", "away_name",
                           F.explode_outer("linescore.periods").alias("p"))
    return rows.select(
        "game_id",
        F.col("p.num").alias("period"),
        "home_name", "away_name",
        F.coalesce(F.col("p.home.rinkSide"), F.lit("N/A")).alias("home_side"),
        F.coalesce(F.col("p.away.rinkSide"), F.lit("N/A")).alias("away_side"))


def side_from_schedule(plays: DataFrame, league_schedules: DataFrame) -> DataFrame:
    """Add ``home_away`` and ``rink_side`` from the schedule's line scores.

    Per game the last listing that has a line score is used. ``home_away`` is ``Home`` or
    ``Away`` by exact club name, else ``''``; ``rink_side`` is that club's side in the play's
    period (``N/A`` when the side is missing), ``''`` when the period or the club is unmatched.
    """
    listings = schedule_listings(league_schedules).where(F.col("linescore").isNotNull())
    lookup = (listings.groupBy("game_id")
              .agg(F.max_by(F.struct("home_name", "away_name",
                                     F.col("linescore.periods").alias("periods")),
                            "listing_order").alias("_sched")))
    joined = plays.join(lookup, "game_id", "left")
    team = F.col("team_name")
    is_home = team == F.col("_sched.home_name")
    is_away = team == F.col("_sched.away_name")
    home_away = (F.when(F.coalesce(is_home, F.lit(False)), F.lit("Home"))
                 .when(F.coalesce(is_away, F.lit(False)), F.lit("Away")).otherwise(F.lit("")))
    period = F.try_element_at(
        F.filter("_sched.periods", lambda p: p.num == F.col("period")), F.lit(1))
    side = (F.when(period.isNull(), F.lit(""))
            .when(home_away == "Home", F.coalesce(period["home"]["rinkSide"], F.lit("N/A")))
            .when(home_away == "Away", F.coalesce(period["away"]["rinkSide"], F.lit("N/A")))
            .otherwise(F.lit("")))
    return joined.withColumns({"home_away": home_away, "rink_side": side}).drop("_sched")


def infer_sides(shots: DataFrame) -> DataFrame:
    """Infer each club's period-1 side per game from its shot positions, as a side table.

    Per (game, period, club) take the exact median x, negate it in even periods, and take
    the median of those per (game, club) as ``norm_x``. Per game the club(s) with the lowest
    ``norm_x`` defend ``right`` (a tie makes both ``right``), all others ``left``, a club
    without positions included. Medians run per game-period-club group, a few dozen shots.
    """
    # Medians ignore NULL, so clubs without positions stay, with a NULL norm_x.
    per_period = (shots.where(F.col("team_name").isNotNull())
                  .groupBy("game_id", "period", "team_name")
                  .agg(F.median("x").alias("mx"))
                  .withColumn("mx", F.when(F.col("period") % 2 == 0, -F.col("mx"))
                              .otherwise(F.col("mx"))))
    norm = per_period.groupBy("game_id", "team_name").agg(F.median("mx").alias("norm_x"))
    lowest = F.min("norm_x").over(Window.partitionBy("game_id"))
    return norm.select(
        "game_id", "team_name", "norm_x",
        F.when(F.col("norm_x") == lowest, F.lit("right")).otherwise(F.lit("left"))
        .alias("period_1_side"))

