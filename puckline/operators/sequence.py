"""Previous-event features over each game's plays.

All of them share one window: partitioned by game, ordered by clock and then feed position.
By default the period is not part of the order, as in the source models, so periods
interleave; ``order="game"`` sorts by period first and measures time across periods.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from puckline.functions import geometry

PERIOD_SECONDS = 1200


def game_time(order: str = "clock") -> Column:
    """The time a play is ordered and measured by: the period clock, or game time."""
    if order == "clock":
        return F.col("clock_s")
    if order == "game":
        return (F.col("period") - 1) * PERIOD_SECONDS + F.col("clock_s")
    raise ValueError(f"order must be 'clock' or 'game', not {order!r}")


def play_window(order: str = "clock") -> Window:
    keys = [F.col("clock_s").asc_nulls_last()] if order == "clock" else \
        [F.col("period").asc_nulls_last(), F.col("clock_s").asc_nulls_last()]
    return Window.partitionBy("game_id").orderBy(*keys, F.col("event_idx").asc())


def with_previous_event(plays: DataFrame, order: str = "clock", rebound_rule: str = "same_type",
                        angle_col: str | None = "angle") -> DataFrame:
    """Add the previous play's type, position, clock and angle, and the features built on them.

    ``time_from_last`` is seconds since the previous play, ``dist_from_last`` the distance to
    its raw position, ``speed`` that distance over ``time_from_last + 1``. ``rebound`` is true
    when the type equals the previous type (``rebound_rule="after_shot"``: a shot or goal right
    after a shot); ``change_in_angle`` is the absolute angle change, each angle to its own net.
    """
    w = play_window(order)
    t = game_time(order)
    prev = {
        "last_event_type": F.lag("event_type").over(w),
        "last_x": F.lag("x").over(w),
        "last_y": F.lag("y").over(w),
        "last_clock_s": F.lag("clock_s").over(w),
        "_last_t": F.lag(t).over(w),
    }
    if angle_col:
        prev["last_angle"] = F.lag(angle_col).over(w)
    out = plays.withColumns(prev)
    if rebound_rule == "same_type":
        rebound = F.coalesce(F.col("event_type") == F.col("last_event_type"), F.lit(False))
    elif rebound_rule == "after_shot":
        rebound = F.coalesce(F.col("event_type").isin("SHOT", "GOAL")
                             & (F.col("last_event_type") == "SHOT"), F.lit(False))
    else:
        raise ValueError(f"unknown rebound rule {rebound_rule!r}")
    derived = {
        "time_from_last": (t - F.col("_last_t")).cast("int"),
        "dist_from_last": geometry.euclidean(F.col("x"), F.col("y"),
                                             F.col("last_x"), F.col("last_y")),
        "rebound": rebound,
    }
    out = out.withColumns(derived)
    more = {"speed": F.try_divide("dist_from_last", F.col("time_from_last") + 1)}
    if angle_col:
        more["change_in_angle"] = F.abs(F.col(angle_col) - F.col("last_angle"))
    return out.withColumns(more).drop("_last_t")


def with_opposing_team(plays: DataFrame) -> DataFrame:
    """Add ``opposing_team_id``: the two smallest distinct club ids of a game are paired.

    A game with fewer than two clubs, or a club outside the two smallest, gets NULL. The two
    smallest are running minima over the game window, so nothing is collected.
    """
    game = Window.partitionBy("game_id")
    first = F.min("team_id").over(game)
    with_first = plays.withColumn("_t1", first)
    second = F.min(F.when(F.col("team_id") > F.col("_t1"), F.col("team_id"))).over(game)
    with_both = with_first.withColumn("_t2", second)
    opp = (F.when(F.col("team_id") == F.col("_t1"), F.col("_t2"))
           .when(F.col("team_id") == F.col("_t2"), F.col("_t1")))
    return with_both.withColumn("opposing_team_id", opp).drop("_t1", "_t2")


def opposing_teams(plays: DataFrame) -> DataFrame:
    """One row per (game, club) seen in the plays, with its opponent."""
    clubs = plays.where(F.col("team_id").isNotNull()).select("game_id", "team_id").distinct()
    return with_opposing_team(clubs)
