"""Label, flag and side expressions shared by the archive and live feeds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SHOT_TYPES = ("SHOT", "GOAL")

# Live-feed play kinds that count as shots, and the archive event type each maps to.
LIVE_SHOT_KINDS = {"shot-on-goal": "SHOT", "goal": "GOAL", "missed-shot": "MISSED_SHOT"}


def goal_flag(event_type: Column) -> Column:
    """1 for a goal, 0 for anything else, a missing type included."""
    return event_type.eqNullSafe("GOAL").cast("int")


def empty_net_flag(empty_net: Column) -> Column:
    """1 when the net was empty, 0 when it was guarded or the flag is missing."""
    return F.coalesce(empty_net.cast("int"), F.lit(0))


def other_side(side: Column) -> Column:
    """The opposite rink side: ``right`` for ``left``, NULL for NULL, else ``left``."""
    return F.when(side.isNull(), F.lit(None).cast("string")) \
        .when(side == "left", F.lit("right")).otherwise(F.lit("left"))


def side_in_period(period_1_side: Column, period: Column) -> Column:
    """Side defended in ``period`` given the period-1 side; clubs switch ends each period."""
    return (F.when(period.isNull(), F.lit(None).cast("string"))
            .when(period % 2 == 1, period_1_side)
            .otherwise(other_side(period_1_side)))


def situation_empty_net(situation_code: Column, team_id: Column, away_team_id: Column) -> Column:
    """Empty-net flag from a four-digit situation code (away goalie, away skaters, home
    skaters, home goalie).

    An away shooter reads the home goalie digit (4th), any other shooter the away goalie digit
    (1st); a digit other than ``1`` means the net was empty. A NULL or empty code gives 0.
    """
    is_away = team_id.eqNullSafe(away_team_id)
    digit = F.when(is_away, F.substring(situation_code, 4, 1)) \
        .otherwise(F.substring(situation_code, 1, 1))
    return F.when(situation_code.isNull() | (situation_code == ""), F.lit(0)) \
        .when((digit != "") & (digit != "1"), F.lit(1)).otherwise(F.lit(0))


def side_from_zone(zone_code: Column, x: Column) -> Column:
    """Rink side implied by a live shot's zone and the sign of its x.

    An offensive-zone shot at x > 0 means the club attacks the +89 net, so it defends ``left``;
    a defensive-zone shot reverses that. Other zones, or x missing or 0, give NULL.
    """
    return (F.when((zone_code == "O") & (x < 0), F.lit("right"))
            .when((zone_code == "O") & (x > 0), F.lit("left"))
            .when((zone_code == "D") & (x < 0), F.lit("left"))
            .when((zone_code == "D") & (x > 0), F.lit("right")))


def round_half_even(value: Column, places: int = 2) -> Column:
    """Round half to even at ``places`` decimals on the binary value, as NumPy does."""
    scale = float(10 ** places)
    return F.rint(value * scale) / scale
