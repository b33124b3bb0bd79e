"""Composed DataFrame pipelines of the archive feed: tidy plays, context features, shot table.

Each is a ``DataFrame -> DataFrame`` chain over plays of any number of games. The plays are
exchanged on ``game_id`` once (at the game-grain side lookup); every window after that is
partitioned by game first and reuses that partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from puckline.functions import clock, flags, geometry
from puckline.operators import penalties, sequence, sides
from puckline.session import split_exchanges

TIDY_COLUMNS = ["game_id", "event_idx", "period", "clock_s", "event_type", "team_id",
                "team_name", "x", "y", "is_goal", "empty_net", "rink_side", "distance", "angle"]

CONTEXT_COLUMNS = TIDY_COLUMNS + [
    "game_seconds", "duration_s", "last_event_type", "last_x", "last_y", "last_clock_s",
    "last_angle", "time_from_last", "dist_from_last", "rebound", "change_in_angle", "speed",
    "opposing_team_id", "own_skaters", "opp_skaters", "powerplay_elapsed"]

SHOT_COLUMNS = TIDY_COLUMNS + ["season", "game_type", "split"] + CONTEXT_COLUMNS[len(TIDY_COLUMNS):]

TRAIN_SEASONS = ("2015", "2016", "2017", "2018")
TEST_SEASONS = ("2019",)
REGULAR_SEASON = "02"


def with_geometry(df: DataFrame, net_x: float = geometry.NET_X) -> DataFrame:
    """Add ``distance`` and ``angle`` to the net the play's club attacks (from ``rink_side``)."""
    x, y, side = F.col("x"), F.col("y"), F.col("rink_side")
    return df.withColumns({"distance": geometry.distance_to_net(x, y, side, net_x),
                           "angle": geometry.angle_to_net(x, y, side, net_x)})


def with_flags(df: DataFrame) -> DataFrame:
    """Add integer ``is_goal`` and ``empty_net`` labels."""
    return df.withColumns({"is_goal": flags.goal_flag(F.col("event_type")),
                           "empty_net": flags.empty_net_flag(F.col("empty_net_raw"))})


def tidy_plays(plays: DataFrame, side_table: DataFrame) -> DataFrame:
    """Plays of any type with goal and empty-net flags, rink side, distance and angle.

    ``side_table`` is a reduced side table (``sides.reduce_side_table``, or
    ``sides.infer_sides`` when no stored table exists). Extra play columns are kept.
    """
    return with_geometry(sides.side_from_table(with_flags(plays), side_table))


def with_game_times(df: DataFrame) -> DataFrame:
    """Add the legacy ``game_seconds`` and true ``duration_s`` from the game's start and end."""
    start, end = F.col("start"), F.col("end")
    return df.withColumns({"game_seconds": clock.legacy_game_seconds(start, end),
                           "duration_s": clock.duration_seconds(start, end)})


def by_game(df: DataFrame) -> DataFrame:
    """Hash-partition plays by game once; every later window and timeline branch starts with
    ``game_id``, so they reuse this exchange instead of shuffling again. More plays make more
    tasks, not larger ones."""
    split_exchanges(df.sparkSession)
    return df.repartition("game_id")


def context_features(tidy: DataFrame, order: str = "clock") -> DataFrame:
    """Add game-time, previous-event, opponent, skater-count and power-play features.

    Needs the tidy columns plus ``penalty_minutes``, ``start`` and ``end``.
    """
    out = with_game_times(by_game(tidy))
    out = sequence.with_previous_event(out, order=order)
    out = sequence.with_opposing_team(out)
    return penalties.with_penalty_features(out)


def with_season_split(df: DataFrame, train_seasons=TRAIN_SEASONS, test_seasons=TEST_SEASONS,
                      train_game_type: str = REGULAR_SEASON) -> DataFrame:
    """Add ``season``, ``game_type`` and ``split``; rows in neither split are dropped.

    Train is the train seasons' regular-season games; test is the test seasons, any type.
    """
    season, gtype = clock.season_of(F.col("game_id")), clock.game_type_of(F.col("game_id"))
    split = (F.when(season.isin(*train_seasons) & (gtype == train_game_type), F.lit("train"))
             .when(season.isin(*test_seasons), F.lit("test")))
    return (df.withColumns({"season": season, "game_type": gtype, "split": split})
            .where(F.col("split").isNotNull()))


def shots_only(df: DataFrame, kinds=flags.SHOT_TYPES) -> DataFrame:
    """Keep shots and goals. Apply after the context features, which see every play."""
    return df.where(F.col("event_type").isin(*kinds))


def shot_table(plays: DataFrame, side_table: DataFrame, order: str = "clock",
               carry: tuple[str, ...] = ()) -> DataFrame:
    """Shots and goals of the train and test games with geometry and context features.

    The split is decided before the features so Catalyst prunes other games at the scan of
    each game row; the shot filter comes after them, since previous-event and penalty
    features look at every play. ``carry`` names further play columns to keep.
    """
    split_plays = with_season_split(plays)
    featured = context_features(tidy_plays(split_plays, side_table), order=order)
    return shots_only(featured).select(*SHOT_COLUMNS, *carry)
