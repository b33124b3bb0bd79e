"""Live-feed snapshots: clean them, pick each game's latest, and turn them into shots.

Each snapshot holds every play of its game so far. Shots are taken from the snapshot's own
``plays`` list with array functions (filter, index, first element) before exploding, so a
snapshot is featured on its own row: the same code serves batches and streams, and the
neutral-zone fill needs no window over the game.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from puckline.functions import flags, geometry

SNAPSHOT_KEY = ("game_id", "snapshot_ts", "received_ts")


def with_payload_digest(snapshots: DataFrame) -> DataFrame:
    """Snapshots with a game id and a digest of the whole payload, which tells repeats apart."""
    return snapshots.where(F.col("id").isNotNull()).withColumn(
        "payload", F.sha2(F.to_json(F.struct(*snapshots.columns)), 256))


def snapshot_summaries(snapshots: DataFrame) -> DataFrame:
    """``snapshot_summary`` of every valid snapshot, exact repeats once.

    A digest of the payload stands for it, so no play list is exchanged.
    """
    return snapshot_summary(with_payload_digest(snapshots), "payload").dropDuplicates().drop("payload")


def distinct_snapshot_shots(snapshots: DataFrame) -> DataFrame:
    """The shots of every valid snapshot, exact repeats of a snapshot once.

    Shots are cut from each snapshot in its own row; only they and the payload's digest are exchanged.
    """
    shots = snapshot_shots(with_payload_digest(snapshots), more=("payload",))
    return shots.dropDuplicates([*SNAPSHOT_KEY, "payload", "shot_idx"]).drop("payload")


def failed_payloads(snapshots: DataFrame) -> DataFrame:
    """Count of failed payloads (rows without a game id)."""
    return snapshots.where(F.col("id").isNull()).agg(F.count(F.lit(1)).alias("n_failed"))


def snapshot_summary(snapshots: DataFrame, *more: str) -> DataFrame:
    """One row per snapshot: ids, times, state, teams and the number of plays so far."""
    plays = F.col("plays")
    return snapshots.select(
        F.col("id").alias("game_id"), "snapshot_ts", "received_ts", "period",
        F.col("gameState").alias("game_state"),
        F.col("homeTeam.id").alias("home_team_id"), F.col("awayTeam.id").alias("away_team_id"),
        F.when(plays.isNull(), F.lit(0)).otherwise(F.size(plays)).alias("n_plays"), *more)


def latest_snapshots(snapshots: DataFrame) -> DataFrame:
    """Each game's snapshot with the latest ``snapshot_ts``, then the latest ``received_ts``.

    The choice is made on the times alone, with a partial aggregate; play lists are read only
    for the chosen snapshots. A game polled far more often than the others burdens no task.
    """
    chosen = (snapshots.where(F.col("id").isNotNull()).groupBy(F.col("id").alias("g"))
              .agg(F.max(F.struct("snapshot_ts", "received_ts")).alias("t"))
              .select("g", F.col("t.snapshot_ts").alias("s"), F.col("t.received_ts").alias("r")))
    # One row a game is chosen, so an inner join repeats nothing. A semi join would be moved below
    # what the caller cut from the snapshots.
    return (snapshots.join(chosen, (F.col("id") == F.col("g"))
                           & F.col("snapshot_ts").eqNullSafe(F.col("s"))
                           & F.col("received_ts").eqNullSafe(F.col("r")))
            .dropDuplicates(["id"]).select(*snapshots.columns))


def shot_plays(plays: Column, kinds=tuple(flags.LIVE_SHOT_KINDS)) -> Column:
    """The snapshot's shot-like plays, in feed order."""
    return F.filter(plays, lambda p: p["typeDescKey"].isin(*kinds))


def _event_type(kind: Column) -> Column:
    out = None
    for key, value in flags.LIVE_SHOT_KINDS.items():
        out = (F.when(kind == key, F.lit(value)) if out is None
               else out.when(kind == key, F.lit(value)))
    return out


def snapshot_shots(snapshots: DataFrame, kinds=tuple(flags.LIVE_SHOT_KINDS),
                   more: tuple[str, ...] = ()) -> DataFrame:
    """One row per shot-like play of each snapshot, with both teams and the snapshot period.

    ``shot_idx`` is the play's position among the snapshot's shots; ``first_side`` is the
    zone-implied side of the snapshot's first shot (for neutral-zone fills). A snapshot
    without shots gives no rows. ``more`` names further columns to carry.
    """
    shots = shot_plays(F.col("plays"), kinds)
    first = F.try_element_at(shots, F.lit(1))
    first_x = first["details"]["xCoord"]
    first_side = flags.side_from_zone(first["details"]["zoneCode"],
                                      F.when(~F.isnan(first_x), first_x))
    exploded = snapshots.select(
        F.col("id").alias("game_id"), "snapshot_ts", "received_ts", "period",
        F.col("homeTeam.id").alias("home_team_id"),
        F.col("homeTeam.name.default").alias("home_team_name"),
        F.col("homeTeam.abbrev").alias("home_abbrev"),
        F.col("awayTeam.id").alias("away_team_id"),
        F.col("awayTeam.name.default").alias("away_team_name"),
        F.col("awayTeam.abbrev").alias("away_abbrev"),
        first_side.alias("first_side"), *more,
        F.posexplode(shots).alias("shot_idx", "p"))
    return exploded.select(
        "game_id", "snapshot_ts", "received_ts", F.col("shot_idx").cast("int"), "period",
        _event_type(F.col("p.typeDescKey")).alias("event_type"),
        F.col("p.details.eventOwnerTeamId").alias("team_id"),
        F.when(~F.isnan("p.details.xCoord"), F.col("p.details.xCoord")).alias("x"),
        F.when(~F.isnan("p.details.yCoord"), F.col("p.details.yCoord")).alias("y"),
        F.col("p.details.zoneCode").alias("zone_code"),
        F.col("p.situationCode").alias("situation_code"),
        "home_team_id", "home_team_name", "home_abbrev",
        "away_team_id", "away_team_name", "away_abbrev", "first_side", *more)


LIVE_SHOT_COLUMNS = ["game_id", "snapshot_ts", "received_ts", "shot_idx", "period",
                     "event_type", "team_id", "x", "y", "zone_code", "situation_code",
                     "home_team_id", "home_team_name", "home_abbrev", "away_team_id",
                     "away_team_name", "away_abbrev"]

SHOT_FEATURE_COLUMNS = ["game_id", "shot_idx", "period", "event_type", "team_id", "x", "y",
                        "zone_code", "situation_code", "is_goal", "empty_net", "rink_side",
                        "distance", "angle"]


def with_shot_features(shots: DataFrame, fill: str = "first_shot") -> DataFrame:
    """Goal flag, empty net from the situation code, rink side, distance and angle.

    The side comes from the zone and x sign; a neutral-zone shot takes the side of the
    snapshot's first shot, even when that is NULL (``fill="first_shot"``, as the source
    dashboard does), or keeps NULL (``fill="none"``).
    """
    zone_side = flags.side_from_zone(F.col("zone_code"), F.col("x"))
    if fill == "first_shot":
        side = F.when(F.col("zone_code") == "N", F.col("first_side")).otherwise(zone_side)
    elif fill == "none":
        side = zone_side
    else:
        raise ValueError(f"unknown fill {fill!r}")
    out = shots.withColumns({
        "is_goal": flags.goal_flag(F.col("event_type")),
        "empty_net": flags.situation_empty_net(F.col("situation_code"), F.col("team_id"),
                                               F.col("away_team_id")),
        "rink_side": side,
    })
    x, y, s = F.col("x"), F.col("y"), F.col("rink_side")
    return out.withColumns({"distance": geometry.distance_to_net(x, y, s),
                            "angle": geometry.angle_to_net(x, y, s)})


def with_same_team_side(latest: DataFrame) -> DataFrame:
    """Rink side of every shot, one snapshot a game; a neutral-zone shot takes the side of its
    club's first shot with a known side in the same period, which may come later.

    ``play_period`` counts the period starts before the shot in the snapshot's plays.
    """
    plays = latest.select(F.col("id").alias("game_id"), F.posexplode("plays").alias("at", "p"))
    before = Window.partitionBy("game_id").orderBy("at")
    kind, details = F.col("p.typeDescKey"), F.col("p.details")
    x = F.when(~F.isnan(details.xCoord), details.xCoord)
    shots = (plays.withColumn("play_period", F.count_if(kind == "period-start").over(before))
             .where(kind.isin(*flags.LIVE_SHOT_KINDS))
             .select("game_id", (F.row_number().over(before) - 1).cast("int").alias("shot_idx"),
                     F.col("play_period").cast("int").alias("play_period"),
                     details.eventOwnerTeamId.alias("team_id"), details.zoneCode.alias("zone"),
                     flags.side_from_zone(details.zoneCode, x).alias("known")))
    club = Window.partitionBy("game_id", "play_period", "team_id").orderBy("shot_idx") \
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    followed = F.when(F.col("team_id").isNotNull(), F.first("known", ignorenulls=True).over(club))
    return shots.withColumn(
        "rink_side", F.when(F.col("zone") == "N", followed).otherwise(F.col("known"))) \
        .select("game_id", "shot_idx", "play_period", "team_id", "rink_side")


def latest_shot(latest: DataFrame) -> DataFrame:
    """Shot count and last shot of each game's latest snapshot; no row without shots."""
    shots = shot_plays(F.col("plays"))
    last = F.try_element_at(shots, F.lit(-1))
    n = F.size(shots)
    return (latest.where(F.coalesce(n, F.lit(0)) > 0)
            .select(F.col("id").alias("game_id"), n.cast("bigint").alias("n_shots"),
                    (n - 1).alias("last_shot_idx"),
                    _event_type(last["typeDescKey"]).alias("last_event_type"),
                    last["details"]["xCoord"].alias("last_x"),
                    last["details"]["yCoord"].alias("last_y")))


def game_clock(latest: DataFrame) -> DataFrame:
    """Current period and time remaining of the last play of any type (``N/A`` if none)."""
    last = F.try_element_at(F.col("plays"), F.lit(-1))
    return latest.select(F.col("id").alias("game_id"), "period",
                         F.coalesce(last["timeRemaining"], F.lit("N/A")).alias("time_remaining"))
