"""Archive-feed games: choose one file per game, set the rest aside, flatten plays.

Landed files repeat games (retries, partial downloads, re-landings). The winner of a game is
chosen on the light columns only (game id, landing time, file name) with a partial
aggregation, so a game landed thousands of times is reduced inside each map task before any
shuffle. Plays are flattened with ``posexplode`` inside each game row, and only then compared with
the winners: an exchange, if the winners are too many to broadcast, moves the few columns of each
play that a job reads, never a whole document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from puckline.functions import clock

PLAYER_ROLES = ("Winner", "Loser", "Hitter", "Hittee", "Shooter", "Goalie", "PlayerID",
                "Blocker", "PenaltyOn", "DrewBy", "ServedBy", "Scorer", "Assist")


def is_game_file(source_file):
    """Only names ending in ``.json`` are game files; ``.part``, ``.tmp``, ``.bak`` are not."""
    return source_file.endswith(".json")


def valid_game_files(archive: DataFrame) -> DataFrame:
    """Game files that hold a game: a ``.json`` name and a game id."""
    return archive.where(is_game_file(F.col("source_file")) & F.col("gamePk").isNotNull())


def winning_files(archive: DataFrame) -> DataFrame:
    """``(gamePk, source_file)`` of the file kept per game: latest landing, then greatest name."""
    light = valid_game_files(archive).select("gamePk", "landed_ts", "source_file")
    return (light.groupBy("gamePk")
            .agg(F.max(F.struct("landed_ts", "source_file")).alias("w"))
            .select("gamePk", F.col("w.source_file").alias("source_file")))


def only_kept(rows: DataFrame, archive: DataFrame) -> DataFrame:
    """Those of some rows (``game_id``, ``source_file``) that come from their game's kept file.

    A game has one winner, so rows never multiply. The rows should hold only what is needed.
    """
    winners = winning_files(archive).select(F.col("gamePk").alias("game_id"), "source_file")
    return rows.join(winners, ["game_id", "source_file"])


def kept_plays(archive: DataFrame, extra: tuple[str, ...] = (), roles: tuple[str, ...] = ()) -> DataFrame:
    """All plays of the kept files, NaN coordinates as NULL; ``extra`` as in ``explode_plays``.

    ``roles`` adds the id of the last listed player of each role.
    """
    more = tuple(dict.fromkeys((*extra, "source_file", *(("players",) if roles else ()))))
    plays = explode_plays(valid_game_files(archive), more)
    if roles:
        plays = pivot_player_roles(plays, roles, ("id",), keep_players="players" in extra)
    plays = only_kept(nan_to_null(plays), archive)
    return plays if "source_file" in extra else plays.drop("source_file")


def kept_games(archive: DataFrame) -> DataFrame:
    """The archive rows of the kept file of each game, as whole documents."""
    return valid_game_files(archive).join(winning_files(archive), ["gamePk", "source_file"],
                                          "left_semi")


def quarantined_files(archive: DataFrame) -> DataFrame:
    """Game files that are not kept, with the reason: ``no_game_id`` or ``superseded``."""
    json_files = archive.where(is_game_file(F.col("source_file"))) \
        .select("source_file", "gamePk", "landed_ts")
    kept = winning_files(archive).select("source_file")
    return (json_files.join(kept, "source_file", "left_anti")
            .select("source_file", F.col("gamePk").alias("game_id"), "landed_ts",
                    F.when(F.col("gamePk").isNull(), F.lit("no_game_id"))
                    .otherwise(F.lit("superseded")).alias("reason")))


def game_summary(games: DataFrame) -> DataFrame:
    """One row per kept game: id, file, start and end times, number of plays."""
    plays = F.col("liveData.plays.allPlays")
    return games.select(
        F.col("gamePk").alias("game_id"),
        "source_file",
        clock.parse_feed_ts(F.col("gameData.datetime.dateTime")).alias("start_ts"),
        clock.parse_feed_ts(F.col("gameData.datetime.endDateTime")).alias("end_ts"),
        F.when(plays.isNull(), F.lit(0)).otherwise(F.size(plays)).alias("n_plays"))


def explode_plays(games: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per play of each game row, in feed order.

    ``event_idx`` is the play's 0-based position in the game's list; ``clock_s`` is the
    ``MM:SS`` elapsed period time in seconds. ``extra`` names further columns to carry:
    ``players``, ``description``, ``team_link``, ``start``, ``end``, ``source_file``.
    """
    exploded = games.select(
        F.col("gamePk").alias("game_id"),
        "source_file",
        F.col("gameData.datetime.dateTime").alias("start"),
        F.col("gameData.datetime.endDateTime").alias("end"),
        F.posexplode("liveData.plays.allPlays").alias("event_idx", "p"))
    cols = {
        "game_id": F.col("game_id"),
        "event_idx": F.col("event_idx").cast("int"),
        "period": F.col("p.about.period"),
        "clock_s": clock.clock_seconds(F.col("p.about.periodTime")),
        "event_type": F.col("p.result.eventTypeId"),
        "team_id": F.col("p.team.id"),
        "team_name": F.col("p.team.name"),
        "team_tri": F.col("p.team.triCode"),
        "x": F.col("p.coordinates.x"),
        "y": F.col("p.coordinates.y"),
        "empty_net_raw": F.col("p.result.emptyNet"),
        "penalty_minutes": F.col("p.result.penaltyMinutes"),
        "secondary_type": F.col("p.result.secondaryType"),
    }
    optional = {
        "players": F.col("p.players"),
        "description": F.col("p.result.description"),
        "team_link": F.col("p.team.link"),
        "start": F.col("start"),
        "end": F.col("end"),
        "source_file": F.col("source_file"),
    }
    out = [c.alias(n) for n, c in cols.items()] + [optional[n].alias(n) for n in extra]
    return exploded.select(*out)


def nan_to_null(df: DataFrame, names=("x", "y")) -> DataFrame:
    """Coordinates that arrive as NaN become NULL, so comparisons and sums stay defined."""
    return df.withColumns({n: F.when(~F.isnan(n), F.col(n)) for n in names})


def pivot_player_roles(plays: DataFrame, roles=PLAYER_ROLES, fields=("id", "name", "link"),
                       keep_players: bool = False) -> DataFrame:
    """Add ``<role>_id``, ``<role>_name`` (and ``<role>_link``) columns per player role.

    The last listed player of a role wins, so of two assists only the second is kept. Runs
    row-locally on the ``players`` list: no shuffle.
    """
    source = {"id": "id", "name": "fullName", "link": "link"}
    new = {}
    def of_role(role):
        return lambda p: p.playerType == role

    for role in roles:
        last = F.try_element_at(F.filter("players", of_role(role)), F.lit(-1))
        for field in fields:
            new[f"{role}_{field}"] = last["player"][source[field]]
    out = plays.withColumns(new)
    return out if keep_players else out.drop("players")
