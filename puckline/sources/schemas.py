"""Declared schemas of the landed tables. Readers never infer types.

A field the landed files lack reads as NULL; fields the files carry beyond these are ignored.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, D, B, TS = (T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(),
                     T.BooleanType(), T.TimestampType())


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


FEED_TEAM = _struct(("id", I), ("name", S), ("link", S), ("triCode", S))

ARCHIVE_PLAY = _struct(
    ("players", T.ArrayType(_struct(
        ("player", _struct(("id", L), ("fullName", S), ("link", S))),
        ("playerType", S)))),
    ("result", _struct(("event", S), ("eventCode", S), ("eventTypeId", S), ("description", S),
                       ("secondaryType", S), ("penaltyMinutes", I), ("emptyNet", B))),
    ("about", _struct(("eventIdx", I), ("eventId", I), ("period", I), ("periodType", S),
                      ("ordinalNum", S), ("periodTime", S), ("periodTimeRemaining", S),
                      ("dateTime", S))),
    ("coordinates", _struct(("x", D), ("y", D))),
    ("team", FEED_TEAM),
)

# One row per landed archive-feed file.
ARCHIVE_GAMES = _struct(
    ("source_file", S),
    ("gamePk", L),
    ("landed_ts", TS),
    ("gameData", _struct(
        ("datetime", _struct(("dateTime", S), ("endDateTime", S))),
        ("game", _struct(("pk", L), ("season", S), ("type", S))),
        ("teams", _struct(("away", FEED_TEAM), ("home", FEED_TEAM))))),
    ("liveData", _struct(("plays", _struct(("allPlays", T.ArrayType(ARCHIVE_PLAY)))))),
)

# The body of an archive-feed file as fetched (no landing columns).
ARCHIVE_DOCUMENT = _struct(*[(f.name, f.dataType) for f in ARCHIVE_GAMES.fields
                             if f.name not in ("source_file", "landed_ts")])

LIVE_TEAM = _struct(("id", I), ("name", _struct(("default", S))), ("abbrev", S))

LIVE_PLAY = _struct(
    ("eventId", I), ("typeDescKey", S), ("situationCode", S), ("timeRemaining", S),
    ("details", _struct(("xCoord", D), ("yCoord", D), ("zoneCode", S),
                        ("eventOwnerTeamId", I), ("shotType", S))),
)

# One row per poll of a live game.
LIVE_SNAPSHOTS = _struct(
    ("id", L), ("period", I), ("snapshot_ts", TS), ("received_ts", TS), ("gameState", S),
    ("awayTeam", LIVE_TEAM), ("homeTeam", LIVE_TEAM), ("plays", T.ArrayType(LIVE_PLAY)),
)

SCHEDULE_SIDE = _struct(("rinkSide", S))

LEAGUE_SCHEDULES = _struct(
    ("season", S), ("fetched_ts", TS),
    ("dates", T.ArrayType(_struct(
        ("date", S),
        ("games", T.ArrayType(_struct(
            ("gamePk", L), ("gameType", S), ("season", S),
            ("status", _struct(("detailedState", S))),
            ("teams", _struct(("away", _struct(("team", _struct(("id", I), ("name", S))))),
                              ("home", _struct(("team", _struct(("id", I), ("name", S))))))),
            ("linescore", _struct(
                ("currentPeriod", I),
                ("periods", T.ArrayType(_struct(("num", I), ("periodType", S),
                                                ("home", SCHEDULE_SIDE),
                                                ("away", SCHEDULE_SIDE)))))),
        ))),
    ))),
)

CLUB_SCHEDULES = _struct(
    ("team_abbr", S), ("season", S),
    ("games", T.ArrayType(_struct(("id", L), ("gameDate", S), ("gameType", I)))),
)

PERIOD_SIDES = _struct(("line_no", L), ("gamePk", L), ("team_name", S), ("norm_x", D),
                       ("period_1_side", S))

# The side table as a header CSV file has no line number column; it is added on read.
PERIOD_SIDES_CSV = _struct(("gamePk", L), ("team_name", S), ("norm_x", D), ("period_1_side", S))

TEAMS = _struct(("id", I), ("name", S), ("triCode", S), ("link", S), ("firstSeason", I),
                ("lastSeason", I), ("active", B))

GOAL_MODELS = _struct(("model_name", S), ("version", S), ("features", T.ArrayType(S)),
                      ("intercept", D), ("weights", T.ArrayType(D)), ("trained_ts", TS))

TABLE_SCHEMAS = {
    "archive_games": ARCHIVE_GAMES,
    "live_snapshots": LIVE_SNAPSHOTS,
    "league_schedules": LEAGUE_SCHEDULES,
    "club_schedules": CLUB_SCHEDULES,
    "period_sides": PERIOD_SIDES,
    "teams": TEAMS,
    "goal_models": GOAL_MODELS,
}
