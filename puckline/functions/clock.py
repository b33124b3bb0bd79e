"""Game identifiers, clocks and timestamps of the feeds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Feed timestamps look like 2015-10-07T23:00:00Z; X reads the trailing Z as UTC.
FEED_TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ssX"


def parse_feed_ts(text: Column) -> Column:
    """UTC timestamp of a feed time string; NULL when absent or unparsable."""
    return F.try_to_timestamp(text, F.lit(FEED_TS_FORMAT))


def clock_seconds(mm_ss: Column) -> Column:
    """Seconds of an ``MM:SS`` clock; NULL when missing or malformed."""
    parts = F.split(mm_ss, ":")
    minutes = F.try_element_at(parts, F.lit(1)).try_cast("int")
    seconds = F.try_element_at(parts, F.lit(2)).try_cast("int")
    return F.when(F.size(parts) == 2, minutes * 60 + seconds)


def season_of(game_id: Column) -> Column:
    """Season start year of a game id ``SSSSTTNNNNNN``, as text."""
    return F.substring(game_id.cast("string"), 1, 4)


def game_type_of(game_id: Column) -> Column:
    """Game type digits of a game id: 01 preseason, 02 regular season, 03 playoffs."""
    return F.substring(game_id.cast("string"), 5, 2)


def legacy_game_seconds(start: Column, end: Column) -> Column:
    """Game length as the source models computed it.

    They cut ``:SSZ`` from both strings and read the remaining ``HH:MM`` as minutes and seconds,
    so the value is days * 86400 + 60 * hours + minutes of difference (23:00 to 01:45 the next
    day gives 85125). NULL when either string is missing or unparsable.
    """
    ok = parse_feed_ts(start).isNotNull() & parse_feed_ts(end).isNotNull()
    days = F.datediff(F.try_to_date(F.substring(end, 1, 10)), F.try_to_date(F.substring(start, 1, 10)))
    hours = F.substring(end, 12, 2).cast("int") - F.substring(start, 12, 2).cast("int")
    minutes = F.substring(end, 15, 2).cast("int") - F.substring(start, 15, 2).cast("int")
    return F.when(ok, (days.cast("bigint") * 86400 + hours * 60 + minutes).cast("bigint"))


def duration_seconds(start: Column, end: Column) -> Column:
    """True seconds from start to end; NULL when either is missing or unparsable."""
    return (F.unix_timestamp(parse_feed_ts(end)) - F.unix_timestamp(parse_feed_ts(start))).cast("bigint")
