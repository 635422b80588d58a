"""Date handling: index date text, whole seconds, local time, loose parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def whole_seconds(ts: Column) -> Column:
    """Cut (not round) an instant to whole seconds."""
    return F.date_trunc("second", ts)


def iso_text(ts: Column) -> Column:
    """Index date text 'yyyy-MM-ddTHH:mm:ssZ' in UTC (session time zone is UTC)."""
    return F.date_format(whole_seconds(ts), "yyyy-MM-dd'T'HH:mm:ss'Z'")


def local_wall_clock(ts: Column, zone: str) -> Column:
    """The instant shown as wall-clock time in ``zone`` (DST applied), without time zone."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), ts.cast("timestamp_ntz"))


def display_date(effective: Column, created: Column) -> Column:
    """Effective date unless missing or the 1969 'never set' sentinel, then the creation date."""
    return F.when(effective.isNull() | (F.year(effective) == 1969), created).otherwise(effective)


def parse_bool(s: Column) -> Column:
    t = F.lower(F.trim(s))
    return F.when(t == "true", F.lit(True)).when(t == "false", F.lit(False))


def parse_long(s: Column) -> Column:
    t = F.trim(s)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("bigint"))


def parse_decimal(s: Column) -> Column:
    t = F.trim(s)
    return F.when(t.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"), t.try_cast("double"))


def parse_start(s: Column) -> Column:
    """'yyyy-MM-dd' -> midnight UTC; 'yyyy-MM-ddTHH:mm:ssZ' -> that instant; else NULL."""
    t = F.trim(s)
    return (
        F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
               F.try_to_timestamp(t, F.lit("yyyy-MM-dd")))
        .when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$"),
              F.try_to_timestamp(t, F.lit("yyyy-MM-dd'T'HH:mm:ss'Z'")))
    )


def parse_index_date(s: Column) -> Column:
    """Index date text back to an instant: years below 1000 may come without
    leading zeros ('900-01-01T…'), and a fraction of a second is optional."""
    t = F.trim(s)
    year, rest = F.regexp_extract(t, r"^(-?[0-9]+)(-.*)$", 1), F.regexp_extract(t, r"^(-?[0-9]+)(-.*)$", 2)
    padded = F.when(year != "", F.concat(F.lpad(year, 4, "0"), rest)).otherwise(t)
    return F.coalesce(F.try_to_timestamp(padded, F.lit("yyyy-MM-dd'T'HH:mm:ss'Z'")),
                      F.try_to_timestamp(padded, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")),
                      F.try_to_timestamp(padded, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")))


def parse_range_text(s: Column) -> Column:
    """'<from> TO <to>' (either bound '*' for open) -> struct(lo, hi) of instants.

    A bound is index date text or a plain date (midnight).  Text that is not a
    range gives NULL, so callers can fall back to a single-value filter.
    """
    m = r"^\s*\[?\s*(\S+)\s+TO\s+(\S+?)\s*\]?\s*$"
    lo, hi = F.regexp_extract(s, m, 1), F.regexp_extract(s, m, 2)

    def bound(b: Column) -> Column:
        return F.when(b == "*", F.lit(None).cast("timestamp")).otherwise(
            F.coalesce(parse_index_date(b), parse_start(b)))

    return F.when(s.rlike(m), F.struct(bound(lo).alias("lo"), bound(hi).alias("hi")))
