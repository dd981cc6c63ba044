"""Local wall-clock text to timestamps, and daylight-saving-safe conversion to UTC.

All timestamps are ``timestamp_ntz``, so no result depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlens.settings import LOCAL_TIMEZONE

# The only accepted layout of a local time text: 'yyyy-MM-dd HH:mm:ss', nothing before or after.
LOCAL_TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_local_time(col: Column | str) -> Column:
    """Zone-less timestamp of a 'yyyy-MM-dd HH:mm:ss' text naming a real calendar time, else null.

    The regex rejects other layouts (ISO 'T', day-first, dates only, padding) and ``try_cast``
    rejects impossible dates such as '2017-02-30 10:00:00' or '0000-00-00 00:00:00'.
    """
    c = _col(col)
    return F.when(c.rlike(LOCAL_TIME_TEXT), c.try_cast("timestamp_ntz"))


def unparsable_time(col: Column | str) -> Column:
    """True when the text is present but does not parse as a local time."""
    c = _col(col)
    return c.isNotNull() & parse_local_time(c).isNull()


_DAY_MICROS = 86_400_000_000


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def wall_micros(col: Column | str) -> Column:
    """Microseconds from 1970-01-01 00:00 to a zone-less wall time (no zone involved)."""
    return F.timestamp_diff("MICROSECOND", _epoch(), _col(col))


def wall_time(micros: Column) -> Column:
    """The zone-less wall time ``micros`` microseconds after 1970-01-01 00:00."""
    return F.timestamp_add("MICROSECOND", micros, _epoch())


def local_to_utc(col: Column | str, tz: str = LOCAL_TIMEZONE) -> Column:
    """UTC wall time of a local wall time under the rules of ``tz``; null in a gap or an overlap.

    A local time t has the candidate instants t - offset(t - 1 day) and t - offset(t + 1 day).
    A candidate is real when it converts back to t. No real candidate means t was skipped by a
    daylight-saving jump (a gap); two different real candidates mean t happened twice (an overlap).
    Transitions are far more than a day apart, so the two neighbours see both sides of any jump.

    Wall times are handled as microsecond counts, and the zone conversions are
    ``to_utc_timestamp``/``from_utc_timestamp`` with a literal zone, which generated code resolves
    once per task rather than once per row. No step reads the session time zone.
    """
    m = wall_micros(col)

    def to_utc(micros: Column) -> Column:
        return F.unix_micros(F.to_utc_timestamp(F.timestamp_micros(micros), tz))

    def from_utc(micros: Column) -> Column:
        return F.unix_micros(F.from_utc_timestamp(F.timestamp_micros(micros), tz))

    before = to_utc(m - _DAY_MICROS) + _DAY_MICROS
    after = to_utc(m + _DAY_MICROS) - _DAY_MICROS
    before_ok = from_utc(before) == m
    after_ok = from_utc(after) == m
    chosen = (
        F.when(before_ok & after_ok & (before != after), F.lit(None).cast("bigint"))
        .when(before_ok, before)
        .when(after_ok, after)
    )
    return wall_time(chosen)


def calendar_date(col: Column | str) -> Column:
    """Calendar day of a zone-less timestamp."""
    return _col(col).cast("date")
