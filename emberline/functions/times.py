"""Timestamp expressions on UTC wall-clock values (``timestamp_ntz``).

``date_format`` and ``date_trunc`` convert through the session time zone and shift values that fall in a daylight
saving gap. These helpers are independent of the session time zone.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    dayofmonth,
    lit,
    lpad,
    month,
    regexp_replace,
    substring,
    timestamp_add,
    translate,
    unix_micros,
    when,
    year,
)

from emberline.functions.columns import ColumnOrName, as_column
from emberline.functions.numbers import full_match_or_null

_ISO_WITH_OFFSET = (
    r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?(?:Z|[+-]\d\d(?::?\d\d)?)"
)
_EXPORT_TIME = r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d+)?"
# Range of epoch seconds covering the years 0001 to 9999.
_EPOCH_RANGE = (-62_135_596_800, 253_402_300_799)


def time_literal(timestamp: datetime | str) -> Column:
    """Create a ``timestamp_ntz`` literal from a UTC wall-clock time."""
    return lit(str(timestamp)).cast("timestamp_ntz")


def from_epoch_seconds(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a UTC timestamp, returning null outside the years 0001 to 9999."""
    seconds = as_column(seconds)
    return timestamp_add(
        "SECOND",
        when(seconds.between(*_EPOCH_RANGE), seconds),
        time_literal("1970-01-01"),
    )


def utc_wall_clock(timestamp: ColumnOrName) -> Column:
    """Convert a timezone-aware ``timestamp`` to a UTC ``timestamp_ntz``."""
    return timestamp_add(
        "MICROSECOND", unix_micros(timestamp), time_literal("1970-01-01")
    )


def parse_iso(text: ColumnOrName) -> Column:
    """Parse an ISO-8601 string with an offset to a UTC timestamp, returning null for any other input."""
    with_seconds = regexp_replace(
        full_match_or_null(text, _ISO_WITH_OFFSET), r"\A(.{16})(?!:)", "$1:00"
    )
    return utc_wall_clock(with_seconds.try_cast("timestamp"))


def parse_export_time(text: ColumnOrName) -> Column:
    """Parse a string like ``2023-10-01 08:15:02`` to a UTC timestamp, or null if invalid. The zone defaults to UTC."""
    without_zone = full_match_or_null(text, _EXPORT_TIME).try_cast("timestamp_ntz")
    with_zone = full_match_or_null(text, _EXPORT_TIME + r" ?[A-Z+-]\S*").try_cast(
        "timestamp"
    )
    return coalesce(without_zone, utc_wall_clock(with_zone))


def format_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as a string like ``2024-04-24 08:15:02``."""
    return substring(as_column(timestamp).cast("string"), 1, 19)


def format_iso(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as an ISO-8601 string like ``2024-04-24T08:15:02+00:00``."""
    return concat(translate(format_timestamp(timestamp), " ", "T"), lit("+00:00"))


def format_month(timestamp: ColumnOrName) -> Column:
    """Format a date or timestamp as a string like ``2024-04``."""
    return substring(as_column(timestamp).cast("string"), 1, 7)


def date_parts(timestamp: ColumnOrName) -> dict[str, Column]:
    """Return ``year``, ``month`` and ``day`` columns, zero-padded so that partition directories sort by date."""
    part_specs = {"year": (year, 4), "month": (month, 2), "day": (dayofmonth, 2)}
    return {
        name: lpad(extract(timestamp).cast("string"), width, "0")
        for name, (extract, width) in part_specs.items()
    }


def date_partition_path(timestamp: ColumnOrName) -> Column:
    """Build a relative Hive-style partition path like ``year=2024/month=05/day=03``."""
    return concat_ws(
        "/",
        *(
            concat(lit(f"{name}="), part)
            for name, part in date_parts(timestamp).items()
        ),
    )
