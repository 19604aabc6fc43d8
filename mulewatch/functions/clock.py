"""SQL expressions for the time and day-number formats used in the bank's extracts."""

from __future__ import annotations

from collections.abc import Iterable

from mulewatch.functions.text import trim_to_null

SECONDS_PER_DAY = 86_400
DAYS_PER_WEEK = 7

# 2023-01-01 00:00:00, the timestamp assigned to the first day of transfers in the graph.
ANCHOR_EPOCH_SECONDS = 1_672_531_200

# 10000-01-01 00:00:00, the exclusive upper bound of Spark's supported date range.
_MAX_EPOCH_SECONDS = 253_402_300_800


def _case_by_time_format(
    time: str, hms_expr: str, digits_expr: str, fallback_expr: str
) -> str:
    """Build a CASE on the raw time's format. Nearly all values are ``HH:MM:SS``, so that branch skips trimming."""
    return (
        f"CASE WHEN {time} RLIKE '^[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$' THEN {hms_expr} "
        f"WHEN {trim_to_null(time)} RLIKE '^[0-9]{{1,6}}$' THEN {digits_expr} ELSE {fallback_expr} END"
    )


def normalize_time(time: str) -> str:
    """Trim the time and expand values of one to six digits to ``HH:MM:SS``, e.g. 930 becomes 00:09:30."""
    expanded = f"regexp_replace(lpad({trim_to_null(time)}, 6, '0'), '(..)(..)(..)', '$1:$2:$3')"
    return _case_by_time_format(time, f"left({time}, 8)", expanded, trim_to_null(time))


def extract_hour(time: str) -> str:
    """Extract the one or two digits before the first colon of the normalized time, or null if there is no match."""
    leading_hour = (
        f"try_cast(regexp_extract({trim_to_null(time)}, '^([0-9]{{1,2}}):') AS int)"
    )
    return _case_by_time_format(
        time,
        f"int(left({time}, 2))",
        f"int(int({trim_to_null(time)}) div 10000)",
        leading_hour,
    )


def second_of_day(time: str) -> str:
    """Return seconds since midnight, or null unless the normalized time is ``h:m:s``.

    Ranges are not validated, so 24:00:00 is a full day.
    """

    def to_seconds(parts: Iterable[str]) -> str:
        return " + ".join(
            f"{unit} * try_cast({part} AS int)"
            for unit, part in zip((3600, 60, 1), parts)
        )

    trimmed = trim_to_null(time)
    pattern = "^([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$"
    return _case_by_time_format(
        time,
        to_seconds(f"substring({time}, {start}, 2)" for start in (1, 4, 7)),
        to_seconds(f"int({trimmed}) div {scale} % 100" for scale in (10_000, 100, 1)),
        to_seconds(
            f"regexp_extract({trimmed}, '{pattern}', {group})" for group in (1, 2, 3)
        ),
    )


def week_number(day: str) -> str:
    """Return the zero-based week number, where week 0 starts on day 1."""
    return f"int(floor((bigint({day}) - 1) / {DAYS_PER_WEEK}))"


def epoch_to_timestamp_ntz(epoch_seconds: str) -> str:
    """Convert epoch seconds to TIMESTAMP_NTZ regardless of the session time zone; null after year 9999."""
    interval = f"make_dt_interval(int({epoch_seconds} div {SECONDS_PER_DAY}), 0, 0, int({epoch_seconds} % {SECONDS_PER_DAY}))"
    return f"IF({epoch_seconds} < {_MAX_EPOCH_SECONDS}, TIMESTAMP_NTZ '1970-01-01 00:00:00' + {interval}, NULL)"


def iso_week(epoch_seconds: str) -> str:
    """Return the ISO week number without the year; null after year 9999."""
    week = (
        f"weekofyear(date_from_unix_date(int({epoch_seconds} div {SECONDS_PER_DAY})))"
    )
    return f"IF({epoch_seconds} < {_MAX_EPOCH_SECONDS}, {week}, NULL)"
