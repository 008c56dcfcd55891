"""Arithmetic, parsing and formatting for timestamps without a time zone.

``date_trunc``, ``date_format`` and ``unix_seconds`` convert through the session time zone and
shift timestamps that fall into a DST gap. These helpers use ``timestamp_ntz`` to avoid that.
"""

# These patterns check format only; the cast rejects invalid dates and times.
DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_OF_DAY_PATTERN = "[0-9]{2}:[0-9]{2}:[0-9]{2}"
_FRACTION_PATTERN = r"(\.[0-9]{1,6})?"
_WATERMARK_PATTERN = rf"\A{DATE_PATTERN} {TIME_OF_DAY_PATTERN}{_FRACTION_PATTERN}\z"
_RUN_STAMP_PATTERN = DATE_PATTERN + "_[0-9]{2}-[0-9]{2}-[0-9]{2}"


def to_utc(instant: str) -> str:
    """Convert an instant to a UTC ``timestamp_ntz``, regardless of the session time zone."""
    return f"timestampadd(MICROSECOND, unix_micros({instant}), TIMESTAMP_NTZ '1970-01-01 00:00:00')"


def truncate_to_day(time: str) -> str:
    """Truncate a timestamp to its date."""
    return f"CAST({time} AS date)"


def truncate_to_month(time: str) -> str:
    """Truncate a timestamp to the first day of its month."""
    return f"trunc({truncate_to_day(time)}, 'MM')"


def truncate_to_hour(time: str) -> str:
    """Truncate a timestamp to the start of its hour."""
    return f"(CAST({truncate_to_day(time)} AS timestamp_ntz) + make_dt_interval(0, hour({time})))"


def to_whole_seconds(time: str) -> str:
    """Return whole seconds since 0001-01-01. Values are non-negative, so the cast rounds down."""
    return f"CAST({time} - TIMESTAMP_NTZ '0001-01-01 00:00:00' AS bigint)"


def seconds_between(start: str, end: str) -> str:
    """Count the second boundaries between two timestamps: 00.900 to 01.100 gives 1."""
    return f"({to_whole_seconds(end)} - {to_whole_seconds(start)})"


def parse_watermark(text: str) -> str:
    """Parse a stored watermark; null unless it is a valid ``yyyy-MM-dd HH:mm:ss[.ffffff]``."""
    return f"IF({text} RLIKE r'{_WATERMARK_PATTERN}', try_cast({text} AS timestamp_ntz), NULL)"


def parse_run_stamp(text: str, allow_fraction: bool = False) -> str:
    """Parse a run timestamp strictly; null unless it is a valid ``yyyy-MM-dd_HH-mm-ss``.

    Set ``allow_fraction`` to also accept fractional seconds.
    """
    pattern = rf"\A{_RUN_STAMP_PATTERN}{_FRACTION_PATTERN if allow_fraction else ''}\z"
    normalized = f"concat(left({text}, 10), ' ', replace(substr({text}, 12), '-', ':'))"
    return (
        f"IF({text} RLIKE r'{pattern}', try_cast({normalized} AS timestamp_ntz), NULL)"
    )


def microsecond_text(time: str) -> str:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss.SSSSSS``."""
    time_str = f"CAST({time} AS string)"
    return f"concat(left({time_str}, 19), '.', rpad(substr({time_str}, 21), 6, '0'))"
