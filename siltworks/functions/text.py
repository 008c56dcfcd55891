"""Normalization of names, statuses and labels for comparison."""

import hashlib
import re

from siltworks.functions.sql import literal

ASCII_WHITESPACE = " \t\n\v\f\r"

# Spark's readers skip names that begin with an underscore, and file systems limit name length.
_SAFE_NAME_PATTERN = "[0-9A-Za-z][0-9A-Za-z_]{0,63}"
_NON_ALPHANUMERIC_PATTERN = "[^0-9A-Za-z]+"


def sanitize_name(name: str) -> str:
    """Return a short name that is safe for any catalog or file system.

    Rewritten names get a hash suffix to avoid collisions.
    """
    if re.fullmatch(_SAFE_NAME_PATTERN, name):
        return name
    return f"x{re.sub(_NON_ALPHANUMERIC_PATTERN, '_', name)[:40]}_{hashlib.sha256(name.encode()).hexdigest()[:16]}"


def sanitize_name_sql(name: str) -> str:
    """Build the SQL equivalent of ``sanitize_name`` for a string expression."""
    slug = f"left(regexp_replace({name}, '{_NON_ALPHANUMERIC_PATTERN}', '_'), 40)"
    sanitized = f"concat('x', {slug}, '_', left(sha2({name}, 256), 16))"
    return rf"IF({name} RLIKE r'\A{_SAFE_NAME_PATTERN}\z', {name}, {sanitized})"


def normalize_key(text: str) -> str:
    """Normalize a control table key: lowercase, trim trailing spaces and replace null with ''."""
    return f"lower(rtrim(coalesce({text}, '')))"


def normalize_key_columns(*columns: str) -> list[str]:
    """Build select expressions that normalize key columns and preserve their names."""
    return [f"{normalize_key(column)} AS {column}" for column in columns]


def normalize_text(text: str) -> str:
    """Trim spaces and lowercase a string, returning null if the result is empty."""
    return f"nullif(lower(trim({text})), '')"


def normalize_label(text: str) -> str:
    """Normalize a grouping label, defaulting to 'unknown' if it is missing."""
    return f"coalesce({normalize_text(text)}, 'unknown')"


def strip_whitespace(text: str) -> str:
    """Strip leading and trailing ASCII whitespace; ``trim`` alone removes only spaces."""
    return f"btrim({text}, {literal(ASCII_WHITESPACE)})"


def source_name(table_name: str, file_name: str) -> str:
    """Derive a source's name in the lake: its table name, or its file name without ``.csv``."""
    return rf"coalesce(nullif({table_name}, ''), regexp_replace({file_name}, r'\.csv\z', ''))"


def column_prefix(name: str) -> str:
    """Build a column prefix from a source name's capitals, lowercased, plus an underscore."""
    return f"concat(lower(regexp_replace({name}, '[^A-Z]', '')), '_')"
