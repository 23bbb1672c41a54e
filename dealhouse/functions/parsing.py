"""String parsers that return null on invalid input instead of raising.

Each parser validates its input with a regex first, because Spark's casts also accept formats that are invalid in
an extract, such as ``'1e3'``, ``'2025-1'`` or a timestamp with a time zone. Surrounding spaces are allowed.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from dealhouse.schemas import DATE, MONEY, TIMESTAMP_NTZ, LONG

_YEAR_PATTERN = "(?!0000)[0-9]{4}"
_ISO_DATE_PATTERN = _YEAR_PATTERN + "-[0-9]{2}-[0-9]{2}"
_US_DATE_PATTERN = "[0-9]{2}/[0-9]{2}/" + _YEAR_PATTERN
_TIME_PATTERN = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
# A datetime format token is a quoted literal, a run of one letter, or any other single character.
_FORMAT_TOKEN_RE = re.compile(r"'[^']*'|([A-Za-z])\1*|.")
_WILDCARD_PATTERN = ".{0,32}"
_FORMAT_TOKEN_PATTERNS = {
    "yyyy": _YEAR_PATTERN,
    "[": "(?:",
    "]": ")?",
    **dict.fromkeys(("yy", "MM", "dd", "HH", "mm", "ss"), "[0-9]{2}"),
}


def _trim_if_matches(text: Column | str, pattern: str) -> Column:
    return F.when(F.rlike(text, F.lit(rf"\A *+{pattern} *\z")), F.trim(text))


def parse_whole(text: Column | str) -> Column:
    """Parse optionally signed digits as a 64-bit integer: ``'007'`` is 7, ``'7.0'`` is null."""
    return _trim_if_matches(text, "[+-]?[0-9]+").try_cast(LONG)


def parse_money(text: Column | str) -> Column:
    """Parse a plain decimal number as ``MONEY``, rounding half cents away from zero."""
    return _trim_if_matches(text, r"[+-]?[0-9]+(?:\.[0-9]+)?").try_cast(MONEY)


def parse_time(text: Column | str, formats: Sequence[str] = ()) -> Column:
    """Parse ``YYYY-MM-DD`` or ``MM/DD/YYYY``, optionally followed by a space or ``T`` and ``HH:MM:SS``.

    Falls back to ``formats`` in order: Spark datetime patterns without a time zone, such as ``dd.MM.yyyy HH:mm``.
    """
    return F.coalesce(*_parse_time_candidates(text, formats))


def match_time_format(text: Column | str, formats: Sequence[str] = ()) -> Column:
    """Return the format ``parse_time`` matches: 0 for a built-in one, a 1-based index into ``formats``, or null."""
    candidates = _parse_time_candidates(text, formats)
    return F.coalesce(
        *(
            F.when(timestamp.isNotNull(), index)
            for index, timestamp in enumerate(candidates)
        )
    )


def _parse_time_candidates(text: Column | str, formats: Sequence[str]) -> list[Column]:
    validated_text = _trim_if_matches(
        text, f"(?:{_ISO_DATE_PATTERN}|{_US_DATE_PATTERN})(?:[ T]{_TIME_PATTERN})?"
    )
    builtin_candidate = F.regexp_replace(
        validated_text, r"\A(..)/(..)/(....)", "$3-$1-$2"
    ).try_cast(TIMESTAMP_NTZ)
    return [
        builtin_candidate,
        *(_parse_time_with_format(text, time_format) for time_format in formats),
    ]


def _parse_time_with_format(text: Column | str, time_format: str) -> Column:
    """Parse a timestamp with ``time_format``, validating it with a regex first.

    Spark's parser accepts signed and overlong years, and incurs the cost of an exception on every mismatch.
    """
    tokens = [match[0] for match in _FORMAT_TOKEN_RE.finditer(time_format)]
    pattern = "".join(
        _FORMAT_TOKEN_PATTERNS.get(
            token,
            _WILDCARD_PATTERN if re.match("['A-Za-z]", token) else re.escape(token),
        )
        for token in tokens
    )
    # Parse as UTC so the timestamp cannot fall into a DST gap in the session time zone.
    instant = F.try_to_timestamp(
        F.concat(_trim_if_matches(text, pattern), F.lit(" Z")),
        F.lit(f"{time_format} X"),
    )
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(instant), F.lit("1970-01-01").cast(TIMESTAMP_NTZ)
    )


def is_non_blank(text: Column | str) -> Column:
    """Return whether the value contains anything other than spaces. The result is never null."""
    return F.coalesce(F.trim(text) != "", F.lit(False))


def extract_date(file_path: Column | str) -> Column:
    """Return the date of a file named exactly ``deals_YYYY-MM-DD.xlsx``, or null for any other name."""
    file_name = F.substring_index(file_path, "/", -1)
    return F.when(
        file_name.rlike(rf"\Adeals_{_ISO_DATE_PATTERN}\.xlsx\z"),
        F.substring(file_name, 7, 10),
    ).try_cast(DATE)


def parent_folder(file_path: Column | str) -> Column:
    """Return the path before its last slash, or ``''`` if it has none."""
    return F.regexp_extract(file_path, r"(?s)\A(.*)/", 1)


PARSERS = {LONG: parse_whole, MONEY: parse_money, TIMESTAMP_NTZ: parse_time}
"""The parser for each non-string extract column type."""
