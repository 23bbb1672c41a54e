"""Cleaning of free text and comma-separated lists."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from dealhouse.schemas import UNKNOWN

# The code points with the Unicode White_Space property.
_SPACES = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITE_SPACE = "".join(map(chr, _SPACES))


def strip_white_space(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace; Spark's ``trim`` leaves tabs and non-breaking spaces.

    Trimming a character set is several times slower, so it is skipped when the result of ``trim`` already starts
    and ends with visible ASCII.
    """
    trimmed = F.trim(text)
    is_fully_trimmed = trimmed.between("!", "~") & F.right(trimmed, F.lit(1)).between(
        "!", "~"
    )
    return F.when(is_fully_trimmed, trimmed).otherwise(
        F.btrim(text, F.lit(WHITE_SPACE))
    )


def split_list(text: Column | str) -> Column:
    """Split on commas, keeping empty items: n commas give n + 1 items."""
    return F.split(text, ",")


def fold_case_and_spacing(text: Column | str) -> Column:
    """Lowercase and trim text, collapsing each run of whitespace to a single space."""
    return F.lower(F.trim(F.regexp_replace(text, f"[{WHITE_SPACE}]+", " ")))


def or_unknown(text: Column | str) -> Column:
    """Replace a null attribute with ``'Unknown'``."""
    return F.coalesce(text, F.lit(UNKNOWN))
