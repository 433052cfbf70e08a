"""Whitespace and case normalization."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Regex character classes. Spark's built-in ``trim`` does not remove tabs or non-breaking spaces. Cleaning also
# treats the four ASCII separator control characters as padding.
UNICODE_SPACE = r"\p{IsWhite_Space}"
PADDING = r"[\p{IsWhite_Space}\x1c-\x1f]"


def strip(text: Column, padding: str = PADDING) -> Column:
    """Remove leading and trailing padding. Skips the regex if the text starts and ends with visible ASCII."""
    first_char = F.substring(text, 1, 1)
    last_char = F.substring(text, -1, 1)
    trim_pattern = rf"\A{padding}++|(?<!{padding}){padding}++\z"
    return F.when(
        first_char.between("!", "~") & last_char.between("!", "~"), text
    ).otherwise(F.regexp_replace(text, trim_pattern, ""))


def normalize_whitespace(text: Column) -> Column:
    """Remove leading and trailing padding and collapse each internal run to a single space."""
    return F.trim(F.regexp_replace(text, f"{PADDING}+", " "))


def title_case(text: Column) -> Column:
    """Capitalize every run of letters, including those after a hyphen or digit, which ``initcap`` misses."""
    return F.array_join(
        F.transform(F.split(text, r"(?<=\P{L})(?=\p{L})"), F.initcap), ""
    )
