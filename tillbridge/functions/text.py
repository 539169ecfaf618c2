"""String column helpers for trimming, blank handling, SKU sorting and API key masking."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Matches the shop's API keys and secrets. The lookbehind avoids false positives such as "stock_quantity".
API_KEY_PATTERN = r"(?<![A-Za-z0-9_])(c[ks]_)[A-Za-z0-9_]+"
API_KEY_MASK = "XXXXX"


def null_as_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.ifnull(text, F.lit(""))


def trim_whitespace(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace, preserving nulls."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def normalize_text(text: Column | str) -> Column:
    """Trim whitespace and replace null with an empty string, for comparison with the shop's values."""
    return null_as_empty(trim_whitespace(text))


def blank_as_null(text: Column | str) -> Column:
    """Trim whitespace and return null if the result is empty."""
    return F.nullif(trim_whitespace(text), F.lit(""))


def is_blank(text: Column | str) -> Column:
    """Check whether the string is null, empty or all whitespace. Never returns null."""
    return ~F.rlike(null_as_empty(text), F.lit(r"\P{IsWhite_Space}"))


def strip_padding(text: Column | str) -> Column:
    """Strip space padding from a fixed-width field and replace null with an empty string."""
    return null_as_empty(F.trim(text))


def fullmatch(text: Column | str, pattern: str) -> Column:
    """Check whether the entire string matches. Unlike ``$``, this rejects a trailing newline. Never returns null."""
    return F.rlike(text, F.lit(rf"\A(?:{pattern})\z")).eqNullSafe(True)


def sku_sort_keys(sku_column: str = "sku") -> list[Column]:
    """Return sort keys that order digit strings of any length numerically."""
    return [F.length(sku_column), F.col(sku_column)]


def mask_api_keys(text: Column | str) -> Column:
    """Mask every API key in the string. Idempotent."""
    return F.regexp_replace(text, API_KEY_PATTERN, f"$1{API_KEY_MASK}")


def count_api_keys(text: Column | str) -> Column:
    """Count the API keys in the string."""
    return F.regexp_count(text, F.lit(API_KEY_PATTERN))
