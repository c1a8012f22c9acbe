"""Text expressions: trimming, validation, Java-style splitting and tokenising."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space and control characters, as Java's String.trim and the loaders remove them.
_EDGE_WS_CTRL = r"^[\s\p{Cc}]+|[\s\p{Cc}]+$"
# An optional minus sign followed by decimal digits.
_INT_TEXT = r"^-?[0-9]+$"
# Optional sign, digits, optional fraction, optional exponent.
_DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
# Maximal runs of Unicode letters and decimal digits.
_WORD = r"[\p{L}\p{Nd}]+"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space only."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def strip_ws_ctrl(col: Column) -> Column:
    """Remove leading and trailing white space and control characters."""
    return F.regexp_replace(col, _EDGE_WS_CTRL, "")


def is_int32_text(col: Column) -> Column:
    """True when the text is an optional minus sign and digits within the signed 32-bit range."""
    return F.coalesce(col.rlike(_INT_TEXT) & col.try_cast("int").isNotNull(), F.lit(False))


def is_decimal_text(col: Column) -> Column:
    """True when the text is a plain decimal number, optionally with an exponent."""
    return F.coalesce(col.rlike(_DECIMAL_TEXT) & col.try_cast("double").isNotNull(), F.lit(False))


def java_split(col: Column, sep: str) -> Column:
    """Split like Java's ``String.split(sep)``: trailing empty pieces are dropped.

    A text without the separator gives itself as the only piece (so an empty text gives
    one empty piece); a text made only of separators gives no pieces.
    """
    quoted = "\\" + sep if sep in ".^$|?*+()[]{}\\" else sep
    stripped = F.regexp_replace(col, f"({quoted})+\\z", "")
    return (
        F.when(col.isNull(), F.lit(None))
        .when(~col.contains(sep), F.array(col))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, quoted, -1))
    )


def word_tokens(col: Column) -> Column:
    """Maximal runs of Unicode letters and digits, lower-cased; null text gives no tokens."""
    return F.transform(F.coalesce(F.regexp_extract_all(col, F.lit(_WORD), 0), F.array().cast("array<string>")), lambda t: F.lower(t))
