"""Text cleaning for names, postal codes and feed ids."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Small katakana KE (U+30F6) and the large form it is often written as (U+30B1).
SMALL_KE = "ヶ"
LARGE_KE = "ケ"

# White space at either end, in Java regex with Unicode classes, so U+3000 (ideographic space) counts.
EDGE_SPACE = r"(?U)^\s+|\s+$"
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def normalize_postal_code(col: Column) -> Column:
    """Remove every ASCII hyphen and change nothing else, so leading zeros survive (``012-3456`` ->
    ``0123456``)."""
    return F.replace(col, F.lit("-"), F.lit(""))


def trim_space(col: Column) -> Column:
    """Trim white space at both ends, full-width spaces included."""
    return F.regexp_replace(col, EDGE_SPACE, "")


def to_long(col: Column) -> Column:
    """Whole number from text; anything that is not an integer (``-``, blanks, decimals) gives null."""
    return F.when(col.rlike(INTEGER_TEXT), col.try_cast("bigint"))


def to_decimal_number(col: Column) -> Column:
    """Decimal number from text such as ``140.436601``; other text gives null."""
    return F.when(col.rlike(DECIMAL_TEXT), col.try_cast("double"))


COORDINATE = "decimal(24,12)"


def to_exact_decimal(col: Column) -> Column:
    """Exact decimal (12 places) from text such as ``140.436601``; other text gives null. Sums of these are
    exact, so means computed from them do not depend on summation order."""
    return F.when(col.rlike(DECIMAL_TEXT), col.try_cast(COORDINATE))


def _vectorized(fold_kana: bool, drop_hyphens: bool):
    """A pandas UDF that NFKC-normalizes text and removes white space, optionally folding small ヶ to ケ
    and removing ASCII hyphens.

    The function is built here, not at module level, so Spark ships it to Python workers by value and the
    workers need no installed copy of this package.
    """

    def normalize(values: pd.Series) -> pd.Series:
        def one(value: str) -> str:
            text = "".join(ch for ch in unicodedata.normalize("NFKC", value) if not ch.isspace())
            if fold_kana:
                text = text.replace(SMALL_KE, LARGE_KE)
            if drop_hyphens:
                text = text.replace("-", "")
            return text

        return values.map(one, na_action="ignore")

    return F.pandas_udf(normalize, StringType())


def normalize_name(col: Column) -> Column:
    """Comparable station name: Unicode NFKC, all white space removed, small ヶ written as large ケ.

    Spark has no Unicode normalization expression, so this runs as an Arrow-batched pandas UDF.
    """
    return _vectorized(fold_kana=True, drop_hyphens=False)(col)


def normalize_post(col: Column) -> Column:
    """Comparable postal code: NFKC (full-width digits and hyphens become ASCII), white space and ASCII
    hyphens removed."""
    return _vectorized(fold_kana=False, drop_hyphens=True)(col)
