"""Arithmetic that yields null instead of failing under ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double; null when the denominator is null or 0."""
    return F.when(denominator != 0, numerator.cast("double") / denominator.cast("double"))


def operator_of(col: Column) -> Column:
    """Operator name from an operator id such as ``tx.Operator:Nagisa``."""
    return F.when(F.instr(col, "Operator:") > 0, F.substring_index(col, "Operator:", -1))


def operator_of_railway(col: Column) -> Column:
    """Operator name from a railway id such as ``tx.Railway:Nagisa.Gunosoki``: the text between
    ``Railway:`` and the next dot."""
    return F.when(
        F.instr(col, "Railway:") > 0, F.substring_index(F.substring_index(col, "Railway:", -1), ".", 1)
    )


def array_len(col: Column) -> Column:
    """Number of elements; 0 for a null array (``size`` would give -1 or null depending on settings)."""
    return F.when(col.isNull(), F.lit(0)).otherwise(F.size(col))


EXACT = "decimal(38,0)"


def exact_pearson_sums(x: Column, y: Column, tag: str) -> list[Column]:
    """Aggregates for :func:`pearson_from_sums`: exact sums of x, y, xy, x² and y² of whole numbers."""
    xd, yd = x.cast(EXACT), y.cast(EXACT)
    return [
        F.sum(xd).alias(f"{tag}_sx"),
        F.sum(yd).alias(f"{tag}_sy"),
        F.sum(xd * yd).alias(f"{tag}_sxy"),
        F.sum(xd * xd).alias(f"{tag}_sxx"),
        F.sum(yd * yd).alias(f"{tag}_syy"),
    ]


def pearson_from_sums(n: Column, tag: str) -> Column:
    """Pearson correlation from the exact sums of :func:`exact_pearson_sums`; null when either variable is
    constant. Everything up to the last step is exact integer arithmetic, so the result does not depend on
    how rows were partitioned and suffers no cancellation."""

    def c(stat: str) -> Column:
        return F.col(f"{tag}_{stat}")

    nd = n.cast(EXACT)
    num = nd * c("sxy") - c("sx") * c("sy")
    dx = nd * c("sxx") - c("sx") * c("sx")
    dy = nd * c("syy") - c("sy") * c("sy")
    return F.when((dx > 0) & (dy > 0), num.cast("double") / F.sqrt(dx.cast("double") * dy.cast("double")))
