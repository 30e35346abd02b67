"""Labelling rules: turn a score column into a quality label."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BAD = "BAD"
NORMAL = "NORMAL"
GOOD = "GOOD"
LABELS = (BAD, NORMAL, GOOD)

DEFAULT_BAD = 0.34
DEFAULT_NORMAL = 0.67


def check_thresholds(bad: float, normal: float) -> tuple[float, float]:
    """Validate the two upper bounds: numbers, not NaN, and ``bad <= normal``."""
    if bad is None or normal is None:
        raise ValueError("both thresholds are required")
    bad, normal = float(bad), float(normal)
    if math.isnan(bad) or math.isnan(normal):
        raise ValueError("thresholds must be numbers")
    if bad > normal:
        raise ValueError(f"bad ({bad}) must not exceed normal ({normal})")
    return bad, normal


def quality_levels(
    bad: float = DEFAULT_BAD, normal: float = DEFAULT_NORMAL
) -> Callable[[Column], Column]:
    """A rule labelling a score BAD, NORMAL or GOOD by two inclusive bounds.

    ``value <= bad`` is BAD, else ``value <= normal`` is NORMAL, else GOOD.
    NaN compares above every number in Spark, so it is GOOD; a null score
    keeps a null label.  The bounds are literals, so the rule stays a native
    expression that Catalyst can fold and code-generate.
    """
    bad, normal = check_thresholds(bad, normal)

    def rule(value: Column) -> Column:
        return (
            F.when(value.isNull(), F.lit(None).cast("string"))
            .when(value <= F.lit(bad), F.lit(BAD))
            .when(value <= F.lit(normal), F.lit(NORMAL))
            .otherwise(F.lit(GOOD))
        )

    return rule


def apply_rule_set(
    df: DataFrame, input_col: str, output_col: str, rule: Callable[[Column], Column]
) -> DataFrame:
    """Add ``rule(input_col)`` as ``output_col``, keeping every row and column.

    ``rule`` is any Column-to-Column callable, a registered UDF included.
    """
    return df.withColumn(output_col, rule(F.col(input_col)))


def label(
    df: DataFrame,
    bad: float = DEFAULT_BAD,
    normal: float = DEFAULT_NORMAL,
    input_col: str = "measurement",
    output_col: str = "contextualAssessment",
) -> DataFrame:
    """Label a metric's scores with ``quality_levels``."""
    return apply_rule_set(df, input_col, output_col, quality_levels(bad, normal))
