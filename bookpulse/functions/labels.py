"""Labels and flags derived from star scores and sentiment scores.

Label texts are the dashboard's own Portuguese labels: ``positivo``,
``negativo`` and ``neutro``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

POSITIVE = "positivo"
NEGATIVE = "negativo"
NEUTRAL = "neutro"


def rating_label(score: Column) -> Column:
    """<= 2 negativo, exactly 3 neutro, any other number positivo, null null.

    A score given as text is read as a number; text that is not a number is
    null.
    """
    s = score.try_cast("double")
    return (
        F.when(s.isNull(), F.lit(None).cast("string"))
        .when(s <= 2, F.lit(NEGATIVE))
        .when(s == 3, F.lit(NEUTRAL))
        .otherwise(F.lit(POSITIVE))
    )


def is_positive(score: Column, high: float = 4) -> Column:
    """1.0 when score >= high, else 0.0; null when score is null."""
    return (score >= high).cast("double")


def is_extreme(score: Column, low: float = 2, high: float = 4) -> Column:
    """1.0 when score <= low or >= high, else 0.0; null when score is null."""
    return ((score <= low) | (score >= high)).cast("double")


def sentiment_label(compound: Column, text: Column, threshold: float = 0.05) -> Column:
    """neutro for blank text; else positivo >= threshold, negativo <= -threshold."""
    blank = text.isNull() | (F.regexp_replace(text, r"(?U)[\s\x{1c}-\x{1f}]", "") == "")
    return (
        F.when(blank, F.lit(NEUTRAL))
        .when(compound >= threshold, F.lit(POSITIVE))
        .when(compound <= -threshold, F.lit(NEGATIVE))
        .otherwise(F.lit(NEUTRAL))
    )
