"""Vector arithmetic on ``array<float>`` columns, in double precision.

Vectors travel as array columns on their own rows, so no matrix is ever tied
to row positions.  All sums run left to right in double precision over the
stored single-precision values.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from bookpulse.functions.columns import let


def _as_double(x: Column) -> Column:
    return x.cast("double")


def dot(a: Column, b: Column) -> Column:
    """Inner product; null when either side is null or lengths differ."""
    products = F.zip_with(a, b, lambda x, y: _as_double(x) * _as_double(y))
    return F.aggregate(products, F.lit(0.0), lambda acc, p: acc + p)


def squared_norm(a: Column) -> Column:
    return F.aggregate(a, F.lit(0.0), lambda acc, x: acc + _as_double(x) * _as_double(x))


def norm(a: Column) -> Column:
    """Euclidean norm."""
    return F.sqrt(squared_norm(a))


def unit(a: Column, norm_col: Column | None = None, precision: str = "float") -> Column:
    """Vector divided by its norm; zero stays zero.

    Stored vectors are ``array<float>``; ``precision="double"`` keeps the
    quotient in double, for query vectors used in further arithmetic.
    """
    n = norm(a) if norm_col is None else norm_col

    def scale(n_once: Column) -> Column:
        return F.transform(
            a,
            lambda x: F.when(n_once == 0, _as_double(x)).otherwise(_as_double(x) / n_once).cast(precision),
        )

    return F.when(a.isNull(), F.lit(None)).otherwise(let(n, scale))


def squared_distance(a: Column, b: Column) -> Column:
    """Sum of squared differences; null when lengths differ."""
    diffs = F.zip_with(a, b, lambda x, y: _as_double(x) - _as_double(y))
    return F.aggregate(diffs, F.lit(0.0), lambda acc, d: acc + d * d)


def literal_vector(values: Sequence[float]) -> Column:
    """A constant ``array<double>`` column."""
    return F.array(*[F.lit(float(v)) for v in values])


def cosine(a: Column, b: Column, norm_a: Column | None = None, norm_b: Column | None = None) -> Column:
    """Cosine similarity; 0 when either vector is all zero."""
    na = norm(a) if norm_a is None else norm_a
    nb = norm(b) if norm_b is None else norm_b
    return F.when((na == 0) | (nb == 0), F.lit(0.0)).otherwise(dot(a, b) / (na * nb))


def is_usable(a: Column, dim: int) -> Column:
    """Non-null vector of exactly ``dim`` values."""
    return a.isNotNull() & (F.size(a) == dim)
