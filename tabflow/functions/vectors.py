"""Vector expressions over ``array<double>`` columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def euclidean_distance(x: Column | str, y: Column | str) -> Column:
    """sqrt(sum((y_i - x_i)^2)) over the first min(len x, len y) coordinates; null if either is null.

    Coordinates are summed in order, so the result is reproducible bit for bit.
    """
    x = F.col(x) if isinstance(x, str) else x
    y = F.col(y) if isinstance(y, str) else y
    n = F.least(F.size(x), F.size(y))
    squares = F.slice(F.zip_with(x, y, lambda a, b: (b.cast("double") - a.cast("double")) * (b.cast("double") - a.cast("double"))), 1, n)
    return F.when(x.isNull() | y.isNull(), F.lit(None).cast("double")).otherwise(
        F.sqrt(F.aggregate(squares, F.lit(0.0), lambda acc, s: acc + s))
    )
