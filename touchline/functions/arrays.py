"""Array column helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_mean(values: Column | str) -> Column:
    """Mean of a numeric array cell; null for an empty array or when any element is null."""
    a = F.col(values) if isinstance(values, str) else values
    total = F.aggregate(a, F.lit(0.0), lambda acc, x: acc + x.cast("double"))
    return F.try_divide(total, F.size(a).cast("double"))
