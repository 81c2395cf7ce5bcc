"""Group totals joined back to the rows of the group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A group with at least this share of all rows is large; there are at most 1 / LARGE_SHARE of them.
LARGE_SHARE = 0.001


def join_totals(rows: DataFrame, totals: DataFrame, key: str, size: str) -> DataFrame:
    """Each of ``rows`` with the totals of its group; ``size`` names the total that counts the group's rows.

    Rows of large groups never meet in one task: the totals of those few groups are broadcast, and the
    rows stay where they are.  All other groups are joined by key.
    """
    large = F.col(size) >= F.lit(LARGE_SHARE) * totals.agg(F.sum(size)).scalar()
    found = rows.join(F.broadcast(totals.where(large)), key, "left")
    rest = found.where(F.col(size).isNull()).select(*rows.columns).join(totals.where(~large), key)
    return found.where(F.col(size).isNotNull()).unionByName(rest)
