"""Category codes as column expressions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sex codes of the forest-grid job: male 0, female 1.
SEX_CODES_GRID = {"male": 0, "female": 1}
# Sex codes of the single-forest cleaning job: female 0, male 1.
SEX_CODES_CLEAN = {"female": 0, "male": 1}
# Port codes with a default of 0 for any other value: Q 1, S 2, C 3.
PORT_CODES_DEFAULT = {"Q": 1, "S": 2, "C": 3}


def _chain(col: Column, mapping: Mapping[str, int]) -> Column:
    expr = None
    for value, code in mapping.items():
        expr = F.when(col == F.lit(value), F.lit(code)) if expr is None else expr.when(col == F.lit(value), F.lit(code))
    return expr


def encode_strict(col: Column | str, mapping: Mapping[str, int], what: str) -> Column:
    """Map values exactly through ``mapping``; any other value, null included, fails the job.

    The error names the offending value, so a bad row is easy to find.
    """
    col = F.col(col) if isinstance(col, str) else col
    message = F.concat(F.lit(f"unknown {what} value: "), F.coalesce(col.cast("string"), F.lit("NULL")))
    return _chain(col, mapping).otherwise(F.raise_error(message))


def encode_with_default(col: Column | str, mapping: Mapping[str, int], default: int = 0) -> Column:
    """Map values exactly through ``mapping``; every other value, null included, gets ``default``."""
    col = F.col(col) if isinstance(col, str) else col
    return _chain(col, mapping).otherwise(F.lit(default))
