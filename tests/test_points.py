"""Point jobs: SQL statements of the exact searches and the law of the approximate one."""

from __future__ import annotations

import numpy as np
import pytest

from tabflow.functions.vectors import euclidean_distance
from tests.compare import assert_same


def test_distance_uses_common_prefix(spark):
    df = spark.createDataFrame([([0.0, 0.0, 9.0], [3.0, 4.0]), (None, [1.0])], "x array<double>, y array<double>")
    assert [r[0] for r in df.select(euclidean_distance("x", "y")).collect()] == [5.0, None]
