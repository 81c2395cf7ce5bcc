"""Odds ratios against Newton's method on the same objective."""

from __future__ import annotations

from statistics import median

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabflow.plans import explain
from tabflow.plans import passengers as P


def plain_odds(rows) -> dict[str, float]:
    """Fill, code and fit in NumPy; s is each feature's sample standard deviation."""
    ports, age = [r.Embarked for r in rows if r.Embarked is not None], median(r.Age for r in rows if r.Age is not None)
    port = min(set(ports), key=lambda p: (-ports.count(p), p))
    fares = {c: median(r.Fare for r in rows if r.Pclass == c and r.Fare is not None) for c in {r.Pclass for r in rows}}
    columns = {
        "Age": [age if r.Age is None else r.Age for r in rows], "Fare": [fares[r.Pclass] if r.Fare is None else r.Fare for r in rows],
        "SibSp": [r.SibSp for r in rows], "Parch": [r.Parch for r in rows], "male": [r.Sex == "male" for r in rows],
    }
    columns |= {f"Pclass={c}": [r.Pclass == c for r in rows] for c in sorted(fares)[1:]}
    columns |= {f"Embarked={p}": [(r.Embarked or port) == p for r in rows] for p in sorted(set(ports))[1:]}
    x, y = np.array(list(columns.values()), float).T, np.array([r.Survived for r in rows], float)
    z = np.column_stack([(x - x.mean(0)) / x.std(0, ddof=1), np.ones(len(y))])
    b, penalty = np.zeros(z.shape[1]), np.append(np.full(x.shape[1], 1e-4), 0)
    for _ in range(50):
        p = 1 / (1 + np.exp(-z @ b))
        b -= np.linalg.solve((z.T * (p * (1 - p))) @ z / len(y) + np.diag(penalty), z.T @ (p - y) / len(y) + penalty * b)
    return dict(zip(columns, np.exp(b[:-1] / x.std(0, ddof=1)), strict=True))


def test_odds_ratios_minimise_the_stated_objective(spark, small_dir, scratch):
    train = P.distinct_train(spark, small_dir)
    got = {r.feature: r.odds_ratio for r in explain.survival_odds_ratios(spark, small_dir).collect()}
    assert got == pytest.approx(plain_odds(train.collect()), rel=1e-4)
    train.withColumn("Survived", F.lit(1)).write.parquet(f"{scratch}/manifest_train.parquet")
    assert explain.survival_odds_ratios(spark, scratch).count() == 0
