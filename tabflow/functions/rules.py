"""Baseline survival rules, usable as hard scores.

* ``sex``            -- 1 when Sex is exactly ``female``.
* ``sex_class_fare`` -- as ``sex``, but 0 for third-class passengers with a fare of 20 or more.
  A missing fare is not ``>= 20``.  Any cut-off in (16.7, 20.2] fits the published sample
  predictions; 20 is the one used here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FARE_CUTOFF = 20.0


def sex_rule(sex: Column | str = "Sex") -> Column:
    """1 when Sex is exactly ``female``, else 0 (other spellings and null give 0)."""
    sex = F.col(sex) if isinstance(sex, str) else sex
    return F.when(sex == F.lit("female"), F.lit(1)).otherwise(F.lit(0))


def sex_class_fare_rule(sex: Column | str = "Sex", pclass: Column | str = "Pclass", fare: Column | str = "Fare") -> Column:
    """As ``sex_rule``, but 0 for third class with a fare of 20 or more."""
    sex = F.col(sex) if isinstance(sex, str) else sex
    pclass = F.col(pclass) if isinstance(pclass, str) else pclass
    fare = F.col(fare) if isinstance(fare, str) else fare
    expensive_third = F.coalesce((pclass == F.lit(3)) & (fare >= F.lit(FARE_CUTOFF)), F.lit(False))
    return F.when((sex == F.lit("female")) & ~expensive_third, F.lit(1)).otherwise(F.lit(0))



def rule_columns() -> dict[str, Column]:
    """Each rule's score column over the standard passenger columns, by rule name."""
    return {"sex": sex_rule(), "sex_class_fare": sex_class_fare_rule()}
