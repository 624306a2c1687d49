"""Evaluate costly per-row expressions exactly once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def evaluate_once(df: DataFrame, keep: list[str], **exprs: Column) -> DataFrame:
    """``keep`` columns plus ``exprs``, each computed once per row.

    The optimizer may otherwise inline an expression into every place that
    reads it, including higher-order-function lambdas where it would run once
    per array element.  A one-element generator in between prevents that.
    """
    packed = F.struct(*[e.alias(n) for n, e in exprs.items()])
    return df.select(*keep, F.explode(F.array(packed)).alias("_once")).select(
        *keep, *[F.col(f"_once.{n}").alias(n) for n in exprs]
    )
