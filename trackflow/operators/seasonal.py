"""Forecasts from a yearly, monthly or other cycle that many short series have in common.

One series with a few dozen values can't show how long a cycle is, but all of them together can.
The length is chosen by how well waves of it fit all series; each series then has a level and a
wave of its own.  Values and waves are whole thousandths, so that sums don't depend on the order
in which tasks deliver them, and equal input gives equal forecasts.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCALE = 1000
#: Cycle lengths that are tried, in days: from four weeks to a year, each 5% longer than the last.
CYCLES = [28 * 1.05**k for k in range(54)]
#: Weight of the assumptions that a series lies at ``MIDDLE`` and has no wave, in numbers of values.
MIDDLE, LEVEL_WEIGHT, WAVE_WEIGHT = 50, 0.05, 0.3


def wave_sums(age: Column, value: Column, cycle: Column) -> list[Column]:
    """Aggregates of a series that :func:`fitted` needs; rows without a ``value`` don't count."""
    v = F.round(value * SCALE).cast("long")
    angle = age * F.lit(2 * math.pi) / cycle
    c, s = (F.when(v.isNotNull(), F.round(wave(angle) * SCALE).cast("long")) for wave in (F.cos, F.sin))
    parts = {"c": c, "s": s, "cc": c * c, "ss": s * s, "cs": c * s, "v": v, "vc": v * c, "vs": v * s, "vv": v * v}
    return [F.count(v).alias("n"), *[F.sum(x).alias(name) for name, x in parts.items()]]


def fitted(sums: DataFrame) -> DataFrame:
    """Adds ``level``, ``cosine`` and ``sine`` of each series' wave, and ``misfit``, the squared error left."""
    once, twice = float(SCALE), float(SCALE) ** 2
    s = sums.withColumns({f"_{k}": F.col(k) / (once if len(k) == 1 else twice) for k in ("c", "s", "cc", "ss", "cs", "v", "vc", "vs", "vv")})
    s = s.withColumns({
        "_n": F.col("n") + LEVEL_WEIGHT, "_cc": F.col("_cc") + WAVE_WEIGHT, "_ss": F.col("_ss") + WAVE_WEIGHT,
        "_v": F.col("_v") + MIDDLE * LEVEL_WEIGHT,
    })
    # The level is taken out of the normal equations first; two unknowns remain.
    s = s.withColumns({
        "_a": F.expr("_cc - _c * _c / _n"), "_b": F.expr("_cs - _c * _s / _n"), "_d": F.expr("_ss - _s * _s / _n"),
        "_p": F.expr("_vc - _c * _v / _n"), "_q": F.expr("_vs - _s * _v / _n"),
    })
    s = s.withColumns({"cosine": F.expr("(_p * _d - _q * _b) / (_a * _d - _b * _b)"), "sine": F.expr("(_q * _a - _p * _b) / (_a * _d - _b * _b)")})
    s = s.withColumn("level", F.expr("(_v - cosine * _c - sine * _s) / _n"))
    s = s.withColumn("misfit", F.expr("_vv - level * _v - cosine * _vc - sine * _vs"))
    return s.select(*sums.columns, "level", "cosine", "sine", "misfit")


def common_cycle(series: DataFrame, key: str, age: str, value: str) -> float:
    """The length in ``CYCLES`` that fits all series best; the first one if there are no values."""
    # Once a series lies in one task, trying more lengths moves no more rows.
    tried = series.repartition(key).withColumn("cycle", F.explode(F.array(*[F.lit(c) for c in CYCLES])))
    fits = fitted(tried.groupBy(key, "cycle").agg(*wave_sums(F.col(age), F.col(value), F.col("cycle"))))
    total = F.sum(F.round(F.col("misfit") * SCALE).cast("decimal(38,0)"))
    best = fits.groupBy("cycle").agg(total.alias("misfit")).orderBy("misfit", "cycle").first()
    return best.cycle if best else CYCLES[0]


def mean_ahead(cycle: float, days: int) -> Column:
    """A fitted series' mean over the ``days`` after age 0 (ages -1, -2 and so on)."""
    angles = [-2 * math.pi * d / cycle for d in range(1, days + 1)]
    c, s = sum(map(math.cos, angles)) / days, sum(map(math.sin, angles)) / days
    return F.col("level") + F.col("cosine") * F.lit(c) + F.col("sine") * F.lit(s)
