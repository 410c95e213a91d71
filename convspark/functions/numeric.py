"""Numeric transforms, probability recalibration and per-row losses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Probabilities at or beyond the ends are replaced by these before taking logs.
LOSS_FLOOR = 1e-11
LOSS_CEIL = 1 - 1e-11


def log1p_level(level: Column, missing_to_zero: bool = False) -> Column:
    """ln(1 + x) of a level; -1 becomes 0 first, or gives NULL."""
    if missing_to_zero:
        return F.log1p(F.when(level == -1, F.lit(0)).otherwise(level).cast("double"))
    return F.when(level != -1, F.log1p(level.cast("double")))


def log_square_bucket(gap: Column) -> Column:
    """floor(ln(1 + |g|)^2) of a time gap in seconds."""
    return F.floor(F.pow(F.log1p(F.abs(gap).cast("double")), 2)).cast("int")


def recalibrate(p: Column, rate: float) -> Column:
    """Undoes negative sampling at ``rate``: p / (p + (1 - p) / rate)."""
    return p / (p + (F.lit(1.0) - p) / F.lit(float(rate)))


def row_log_loss(p: Column, y: Column) -> Column:
    """-(y ln p + (1 - y) ln(1 - p)); only p <= 0 and p >= 1 are replaced."""
    q = F.when(p <= 0, F.lit(LOSS_FLOOR)).when(p >= 1, F.lit(LOSS_CEIL)).otherwise(p)
    yd = y.cast("double")
    return -(yd * F.log(q) + (F.lit(1.0) - yd) * F.log(F.lit(1.0) - q))
