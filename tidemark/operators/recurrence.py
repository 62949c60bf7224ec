"""Recurrences (EMA family, Wilder smoothing) as an Arrow-batched kernel.

A window function cannot read its own previous output, so exponential and
Wilder smoothing run in ``applyInPandas`` over the chunk partitions of
:mod:`tidemark.operators.series`. A partition holds ``halo`` rows before its
core rows. The partition that contains a symbol's first row seeds every
recurrence exactly as defined; any other partition seeds at its first halo
row, and the error of that seed is multiplied by the decay once per row. After
16,384 rows it is 0 in double precision for decays up to 0.955, and below
2**-90 of the seed for the slowest decay used (0.9959, adaptive KAMA).

Linear recurrences ``y[k] = d*y[k-1] + b[k]`` are evaluated in blocks of
128 rows with a cumulative sum, so the Python loop runs once per block.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

from tidemark.operators.series import CORE, PART, RN

_BLOCK = 128


def linear_scan(b: np.ndarray, d: float, y0: float) -> np.ndarray:
    """``y[k] = d * y[k-1] + b[k]`` with ``y[-1] = y0``, vectorised per block."""
    n = len(b)
    out = np.empty(n)
    if n == 0:
        return out
    if d == 0.0:
        out[:] = b
        return out
    pw = d ** np.arange(1, _BLOCK + 1)
    inv = d ** -np.arange(0, _BLOCK, dtype=float)
    y = y0
    for s in range(0, n, _BLOCK):
        e = min(n, s + _BLOCK)
        m = e - s
        cs = np.cumsum(b[s:e] * inv[:m])
        out[s:e] = pw[:m] * y + (pw[:m] / d) * cs
        y = out[e - 1]
    return out


def seeded(b: np.ndarray, d: float, rn: np.ndarray, start: int, seed_exact: float, seed_approx: float) -> np.ndarray:
    """Recurrence that starts at global row ``start`` with value ``seed_exact``.

    Rows before ``start`` are NaN. When the partition begins after ``start``
    its first row takes ``seed_approx`` (a halo warm-up value).
    """
    n = len(b)
    y = np.full(n, np.nan)
    if n == 0:
        return y
    r0 = int(rn[0])
    if r0 <= start:
        i0 = start - r0
        if i0 >= n:
            return y
        y[i0] = seed_exact
    else:
        i0 = 0
        y[0] = seed_approx
    y[i0 + 1 :] = linear_scan(b[i0 + 1 :], d, y[i0])
    return y


def ema(x: np.ndarray, rn: np.ndarray, span: int, start: int = 1) -> np.ndarray:
    """EMA with ``alpha = 2/(span+1)`` seeded by ``x`` on global row ``start``."""
    a = 2.0 / (span + 1)
    r0 = int(rn[0]) if len(rn) else 1
    i0 = max(0, start - r0)
    seed = x[i0] if i0 < len(x) else np.nan
    return seeded(a * x, 1 - a, rn, start, seed, seed)


def wilder(x: np.ndarray, rn: np.ndarray, n: int, start: int = 1) -> np.ndarray:
    """``y = y + (x - y)/n`` seeded ``y = x`` on row ``start``."""
    r0 = int(rn[0]) if len(rn) else 1
    i0 = max(0, start - r0)
    seed = x[i0] if i0 < len(x) else np.nan
    return seeded(x / n, 1 - 1.0 / n, rn, start, seed, seed)


def apply_kernel(
    df: DataFrame,
    key: Sequence[str],
    fn: Callable[[pd.DataFrame], pd.DataFrame],
    new_fields: Sequence[str],
    keep_halo: bool = False,
) -> DataFrame:
    """Run ``fn`` on every chunk partition (rows sorted by ``rn``); keep core rows.

    ``keep_halo`` keeps the copied rows too, for frames over the new columns.

    ``fn`` adds the double columns ``new_fields``; every input column is
    passed through, so no join back is needed.
    """
    schema = StructType(list(df.schema.fields) + [StructField(f, DoubleType()) for f in new_fields])
    names = [f.name for f in schema.fields]

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(RN, kind="stable").reset_index(drop=True)
        out = fn(pdf)
        return out[names] if keep_halo else out.loc[out[CORE].astype(bool), names]

    return df.groupBy(*key, PART).applyInPandas(run, schema)
