"""Recursive technical indicators: EMA, RSI (Wilder), MACD and ATR (Wilder).

Each value depends on the previous output, which no built-in window frame can
express, so the recurrences run in one grouped pandas pass per symbol
(``applyInPandas``): Spark shuffles the bars by symbol, Arrow hands each
symbol's series to a Python worker, and pandas' compiled ``ewm`` evaluates the
recursions without a per-row Python loop.  The pass carries the frame's other
columns through unchanged, so the indicators join the rest of a series
pipeline without a second shuffle or a join.

A group is one symbol's distinct daily bars, at most one per calendar day,
so its size is bounded by the date range and not by the table size.

Definitions (``ewm(a)`` is ``y = (1 - a) * y_prev + a * x`` seeded with the
first value):

* EMA: ``ewm(alpha)`` over non-NULL closes; NULL closes output NULL and leave
  the running value unchanged.
* RSI(n): gains and losses of close (0 where the change is undefined), each
  smoothed with ``ewm(1/n)``; ``100 - 100 / (1 + gain / loss)``, 100 when the
  smoothed loss is 0; defined from bar n.
* MACD(f, s, g): ``ewm(2/(f+1)) - ewm(2/(s+1))`` over non-NULL closes from the
  s-th close; signal ``ewm(2/(g+1))`` of the MACD values, shown from the g-th.
* ATR(n): true range over non-NULL ranges; the n-th value is the mean of the
  first n, then ``(prev * (n - 1) + tr) / n``.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from marketops.operators.series import KEY, TIME, series_window

try:
    from pyspark import cloudpickle
except ImportError:
    cloudpickle = None

if cloudpickle is not None:
    # The grouped function and the recurrences below are shipped to the Python
    # workers by value, so executors need only numpy and pandas, not this package.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])

INDICATOR_COLUMNS = ["tr", "atr", "rsi", "macd", "macd_signal", "macd_hist"]


def ewm_values(x: np.ndarray, alpha: float, min_periods: int = 1) -> np.ndarray:
    """EMA of the non-NaN entries of ``x``, NaN at NaN entries and before ``min_periods`` values."""
    out = np.full(len(x), np.nan)
    valid = ~np.isnan(x)
    if not valid.any():
        return out
    smoothed = pd.Series(x[valid]).ewm(alpha=alpha, adjust=False).mean().to_numpy()
    if min_periods > 1:
        smoothed[: min_periods - 1] = np.nan
    out[valid] = smoothed
    return out


def rsi_values(close: np.ndarray, n: int = 14) -> np.ndarray:
    change = close - np.concatenate(([np.nan], close[:-1]))
    change = np.nan_to_num(change, nan=0.0)
    gain = pd.Series(np.maximum(change, 0.0)).ewm(alpha=1.0 / n, adjust=False).mean().to_numpy()
    loss = pd.Series(np.maximum(-change, 0.0)).ewm(alpha=1.0 / n, adjust=False).mean().to_numpy()
    with np.errstate(divide="ignore", invalid="ignore"):
        rsi = np.where(loss == 0.0, 100.0, 100.0 - 100.0 / (1.0 + gain / loss))
    rsi[: n - 1] = np.nan
    return rsi


def macd_values(close: np.ndarray, fast: int = 12, slow: int = 26,
                signal: int = 9) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    n = len(close)
    macd = np.full(n, np.nan)
    sig = np.full(n, np.nan)
    valid = ~np.isnan(close)
    vals = close[valid]
    if len(vals) >= slow:
        s = pd.Series(vals)
        line = (s.ewm(alpha=2.0 / (fast + 1), adjust=False).mean()
                - s.ewm(alpha=2.0 / (slow + 1), adjust=False).mean()).to_numpy()
        line[: slow - 1] = np.nan
        sig_line = np.full(len(vals), np.nan)
        shown = line[slow - 1:]
        smoothed = pd.Series(shown).ewm(alpha=2.0 / (signal + 1), adjust=False).mean().to_numpy()
        smoothed[: signal - 1] = np.nan
        sig_line[slow - 1:] = smoothed
        macd[valid] = line
        sig[valid] = sig_line
    return macd, sig, macd - sig


def atr_values(tr: np.ndarray, n: int = 14) -> np.ndarray:
    out = np.full(len(tr), np.nan)
    valid = ~np.isnan(tr)
    vals = tr[valid]
    if len(vals) < n:
        return out
    smoothed = np.full(len(vals), np.nan)
    seeded = np.concatenate(([vals[:n].mean()], vals[n:]))
    smoothed[n - 1:] = pd.Series(seeded).ewm(alpha=1.0 / n, adjust=False).mean().to_numpy()
    out[valid] = smoothed
    return out


def with_true_range(df: DataFrame) -> DataFrame:
    """Largest of high - low and the distances of high and low from the previous close.

    Terms involving a NULL are left out (``greatest`` skips NULL), so the first
    bar has only ``high - low``.
    """
    prev = F.lag("close").over(series_window())
    return df.withColumn("tr", F.greatest(F.col("high") - F.col("low"),
                                          F.abs(F.col("high") - prev), F.abs(F.col("low") - prev)))


def with_recursive_indicators(series: DataFrame, rsi_n: int = 14, macd_spans=(12, 26, 9),
                              atr_n: int = 14, ema_alpha: float | None = None,
                              ema_min_periods: int = 1) -> DataFrame:
    """Add ``tr``, ``atr``, ``rsi``, ``macd``, ``macd_signal``, ``macd_hist`` (and ``ema``).

    ``series`` holds distinct bars with at least symbol, ts, high, low and
    close; all its columns are returned unchanged.
    """
    if "tr" not in series.columns:
        series = with_true_range(series)
    added = [c for c in INDICATOR_COLUMNS if c != "tr"] + (["ema"] if ema_alpha is not None else [])
    base = series.drop(*[c for c in added if c in series.columns])
    out_schema = StructType(list(base.schema.fields) + [StructField(c, DoubleType(), True) for c in added])
    fast, slow, signal = macd_spans

    def compute(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(TIME, kind="mergesort").reset_index(drop=True)
        close = pdf["close"].to_numpy(dtype="float64", na_value=np.nan)
        tr = pdf["tr"].to_numpy(dtype="float64", na_value=np.nan)
        pdf["atr"] = atr_values(tr, atr_n)
        rsi = rsi_values(close, rsi_n) if len(close) else close
        pdf["rsi"] = rsi
        macd, sig, hist = macd_values(close, fast, slow, signal)
        pdf["macd"], pdf["macd_signal"], pdf["macd_hist"] = macd, sig, hist
        if ema_alpha is not None:
            pdf["ema"] = ewm_values(close, ema_alpha, ema_min_periods)
        return pdf[[f.name for f in out_schema.fields]]

    return base.groupBy(KEY).applyInPandas(compute, schema=out_schema)
