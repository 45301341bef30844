"""Technical indicators of long series, computed in blocks of time.

A series of minute bars can be much longer than one task should hold.  Its
bars are therefore cut into blocks (a day each), which are computed side by side.
What a block needs from the bars before it is small and is found first:

* the last closes before the block, for moving averages, bands and changes, and
  how many values came before it, since some indicators start late;
* the values of the recursive averages at its border.  In a block every
  recursive average is ``own + decay * border value``: ``own`` and ``decay`` come
  from the block's bars alone, and the border values of all blocks follow from
  the ends of the blocks before, a few numbers for each block.

The results equal those of one pass over the whole series.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from marketops.operators.series import KEY, TIME
from marketops.session import scratch_path

try:
    from pyspark import cloudpickle
except ImportError:
    cloudpickle = None

if cloudpickle is not None:
    # Shipped to the Python workers by value, so executors need only numpy and pandas.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Closes that a block gets from before it: enough for a 200-bar average.
HISTORY = 199
RSI_BARS, ATR_BARS = 14, 14
FAST, SLOW, SIGNAL = 12, 26, 9
PLAIN = ["sma50", "sma200", "middle", "upper", "lower", "tr"]
INDICATORS = ["atr", "rsi", "macd", "macd_signal", "macd_hist"]
#: Recursive averages that are carried from block to block.
CARRIED = ["gain", "loss", "fast", "slow", "atr", "signal"]


def trailing(values: np.ndarray, n: int, of: Callable = np.mean) -> np.ndarray:
    """``of`` the last ``n`` values at each place; NaN until there are ``n``, and where one is missing."""
    out = np.full(len(values), np.nan)
    if len(values) >= n:
        out[n - 1:] = of(np.lib.stride_tricks.sliding_window_view(values, n), axis=1)
    return out


def linear_filter(inputs: np.ndarray, keep: np.ndarray) -> np.ndarray:
    """``y[i] = keep[i] * y[i - 1] + inputs[i]`` from ``y = 0``, for the columns of ``inputs`` together."""
    out, y = np.empty_like(inputs), np.zeros(inputs.shape[1:])
    for i in range(len(inputs)):
        y = keep[i] * y + inputs[i]
        out[i] = y
    return out


def recursion(values: np.ndarray, before: int, alpha: float) -> tuple[np.ndarray, np.ndarray]:
    """Inputs and kept shares of an exponential average over the known ``values``; ``before`` known ones precede them.

    The first value of all is taken as it is, and missing values leave the average alone.
    """
    known = ~np.isnan(values)
    first = known & (before + np.cumsum(known) == 1)
    return np.where(first, 1.0, alpha) * np.where(known, values, 0.0), np.where(known, 1 - alpha, 1.0)


def block_facts(bars: pd.DataFrame) -> pd.DataFrame:
    """What later blocks need from a block's bars: counts and the last closes."""
    close, high, low = (bars[c].to_numpy("float64") for c in ("close", "high", "low"))
    previous = np.concatenate([[np.nan], close[:-1]])
    ranges = true_range(high, low, previous)
    return pd.DataFrame({
        KEY: bars[KEY].iloc[:1], "block": bars["block"].iloc[:1], "bars": len(bars), "closes": int((~np.isnan(close)).sum()),
        "ranges": int((~np.isnan(ranges[1:])).sum()), "first_range": not np.isnan(ranges[0]),
        "first_side": bool(~np.isnan(high[0]) | ~np.isnan(low[0])), "tail": [close[-HISTORY:]]})


def block_starts(blocks: pd.DataFrame) -> pd.DataFrame:
    """Counts and closes from before each block of one symbol, whose facts are given."""
    blocks = blocks.sort_values("block")
    bars = closes = ranges = 0
    history, found = np.empty(0), []
    for b in blocks.itertuples():
        found.append((b.block, bars, closes, ranges, history))
        has_previous = len(history) > 0 and not np.isnan(history[-1])
        ranges += b.ranges + int(b.first_range or (b.first_side and has_previous))
        bars, closes = bars + b.bars, closes + b.closes
        history = np.concatenate([history, b.tail])[-HISTORY:]
    out = pd.DataFrame(found, columns=["block", "bars_before", "closes_before", "ranges_before", "history"])
    out.insert(0, KEY, blocks[KEY].iloc[0])
    return out


def true_range(high: np.ndarray, low: np.ndarray, previous: np.ndarray) -> np.ndarray:
    """Largest of the known distances among high, low and the previous close."""
    return np.fmax(np.fmax(high - low, np.abs(high - previous)), np.abs(low - previous))


def own_parts(bars: pd.DataFrame) -> pd.DataFrame:
    """Indicators of a block that its bars and history give, and the own parts and decays of the carried averages."""
    bars = bars.sort_values(TIME, kind="mergesort").reset_index(drop=True)
    start = bars.iloc[0]
    history = np.asarray(start["history"], "float64")
    close, high, low = (bars[c].to_numpy("float64") for c in ("close", "high", "low"))
    whole, n = np.concatenate([history, close]), len(history)
    out = {f"sma{w}": trailing(whole, w)[n:] for w in (50, 200)}
    out["middle"], deviation = trailing(whole, 20)[n:], trailing(whole, 20, np.std)[n:]
    out["upper"], out["lower"] = out["middle"] + 2 * deviation, out["middle"] - 2 * deviation
    previous = np.concatenate([[np.nan], whole])[n:-1]
    out["tr"] = true_range(high, low, previous)

    change = np.nan_to_num(close - previous, nan=0.0)
    known, ranged = ~np.isnan(close), ~np.isnan(out["tr"])
    out["bar"] = start["bars_before"] + 1 + np.arange(len(bars))
    out["close_no"] = start["closes_before"] + np.cumsum(known)
    out["range_no"] = start["ranges_before"] + np.cumsum(ranged)
    inputs, keeps = {}, {}
    for name, values in (("gain", np.maximum(change, 0.0)), ("loss", np.maximum(-change, 0.0))):
        inputs[name], keeps[name] = recursion(values, int(start["bars_before"]), 1 / RSI_BARS)
    for name, span in (("fast", FAST), ("slow", SLOW)):
        inputs[name], keeps[name] = recursion(close, int(start["closes_before"]), 2 / (span + 1))
    # The first average true range is a plain mean, so its parts are added up without decay.
    inputs["atr"] = np.where(ranged, out["tr"], 0.0) / ATR_BARS
    keeps["atr"] = np.where(ranged & (out["range_no"] > ATR_BARS), 1 - 1 / ATR_BARS, 1.0)
    for name in inputs:
        parts = linear_filter(np.column_stack([inputs[name], np.zeros(len(bars))]), keeps[name])
        out[f"{name}_own"], out[f"{name}_decay"] = parts[:, 0], np.cumprod(keeps[name])
    # The signal line averages fast - slow, so it depends on the border values of both.
    shown = known & (out["close_no"] >= SLOW)
    share = np.where(shown, np.where(out["close_no"] == SLOW, 1.0, 2 / (SIGNAL + 1)), 0.0)
    keep = np.where(shown, 1 - 2 / (SIGNAL + 1), 1.0)
    lines = np.column_stack([out["fast_own"] - out["slow_own"], out["fast_decay"], -out["slow_decay"]])
    parts = linear_filter(lines * share[:, None], keep)
    out["signal_own"], out["signal_fast"], out["signal_slow"] = parts.T
    out["signal_decay"] = np.cumprod(keep)
    return pd.concat([bars.drop(columns=["history", "bars_before", "closes_before", "ranges_before"]), pd.DataFrame(out)], axis=1)


PARTS = ["bar", "close_no", "range_no", *[f"{c}_{part}" for c in CARRIED for part in ("own", "decay")], "signal_fast", "signal_slow"]


def border_values(ends: pd.DataFrame) -> pd.DataFrame:
    """Values of the carried averages before each block of one symbol, from the last bar of every block."""
    ends = ends.sort_values("block")
    now, found = dict.fromkeys(CARRIED, 0.0), []
    for end in ends.to_dict("records"):
        found.append((end["block"], *now.values()))
        after = {c: end[f"{c}_own"] + end[f"{c}_decay"] * now[c] for c in CARRIED}
        after["signal"] += end["signal_fast"] * now["fast"] + end["signal_slow"] * now["slow"]
        now = after
    out = pd.DataFrame(found, columns=["block", *[f"{c}_before" for c in CARRIED]])
    out.insert(0, KEY, ends[KEY].iloc[0])
    return out


def with_blocked_indicators(series: DataFrame, block: Column | None = None) -> DataFrame:
    """Add moving averages, bands, ``tr``, ``atr``, ``rsi``, ``macd``, ``macd_signal`` and ``macd_hist`` to distinct bars.

    ``series`` has symbol, ts, high, low and close; only these and the added
    columns are returned.  ``block`` says to which block a bar belongs and grows with
    ``ts``; it is the day by default.
    """
    spark = series.sparkSession
    block = F.to_date(TIME) if block is None else block
    bars = series.select(KEY, TIME, "high", "low", "close", block.alias("block"))
    kind = bars.schema["block"].dataType.simpleString()

    facts = bars.groupBy(KEY, "block").applyInPandas(
        lambda pdf: block_facts(pdf.sort_values(TIME, kind="mergesort")),
        f"{KEY} string, block {kind}, bars long, closes long, ranges long, first_range boolean, first_side boolean, tail array<double>")
    starts = facts.groupBy(KEY).applyInPandas(
        block_starts, f"{KEY} string, block {kind}, bars_before long, closes_before long, ranges_before long, history array<double>")

    def beside(block_bars: pd.DataFrame, start: pd.DataFrame) -> pd.DataFrame:
        found = start.iloc[0]
        given = {c: [found[c]] * len(block_bars) for c in ("bars_before", "closes_before", "ranges_before", "history")}
        return own_parts(block_bars.assign(**given))[names]

    schema = StructType([*bars.schema.fields, *[StructField(c, DoubleType()) for c in PLAIN + PARTS]])
    names = schema.fieldNames()
    stored = scratch_path(spark, "indicator-blocks")
    bars.groupBy(KEY, "block").cogroup(starts.groupBy(KEY, "block")).applyInPandas(beside, schema).write.parquet(stored)
    parts = spark.read.schema(schema).parquet(stored)

    last = parts.groupBy(KEY, "block").agg(F.max_by(F.struct(*PARTS), TIME).alias("end")).select(KEY, "block", "end.*")
    borders = last.groupBy(KEY).applyInPandas(
        border_values, f"{KEY} string, block {kind}, " + ", ".join(f"{c}_before double" for c in CARRIED))

    def carried(name: str) -> Column:
        return F.col(f"{name}_own") + F.col(f"{name}_decay") * F.col(f"{name}_before")

    def shown(value: Column, condition: str) -> Column:
        return F.when(F.expr(condition), value)

    signal = carried("signal") + F.col("signal_fast") * F.col("fast_before") + F.col("signal_slow") * F.col("slow_before")
    rsi = F.when(carried("loss") == 0, 100.0).otherwise(100 - 100 / (1 + carried("gain") / carried("loss")))
    joined = parts.join(borders, [KEY, "block"])
    known = joined.select(
        KEY, TIME, "high", "low", "close", *[F.when(~F.isnan(c), F.col(c)).alias(c) for c in PLAIN],
        shown(carried("atr"), f"tr IS NOT NULL AND range_no >= {ATR_BARS}").alias("atr"), shown(rsi, f"bar >= {RSI_BARS}").alias("rsi"),
        shown(carried("fast") - carried("slow"), f"close IS NOT NULL AND close_no >= {SLOW}").alias("macd"),
        shown(signal, f"close IS NOT NULL AND close_no >= {SLOW + SIGNAL - 1}").alias("macd_signal"))
    return known.withColumn("macd_hist", F.col("macd") - F.col("macd_signal"))
