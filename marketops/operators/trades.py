"""Trades that buy and sell recommendations would have made, one position for each symbol at a time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketops.operators.series import KEY, TIME


def _turns(orders: DataFrame, *group: str | Column) -> DataFrame:
    """The orders that differ from the one before in their group."""
    before = F.lag("buy").over(Window.partitionBy(*group).orderBy(TIME))
    return orders.withColumn("_same", F.coalesce(before == F.col("buy"), F.lit(False))).where("NOT _same").drop("_same")


def signal_trades(bars: DataFrame) -> DataFrame:
    """One row per opened position, from bars with symbol, ts, close and ``strength``.

    A strength of 1 or more buys if nothing is held, and one of -1 or less sells
    what is held, each at the bar's close; a bar whose close is missing or not
    above 0 never trades.  The last position may still be open.

    Only orders that change the position matter, the first of each run of buys
    or sells.  Runs are cut down within each day first, so that little is left of a
    long series when its days are put in order.
    """
    strength = F.col("strength")
    orders = (bars.where(((strength >= 1) | (strength <= -1)) & (F.col("close") > 0) & ~F.isnan("close"))
              .select(KEY, TIME, "close", (strength >= 1).alias("buy"), F.to_date(TIME).alias("day")))
    turns = _turns(_turns(orders, KEY, "day"), KEY)
    in_order = Window.partitionBy(KEY).orderBy(TIME)
    following = turns.withColumns({"exit_ts": F.lead(TIME).over(in_order), "exit_close": F.lead("close").over(in_order)})
    return (following.where("buy").withColumn("trade", F.row_number().over(in_order))
            .select(KEY, "trade", F.col(TIME).alias("entry_ts"), F.col("close").alias("entry_close"), "exit_ts", "exit_close",
                    ((F.col("exit_close") / F.col("close") - 1) * 100).alias("return_pct")))
