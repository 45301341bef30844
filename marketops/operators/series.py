"""Per-symbol time-series operators over daily bars.

A series is the set of distinct bars of one symbol in ``ts`` order.  Every
operator here partitions its windows by ``symbol`` and orders them by ``ts``,
so any number of them chained on one frame share a single exchange and sort.

Bounded work per partition: bars are first made distinct on
``(symbol, ts)`` by an aggregate whose map-side partial step collapses copies
before the shuffle, and ``ts`` is a calendar date, so one symbol's window
partition holds at most one row per calendar day (about 9,200 rows for 25
years) however many rows or copies the input has.

Windows count rows, not days.  A trailing window of n bars is NULL until it
holds n non-NULL inputs, matching the usual rolling-window semantics.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketops.functions.columns import col_of, nan_to_null, rounded_diff, safe_div, years_between
from marketops.sources.schemas import BAR_COLUMNS, PRICE_COLUMNS

KEY = "symbol"
TIME = "ts"
#: Bars in the shortest sums that moving averages of longer windows are made of.
PART = 10


def series_window():
    return Window.partitionBy(KEY).orderBy(TIME)


def trailing(n: int):
    """The current bar and the ``n - 1`` bars before it."""
    return series_window().rowsBetween(1 - n, 0)


def running():
    """All bars up to and including the current one."""
    return series_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def whole_series():
    """Every bar of the symbol (shares the ordered window of the other operators)."""
    return series_window().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def distinct_bars(bars: DataFrame) -> DataFrame:
    """One row per (symbol, ts); rows sharing that key are copies, so any one is kept."""
    return bars.dropDuplicates([KEY, TIME])


def series_input(bars: DataFrame) -> DataFrame:
    """Distinct bars with NaN prices turned into NULL, the input of every computation."""
    cols = [nan_to_null(c).alias(c) if c in PRICE_COLUMNS or c == "adj_close" else F.col(c)
            for c in bars.columns]
    return distinct_bars(bars).select(cols)


def trailing_full(c: str | Column, n: int) -> Column:
    """True when the trailing ``n``-bar window holds ``n`` non-NULL values of ``c``."""
    return F.count(col_of(c)).over(trailing(n)) == n


def trailing_mean(c: str | Column, n: int) -> Column:
    """Mean over the trailing ``n`` bars; only the bars of the window ever enter it."""
    return F.when(trailing_full(c, n), F.avg(col_of(c)).over(trailing(n)))


def trailing_stddev_samp(c: str | Column, n: int) -> Column:
    return F.when(trailing_full(c, n), F.stddev_samp(col_of(c)).over(trailing(n)))


def trailing_stddev_pop(c: str | Column, n: int) -> Column:
    return F.when(trailing_full(c, n), F.stddev_pop(col_of(c)).over(trailing(n)))


def with_previous_close(df: DataFrame) -> DataFrame:
    return df.withColumn("prev_close", F.lag("close").over(series_window()))


def with_daily_returns(df: DataFrame) -> DataFrame:
    """``daily_return = close / previous close - 1`` and its percent form.

    NULL on the first bar, next to a NULL close and after a close of 0.
    """
    if "prev_close" not in df.columns:
        df = with_previous_close(df)
    r = safe_div(F.col("close"), F.col("prev_close")) - 1
    return df.withColumn("daily_return", r).withColumn("daily_return_pct", F.col("daily_return") * 100)


def with_log_returns(df: DataFrame) -> DataFrame:
    """``ln(close / previous close)``, NULL unless the ratio is a positive number."""
    if "prev_close" not in df.columns:
        df = with_previous_close(df)
    ratio = safe_div(F.col("close"), F.col("prev_close"))
    return df.withColumn("log_return", F.when(ratio > 0, F.log(ratio)))


def with_cumulative_returns(df: DataFrame) -> DataFrame:
    """Compounded percent return since the first bar; NULL where the bar's return is NULL."""
    if "daily_return" not in df.columns:
        df = with_daily_returns(df)
    growth = F.product(F.lit(1.0) + F.col("daily_return")).over(running())
    return df.withColumn("cumulative_return_pct",
                         F.when(F.col("daily_return").isNotNull(), (growth - 1) * 100))


def with_moving_averages(df: DataFrame, windows=(20, 50, 200), column: str = "close",
                         prefix: str = "sma") -> DataFrame:
    """Trailing means of ``column`` named ``{prefix}{n}``."""
    return df.withColumns({f"{prefix}{n}": trailing_mean(column, n) for n in windows})


def with_averages_by_parts(df: DataFrame, windows=(20, 50, 200), column: str = "close",
                           prefix: str = "sma") -> DataFrame:
    """:func:`with_moving_averages` for windows of a multiple of ``PART`` bars, equal up to the last digit.

    The sum of a long window is added up from those of a shorter one, so a bar
    costs a few additions and not one for every bar of the window.  Only the
    bars of the window ever enter its mean.
    """
    df = df.withColumn(f"_sum{PART}", F.when(trailing_full(column, PART), F.sum(column).over(trailing(PART))))
    sums = [PART]
    for n in sorted(set(windows) - {PART}):
        m = max(k for k in sums if n % k == 0)
        # a part that is missing or not full makes the whole sum NULL
        earlier = [F.lag(f"_sum{m}", back).over(series_window()) for back in range(m, n, m)]
        df = df.withColumn(f"_sum{n}", sum(earlier, F.col(f"_sum{m}")))
        sums.append(n)
    return df.withColumns({f"{prefix}{n}": F.col(f"_sum{n}") / n for n in windows}).drop(*[f"_sum{n}" for n in sums])


def with_rolling_volatility(df: DataFrame, windows=(30, 90)) -> DataFrame:
    """Trailing sample deviation of daily percent returns, not annualized."""
    if "daily_return_pct" not in df.columns:
        df = with_daily_returns(df)
    return df.withColumns({f"volatility_{n}_pct": trailing_stddev_samp("daily_return_pct", n)
                           for n in windows})


def with_drawdown(df: DataFrame) -> DataFrame:
    """Running peak close and the percent distance below it (never positive)."""
    df = df.withColumn("running_peak", F.max("close").over(running()))
    return df.withColumn("drawdown_pct",
                         safe_div(F.col("close") - F.col("running_peak"), F.col("running_peak")) * 100)


def with_bollinger(df: DataFrame, n: int = 20, k: float = 2.0) -> DataFrame:
    """Middle band (n-bar mean) and bands k population deviations above and below."""
    df = df.withColumns({"middle": trailing_mean("close", n), "_sd": trailing_stddev_pop("close", n)})
    return (df.withColumns({"upper": F.col("middle") + k * F.col("_sd"),
                            "lower": F.col("middle") - k * F.col("_sd")})
            .drop("_sd"))


def with_crossover(df: DataFrame, fast: int = 50, slow: int = 200) -> DataFrame:
    """Crossing signal of two moving averages: 1 golden cross, -1 death cross, else 0.

    The difference is rounded before it is compared, so averages equal up to
    floating-point noise count as equal.
    """
    f, s = f"sma{fast}", f"sma{slow}"
    missing = [n for n, c in ((fast, f), (slow, s)) if c not in df.columns]
    if missing:
        df = with_moving_averages(df, windows=tuple(missing))
    df = df.withColumn("_d", rounded_diff(F.col(f), F.col(s)))
    df = df.withColumn("_prev_d", F.lag("_d").over(series_window()))
    signal = (F.when((F.col("_d") > 0) & (F.col("_prev_d") <= 0), 1)
              .when((F.col("_d") < 0) & (F.col("_prev_d") >= 0), -1)
              .otherwise(0))
    return df.withColumn("signal", F.coalesce(signal, F.lit(0)).cast("int")).drop("_d", "_prev_d")


def with_next_close(df: DataFrame, name: str = "label") -> DataFrame:
    """The next bar's close (NULL on the last bar), the label of the price model."""
    return df.withColumn(name, F.lead("close").over(series_window()))


def rebase_prices(series: DataFrame, final: float = 380.0) -> DataFrame:
    """Scale each symbol's closes so that its latest non-NULL close equals ``final``."""
    last = F.max_by(F.col("close"), F.when(F.col("close").isNotNull(), F.col(TIME))).over(whole_series())
    return series.withColumn("rebased_close", F.col("close") * safe_div(F.lit(float(final)), last))


def stress_prices(series: DataFrame, start: date | str, end: date | str,
                  delta: float = -0.03) -> DataFrame:
    """Add ``delta`` to each log return with ``start <= ts <= end`` and reprice from the first close."""
    if "log_return" not in series.columns:
        series = with_log_returns(series)
    in_range = F.col(TIME).between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    series = series.withColumn(
        "shocked_return", F.when(in_range, F.col("log_return") + F.lit(float(delta)))
        .otherwise(F.col("log_return")))
    base = F.first("close", ignorenulls=True).over(running())
    level = F.coalesce(F.sum("shocked_return").over(running()), F.lit(0.0))
    return series.withColumn("stressed_close",
                             F.when(F.col("close").isNotNull(), base * F.exp(level)))


def head_tail(bars: DataFrame, n: int = 5, end: str = "first") -> DataFrame:
    """The first or last ``n`` distinct bars of every symbol, numbered from that end.

    Spark turns the rank filter into a per-partition group limit, so only
    ``n`` rows per symbol survive the sort.
    """
    if end not in ("first", "last"):
        raise ValueError("end must be 'first' or 'last'")
    order = F.col(TIME).asc() if end == "first" else F.col(TIME).desc()
    w = Window.partitionBy(KEY).orderBy(order)
    return (distinct_bars(bars).withColumn("position", F.row_number().over(w).cast("int"))
            .where(F.col("position") <= n))


def latest_bars(bars: DataFrame) -> DataFrame:
    """Each symbol's bar with the largest ts, all columns as delivered (NULLs kept)."""
    others = [c for c in bars.columns if c != KEY]
    return (bars.groupBy(KEY).agg(F.max_by(F.struct(*others), TIME).alias("_b"))
            .select(KEY, *[F.col(f"_b.{c}").alias(c) for c in others]))


def latest_of(series: DataFrame, columns: list[str]) -> DataFrame:
    """The values of ``columns`` on each symbol's last distinct bar (NULLs kept)."""
    cols = [c for c in columns if c != KEY]
    return (series.groupBy(KEY).agg(F.max_by(F.struct(*cols), TIME).alias("_b"))
            .select(KEY, *[F.col(f"_b.{c}").alias(c) for c in cols]))


def weekdays_after(anchor: str | Column, n: int) -> Column:
    """Array of the ``n`` weekdays (Monday to Friday) strictly after ``anchor``."""
    anchor = col_of(anchor)
    span = (n // 5 + 2) * 7
    days = F.sequence(F.date_add(anchor, 1), F.date_add(anchor, span))
    return F.slice(F.filter(days, lambda d: F.weekday(d) < 5), 1, n)


def future_business_days(bars: DataFrame, n: int = 30) -> DataFrame:
    """The next ``n`` weekdays after each symbol's last bar, numbered ``step`` 1 to n."""
    last = bars.groupBy(KEY).agg(F.max(TIME).alias("_last"))
    return last.select(KEY, F.posexplode(weekdays_after("_last", n)).alias("_pos", TIME)).select(
        KEY, (F.col("_pos") + 1).cast("int").alias("step"), TIME)


def business_days(start: str | Column, end: str | Column) -> Column:
    """Array of the weekdays (Monday to Friday) from ``start`` to ``end``, both included; no holidays."""
    return F.filter(F.sequence(col_of(start), col_of(end)), lambda d: F.weekday(d) < 5)


def missing_weekdays(bars: DataFrame) -> DataFrame:
    """Weekdays between each symbol's first and last bar that have no bar (halts, holidays, gaps).

    The calendar is generated per symbol from its own span and anti-joined
    with the distinct bars on (symbol, ts), so it never leaves the executors.
    """
    spans = bars.groupBy(KEY).agg(F.min(TIME).alias("_first"), F.max(TIME).alias("_last"))
    calendar = spans.select(KEY, F.explode(business_days("_first", "_last")).alias(TIME))
    present = distinct_bars(bars).select(KEY, TIME)
    return (calendar.join(present, [KEY, TIME], "left_anti")
            .withColumn("weekday", F.date_format(TIME, "EEEE")))


def series_coverage(bars: DataFrame) -> DataFrame:
    """First and last day, distinct bar count and years covered, per symbol."""
    return (distinct_bars(bars).groupBy(KEY)
            .agg(F.min(TIME).alias("first_ts"), F.max(TIME).alias("last_ts"), F.count("*").alias("bars"))
            .withColumn("years", years_between("first_ts", "last_ts")))


def duplicate_bar_keys(bars: DataFrame) -> DataFrame:
    """Rows given and rows beyond the first per (symbol, ts), per symbol."""
    return (bars.groupBy(KEY).agg(F.count("*").alias("bars"), F.count_distinct(TIME).alias("_d"))
            .select(KEY, "bars", (F.col("bars") - F.col("_d")).alias("duplicate_keys")))


def ohlc_flags(df: DataFrame) -> DataFrame:
    """Booleans for high below low and close outside the high-low range (NULL compares false)."""
    return df.withColumns({
        "high_below_low": F.coalesce(F.col("high") < F.col("low"), F.lit(False)),
        "close_above_high": F.coalesce(F.col("close") > F.col("high"), F.lit(False)),
        "close_below_low": F.coalesce(F.col("close") < F.col("low"), F.lit(False)),
    })


def ohlc_violations(bars: DataFrame) -> DataFrame:
    """Distinct bars with inconsistent prices; open is not checked."""
    flagged = ohlc_flags(series_input(bars))
    return flagged.where(F.col("high_below_low") | F.col("close_above_high") | F.col("close_below_low"))


def repair_ohlc(bars: DataFrame) -> DataFrame:
    """High becomes the largest and low the smallest of open, high/low and close."""
    df = series_input(bars)
    return df.withColumns({"high": F.greatest("open", "high", "close"),
                           "low": F.least("open", "low", "close")}).select(*BAR_COLUMNS)


def daily_bars_from_minutes(minutes: DataFrame) -> DataFrame:
    """Daily bars of distinct minute bars, in the layout of the daily table.

    A day opens with its first known open and closes with its last known close;
    other missing values are left out, too.  ``adj_close`` is NULL.  Days are aggregated partially before
    the shuffle, so a long series is spread over tasks.
    """
    known = series_input(minutes)

    def when_known(c: str) -> Column:
        return F.when(F.col(c).isNotNull(), F.col("minute"))

    days = known.select(KEY, F.to_date(TIME).alias(TIME), F.col(TIME).alias("minute"), "open", "high", "low", "close", "volume")
    return (days.groupBy(KEY, TIME)
            .agg(F.min_by("open", when_known("open")).alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
                 F.max_by("close", when_known("close")).alias("close"), F.sum("volume").alias("volume"))
            .withColumn("adj_close", F.lit(None).cast("double")).select(*BAR_COLUMNS))
