"""Scalar column expressions.

Everything here compiles to built-in Catalyst expressions, so it stays inside
whole-stage code generation; nothing runs in Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Differences are rounded to this many decimals before a comparison decides a
# vote, a cross or a regime, so that two averages equal up to floating-point
# noise compare as equal.
COMPARE_DECIMALS = 9

TRADING_DAYS_PER_YEAR = 252
DAYS_PER_YEAR = 365.25

ISO_TIMESTAMP = "yyyy-MM-dd HH:mm:ss"
DAY_FIRST_TIMESTAMP = "dd/MM/yyyy HH:mm:ss"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_div(num: str | Column, den: str | Column) -> Column:
    """``num / den``, NULL when ``den`` is 0 or NULL (never an error or an infinity)."""
    return F.try_divide(col_of(num), col_of(den))


def nan_to_null(c: str | Column) -> Column:
    """NULL in place of NaN in a double column (NaN compares greater than any number in Spark)."""
    c = col_of(c)
    return F.when(~F.isnan(c), c)


def _operand(x: str | Column | float) -> Column:
    if isinstance(x, Column):
        return x
    return F.col(x) if isinstance(x, str) else F.lit(float(x))


def rounded_diff(a: str | Column | float, b: str | Column | float) -> Column:
    """``a - b`` rounded to :data:`COMPARE_DECIMALS` decimals."""
    return F.round(_operand(a) - _operand(b), COMPARE_DECIMALS)


def gt(a: str | Column | float, b: str | Column | float) -> Column:
    """``a > b`` after rounding the difference; NULL inputs give false."""
    return F.coalesce(rounded_diff(a, b) > 0, F.lit(False))


def lt(a: str | Column | float, b: str | Column | float) -> Column:
    """``a < b`` after rounding the difference; NULL inputs give false."""
    return F.coalesce(rounded_diff(a, b) < 0, F.lit(False))


def flag(cond: Column) -> Column:
    """1 when ``cond`` is true, else 0 (NULL counts as false)."""
    return F.when(cond, 1).otherwise(0)


def hour_bucket(ts: str | Column) -> Column:
    """Calendar date and hour as text, ``yyyy-MM-dd HH``; not the hour of day."""
    return F.date_format(col_of(ts), "yyyy-MM-dd HH")


def years_between(start: str | Column, end: str | Column) -> Column:
    """Whole days from ``start`` to ``end`` divided by 365.25."""
    return F.datediff(col_of(end), col_of(start)) / F.lit(DAYS_PER_YEAR)


def parse_timestamp_strict(text: str | Column, fmt: str) -> Column:
    """Parse text into ``timestamp_ntz``; NULL stays NULL and unparseable text fails the job.

    The failure is explicit (``raise_error``), so it does not depend on the
    session's ANSI setting.
    """
    text = col_of(text)
    parses = F.try_to_timestamp(text, F.lit(fmt)).isNotNull()
    exact = F.to_timestamp_ntz(text, F.lit(fmt))
    return (F.when(text.isNull(), F.lit(None).cast("timestamp_ntz"))
            .when(~parses,
                  F.raise_error(F.concat(F.lit(f"unparseable timestamp (expected {fmt}): "), text))
                  .cast("timestamp_ntz"))
            .otherwise(exact))


def calendar_parts(ts: str | Column) -> list[Column]:
    """Year, month and quarter of a date as integers."""
    ts = col_of(ts)
    return [F.year(ts).cast("int").alias("year"), F.month(ts).cast("int").alias("month"),
            F.quarter(ts).cast("int").alias("quarter")]


def daily_range_pct(high: str | Column = "high", low: str | Column = "low",
                    close: str | Column = "close") -> Column:
    """``(high - low) / close x 100``; NULL when close is 0 or a price is missing."""
    return safe_div(col_of(high) - col_of(low), col_of(close)) * 100


def format_kpi(value: str | Column, style: str = "number", year: str | Column | None = None) -> Column:
    """Display text of a key figure; NULL stays NULL.

    Styles: ``number`` (two decimals), ``signed`` (two decimals with a sign),
    ``percent`` (two decimals and ``%``), ``signed_percent``, ``percent_year``
    (``value% (year)``) and ``date`` (ISO date).
    """
    v = col_of(value)
    if style == "date":
        return F.date_format(v, "yyyy-MM-dd")
    two = F.format_string("%.2f", v)
    signed = F.format_string("%+.2f", v)
    text = {"number": two, "signed": signed, "percent": F.concat(two, F.lit("%")),
            "signed_percent": F.concat(signed, F.lit("%"))}.get(style)
    if style == "percent_year":
        text = F.concat(two, F.lit("% ("), col_of(year).cast("string"), F.lit(")"))
    if text is None:
        raise ValueError(f"unknown style {style!r}")
    return F.when(v.isNotNull(), text)
