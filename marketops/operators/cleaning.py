"""Cleaning of the operational exports: renames, time parsing, keep rules and quarantine.

Rules are Boolean column expressions.  A row is kept when its keep rule is
true and rejected into a rule's set when that rule is true; a NULL in a tested
value makes both false, so such a row is kept nowhere and shows up in
:func:`unclassified`.  Tagging rejects builds an array of the broken rules per
row and explodes it, one pass over the data whatever the number of rules.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketops.functions.columns import (DAY_FIRST_TIMESTAMP, ISO_TIMESTAMP, nan_to_null,
                                         parse_timestamp_strict)

PORT_MIN, PORT_MAX = 0, 65535


def network_rules() -> dict[str, Column]:
    """Reject rules of the network export: port out of range, negative bytes sent."""
    port = F.col("port")
    return {"port": (port < PORT_MIN) | (port > PORT_MAX), "bytes": F.col("bytes_sent") < 0}


def network_keep() -> Column:
    """Keep rule of the network export; ``bytes_received`` is not tested."""
    return F.col("port").between(PORT_MIN, PORT_MAX) & (F.col("bytes_sent") >= 0)


def transaction_rules(amount: str = "amount") -> dict[str, Column]:
    """Reject rule of the payment export: a negative amount (NaN is not negative)."""
    return {"amount": nan_to_null(amount) < 0}


def transaction_keep(amount: str = "amount") -> Column:
    """Keep rule of the payment export: amount >= 0, NULL and NaN excluded."""
    return nan_to_null(amount) >= 0


def once_parsed(time: str, rule: Column) -> Column:
    """``rule`` behind a look at the parsed ``time``, so that text that does not parse fails on every row.

    Without it, a filter on other columns runs before the parsing and hides bad
    text in the rows that it leaves out.
    """
    before_all = F.col(time) < F.lit("0001-01-01").cast("timestamp_ntz")
    return F.when(before_all, F.lit(False)).otherwise(rule)


def keep_valid(df: DataFrame, keep: Column) -> DataFrame:
    """Rows whose keep rule is true (NULL counts as false)."""
    return df.where(keep)


def reject_set(df: DataFrame, rule: Column) -> DataFrame:
    """Rows breaking one rule."""
    return df.where(rule)


def tag_rejects(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """One row per (broken rule, input row), the rule name in column ``rule`` first."""
    broken = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules.items()]),
                      lambda r: r.isNotNull())
    return df.select(F.explode(broken).alias("rule"), *[F.col(f"`{c}`") for c in df.columns])


def reject_counts(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """One row with the number of rows breaking each rule, in a single pass."""
    return df.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in rules.items()])


def unclassified(df: DataFrame, keep: Column, rules: Mapping[str, Column]) -> DataFrame:
    """Rows neither kept nor rejected: the keep test is not true and no rule is true."""
    any_rule = F.lit(False)
    for cond in rules.values():
        any_rule = any_rule | F.coalesce(cond, F.lit(False))
    return df.where(~F.coalesce(keep, F.lit(False)) & ~any_rule)


def clean_app_logs(logs: DataFrame) -> DataFrame:
    """Application log with ``timestamp`` parsed as zone-free ``yyyy-MM-dd HH:mm:ss``."""
    return logs.withColumn("timestamp", parse_timestamp_strict("timestamp", ISO_TIMESTAMP))


def clean_transactions(tx: DataFrame) -> DataFrame:
    """Payments renamed to transaction_id, payment_mode, with ``date`` parsed day first."""
    return (tx.withColumnsRenamed({"tX_ID": "transaction_id", "pmntMode": "payment_mode"})
            .withColumn("date", parse_timestamp_strict("date", DAY_FIRST_TIMESTAMP)))


def clean_client_accounts(clients: DataFrame) -> DataFrame:
    """Client list with ``age`` renamed to ``user_age``; values untouched."""
    return clients.withColumnRenamed("age", "user_age")
