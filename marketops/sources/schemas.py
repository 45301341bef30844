"""Declared schemas of the raw inputs, with column names as delivered."""

from __future__ import annotations

from pyspark.sql.types import (DateType, DoubleType, LongType, StringType, StructField,
                               StructType, TimestampNTZType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


NETWORK_LOGS = _schema(("log_id", LongType()), ("src_ip", StringType()), ("dst_ip", StringType()),
                       ("port", LongType()), ("bytes_sent", LongType()),
                       ("bytes_received", LongType()), ("status", StringType()))

APP_LOGS = _schema(("log_id", LongType()), ("user_id", LongType()), ("event", StringType()),
                   ("status", StringType()), ("timestamp", StringType()))

CLIENT_ACCOUNTS = _schema(("client_id", LongType()), ("age", LongType()), ("country", StringType()))

TRANSACTIONS = _schema(("tX_ID", LongType()), ("amount", DoubleType()), ("pmntMode", StringType()),
                       ("date", StringType()))

BARS = _schema(("symbol", StringType()), ("ts", DateType()), ("open", DoubleType()),
               ("high", DoubleType()), ("low", DoubleType()), ("close", DoubleType()),
               ("volume", LongType()), ("adj_close", DoubleType()))

NETWORK_TIMES = _schema(("log_id", LongType()), ("seen_at", TimestampNTZType()))

MINUTE_BARS = _schema(("symbol", StringType()), ("ts", TimestampNTZType()), ("open", DoubleType()),
                      ("high", DoubleType()), ("low", DoubleType()), ("close", DoubleType()), ("volume", LongType()))

SCHEMAS: dict[str, StructType] = {
    "network_logs": NETWORK_LOGS,
    "app_logs": APP_LOGS,
    "client_accounts": CLIENT_ACCOUNTS,
    "transactions": TRANSACTIONS,
    "bars": BARS,
    "network_times": NETWORK_TIMES,
    "minute_bars": MINUTE_BARS,
}

BAR_COLUMNS = [f.name for f in BARS.fields]
PRICE_COLUMNS = ["open", "high", "low", "close"]
