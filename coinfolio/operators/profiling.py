"""Data profiles of the ledger tables and member segment counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table_profile(df: DataFrame, name: str, key: list[str], date: str | None) -> DataFrame:
    """One row: rows, rows with a fully non-null key, distinct keys, date range."""
    key_known = F.lit(True)
    for k in key:
        key_known = key_known & F.col(k).isNotNull()
    key_value = F.struct(*key) if len(key) > 1 else F.col(key[0])
    dates = ([F.min(date).alias("first_date"), F.max(date).alias("last_date")] if date else
             [F.lit(None).cast(T.DateType()).alias("first_date"),
              F.lit(None).cast(T.DateType()).alias("last_date")])
    return df.agg(
        F.lit(name).alias("table_name"),
        F.count("*").alias("total_rows"),
        F.count_if(key_known).alias("key_non_null"),
        F.count_distinct(F.when(key_known, key_value)).alias("key_distinct"),
        *dates)


def ledger_profile(members: DataFrame, prices: DataFrame, trades: DataFrame) -> DataFrame:
    """Profiles of all three ledger tables, one row each."""
    return (table_profile(members, "members", ["member_id"], None)
            .unionByName(table_profile(prices, "prices", ["ticker", "market_date"], "market_date"))
            .unionByName(table_profile(trades, "trades", ["txn_id"], "txn_date")))


def segment_counts(members: DataFrame, segment: Column | str | None = None,
                   where: Column | None = None, count: Column | str = "member_id",
                   name: str = "member_count") -> DataFrame:
    """Member counts, overall or per segment column or derived label.

    ``count`` picks what is counted: a column (its non-null values) or ``"*"``.
    """
    rows = members if where is None else members.where(where)
    counted = F.count(count).alias(name)
    if segment is None:
        return rows.agg(counted)
    return rows.groupBy(segment).agg(counted)
