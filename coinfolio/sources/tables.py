"""Declared schemas of the three ledger tables and strict Parquet readers.

A reader checks the file schema against the declaration before any data is
read (Parquet footers only), fails on a missing column or a type mismatch,
and passes extra columns through after the declared ones.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MEMBERS_SCHEMA = T.StructType([
    T.StructField("member_id", T.StringType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("region", T.StringType()),
])

PRICES_SCHEMA = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("market_date", T.DateType()),
    T.StructField("price", T.DecimalType(18, 2)),
    T.StructField("open", T.DecimalType(18, 2)),
    T.StructField("high", T.DecimalType(18, 2)),
    T.StructField("low", T.DecimalType(18, 2)),
    T.StructField("volume", T.DoubleType()),
])

TRADES_SCHEMA = T.StructType([
    T.StructField("txn_id", T.LongType()),
    T.StructField("member_id", T.StringType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("txn_date", T.DateType()),
    T.StructField("txn_type", T.StringType()),
    T.StructField("quantity", T.DecimalType(18, 8)),
    T.StructField("percentage_fee", T.DecimalType(5, 2)),
    T.StructField("txn_time", T.TimestampNTZType()),
    T.StructField("recorded_at", T.TimestampNTZType()),
])

SCHEMAS = {"members": MEMBERS_SCHEMA, "prices": PRICES_SCHEMA, "trades": TRADES_SCHEMA}


class SchemaMismatch(ValueError):
    """The file does not carry a declared column with its declared type."""


def check_schema(df: DataFrame, declared: T.StructType, name: str) -> DataFrame:
    """Fail on a missing or retyped declared column; order declared columns first."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif actual[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {actual[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    declared_names = [f.name for f in declared.fields]
    extras = [c for c in df.columns if c not in declared_names]
    return df.select(*declared_names, *extras)


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


# Checked schemas by application and path.
_CHECKED: dict[tuple[str, str], T.StructType] = {}


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one ledger table from Parquet under its declared schema.

    The first read of a path in an application infers the schema from the
    Parquet footers and checks it; later reads reuse the checked schema
    (declared columns first, extras after), so no inference job runs.
    """
    key = (spark.sparkContext.applicationId, path)
    if key not in _CHECKED:
        checked = check_schema(spark.read.parquet(path), SCHEMAS[name], name)
        _CHECKED[key] = checked.schema
        return checked
    return spark.read.schema(_CHECKED[key]).parquet(path)


def read_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "members"), "members")


def read_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "prices"), "prices")


def read_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "trades"), "trades")


@dataclass(frozen=True)
class Ledger:
    """The three input tables of every report."""

    members: DataFrame
    prices: DataFrame
    trades: DataFrame


def load_ledger(spark: SparkSession, data_dir: str) -> Ledger:
    """Read ``members``, ``prices`` and ``trades`` Parquet tables from ``data_dir``."""
    return Ledger(read_members(spark, data_dir), read_prices(spark, data_dir),
                  read_trades(spark, data_dir))
