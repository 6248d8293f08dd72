"""Exact half-away-from-zero rounding, and strict schema checks on read."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coinfolio.functions.money import ratio2
from coinfolio.sources.tables import SchemaMismatch, check_schema, MEMBERS_SCHEMA

from .ledger_builder import write_ledger


def _ratio(spark, pairs, factor=1):
    df = spark.createDataFrame(pairs, "n decimal(30,10), d decimal(30,10)")
    return [r[0] for r in df.select(ratio2(F.col("n"), F.col("d"), factor)).collect()]


def _expected(n, d, factor=1):
    if d is None or n is None or d == 0:
        return None
    q = (Decimal(factor) * n / d)
    return float(q.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def test_ratio_avoids_double_rounding(spark):
    pairs = [(Decimal("1.0049996"), Decimal("1")), (Decimal("1.005"), Decimal("1")),
             (Decimal("-1.005"), Decimal("1")), (Decimal("2.005"), Decimal("-1")),
             (Decimal("7"), Decimal("0")), (None, Decimal("1")), (Decimal("1"), None),
             (Decimal("19.99"), Decimal("2"))]
    assert _ratio(spark, pairs) == [1.0, 1.01, -1.01, -2.01, None, None, None, 10.0]


def test_percent_factor(spark):
    assert _ratio(spark, [(Decimal("1"), Decimal("3")), (Decimal("2"), Decimal("3"))], 100) == [
        33.33, 66.67]


decimals = st.decimals(min_value=Decimal("-1e9"), max_value=Decimal("1e9"), places=10,
                       allow_nan=False, allow_infinity=False)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(decimals, decimals), min_size=1, max_size=40))
def test_ratio_matches_exact_arithmetic(spark, pairs):
    got = _ratio(spark, pairs)
    import decimal
    with decimal.localcontext() as ctx:
        ctx.prec = 60
        expected = [_expected(n, d) for n, d in pairs]
    assert got == expected


def test_reader_rejects_a_retyped_column(spark, tmp_path):
    bad = spark.createDataFrame([("1", 5, "x")], "member_id string, first_name int, region string")
    with pytest.raises(SchemaMismatch, match="first_name"):
        check_schema(bad, MEMBERS_SCHEMA, "members")


def test_reader_rejects_a_missing_column(spark):
    bad = spark.createDataFrame([("1", "a")], "member_id string, first_name string")
    with pytest.raises(SchemaMismatch, match="missing column region"):
        check_schema(bad, MEMBERS_SCHEMA, "members")


def test_reader_passes_extra_columns_after_declared(spark):
    df = spark.createDataFrame([("x", "1", "a", "b")],
                               "extra string, member_id string, first_name string, region string")
    out = check_schema(df, MEMBERS_SCHEMA, "members")
    assert out.columns == ["member_id", "first_name", "region", "extra"]


def test_members_all_reads_declared_schema(spark, tmp_path):
    from coinfolio.plans.member_reports import members_all

    folder = write_ledger(spark, str(tmp_path / "ledger"))
    df = members_all(spark, folder)
    assert df.schema == MEMBERS_SCHEMA
    assert df.count() == 5
    assert isinstance(df.schema["member_id"].dataType, T.StringType)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(decimals, decimals), min_size=1, max_size=40),
       st.sampled_from([1, 100]))
def test_ratio_sql_text_matches_column_form(spark, pairs, factor):
    df = spark.createDataFrame(pairs, "n decimal(30,10), d decimal(30,10)")
    got = df.select(ratio2("n", "d", factor).alias("a"),
                    ratio2(F.col("n"), F.col("d"), factor).alias("b")).collect()
    assert all(r.a == r.b for r in got)
