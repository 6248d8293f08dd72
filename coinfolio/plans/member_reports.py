"""Member listings, filters and segment counts, each with DuckDB SQL stating its result.

Text compares exactly by code point: case, spaces and accents matter, and a
null region matches neither a filter nor its complement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.profiling import segment_counts
from ..sources.tables import read_members

HOME = "United States"
PAIR = ["United States", "Australia"]
INITIAL = "E"


def members_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every member row under the declared schema (fails on a mismatch)."""
    return read_members(spark, data_dir)


MEMBERS_ALL_SQL = "SELECT * FROM members"


def members_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Any five member rows; a plain limit reads only as much as it needs."""
    return read_members(spark, data_dir).limit(5)


def members_first_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first three members by first name (code-point order, nulls last)."""
    m = read_members(spark, data_dir)
    return m.orderBy(F.col("first_name").asc_nulls_last(), F.col("member_id").asc_nulls_last()).limit(3)


MEMBERS_FIRST_BY_NAME_SQL = (
    "SELECT * FROM members ORDER BY first_name ASC NULLS LAST, member_id ASC NULLS LAST LIMIT 3")


def members_in_region(spark: SparkSession, data_dir: str, region: str = HOME) -> DataFrame:
    """Members whose region is exactly ``region``."""
    return read_members(spark, data_dir).where(F.col("region") == region)


MEMBERS_IN_REGION_SQL = f"SELECT * FROM members WHERE region = '{HOME}'"


def members_outside_region(spark: SparkSession, data_dir: str, region: str = HOME) -> DataFrame:
    """Id and name of members with a known region other than ``region``."""
    return (read_members(spark, data_dir).where(F.col("region") != region)
            .select("member_id", "first_name"))


MEMBERS_OUTSIDE_REGION_SQL = f"SELECT member_id, first_name FROM members WHERE region != '{HOME}'"


def regions_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct region labels, descending by code point, null first."""
    return (read_members(spark, data_dir).select("region").distinct()
            .orderBy(F.col("region").desc_nulls_first()))


REGIONS_DISTINCT_SQL = "SELECT DISTINCT region FROM members"


def members_count_in_regions(spark: SparkSession, data_dir: str,
                             regions: list[str] = PAIR) -> DataFrame:
    """Members whose region is one of ``regions``."""
    return segment_counts(read_members(spark, data_dir), where=F.col("region").isin(regions))


MEMBERS_COUNT_IN_REGIONS_SQL = (
    "SELECT count(member_id) AS member_count FROM members "
    "WHERE region IN ('United States', 'Australia')")


def members_count_outside_regions(spark: SparkSession, data_dir: str,
                                  regions: list[str] = PAIR) -> DataFrame:
    """Members with a known region that is none of ``regions``."""
    return segment_counts(read_members(spark, data_dir), where=~F.col("region").isin(regions),
                          count="*")


MEMBERS_COUNT_OUTSIDE_REGIONS_SQL = (
    "SELECT count(*) AS member_count FROM members "
    "WHERE region NOT IN ('United States', 'Australia')")


def members_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member count per region label (null is one group), largest first."""
    return (segment_counts(read_members(spark, data_dir), segment="region")
            .orderBy(F.col("member_count").desc()))


MEMBERS_PER_REGION_SQL = "SELECT region, count(member_id) AS member_count FROM members GROUP BY region"


def members_home_vs_other(spark: SparkSession, data_dir: str, home: str = HOME) -> DataFrame:
    """Members in ``home`` against every other known region, labelled ``Non US``."""
    label = F.when(F.col("region").isNotNull() & (F.col("region") != home), F.lit("Non US")) \
        .otherwise(F.col("region")).alias("member_region")
    return segment_counts(read_members(spark, data_dir), segment=label, count="*")


MEMBERS_HOME_VS_OTHER_SQL = f"""
SELECT CASE WHEN region IS NOT NULL AND region != '{HOME}' THEN 'Non US' ELSE region END
       AS member_region, count(*) AS member_count
FROM members GROUP BY 1"""


def members_initial_before(spark: SparkSession, data_dir: str, letter: str = INITIAL) -> DataFrame:
    """Members whose first name starts with a character before ``letter``."""
    return segment_counts(read_members(spark, data_dir),
                          where=F.left(F.col("first_name"), F.lit(1)) < F.lit(letter), count="*")


MEMBERS_INITIAL_BEFORE_SQL = (
    "SELECT count(*) AS member_count FROM members WHERE left(first_name, 1) < 'E'")
