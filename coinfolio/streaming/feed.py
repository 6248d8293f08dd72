"""The arriving trade and price feeds.

A feed is a landing folder of Parquet files, each holding rows that arrived.
Jobs keep their progress in a checkpoint folder under the cluster's shared
folder, so a restarted job resumes at the first unprocessed file and counts no
row twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..sources.tables import PRICES_SCHEMA, TRADES_SCHEMA


def _read_feed(spark: SparkSession, schema: T.StructType, landing_dir: str, files_per_batch: int) -> DataFrame:
    """Stream a landing folder's files, however old they are.

    By default Spark would skip a file that is dated a week before the newest.
    """
    return (spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", files_per_batch).option("maxFileAge", "36500d")
            .parquet(landing_dir))


def read_trade_feed(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Stream the landing folder's trade files under the declared schema."""
    return _read_feed(spark, TRADES_SCHEMA, landing_dir, files_per_batch)


def read_price_feed(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Stream the landing folder's price files under the declared schema."""
    return _read_feed(spark, PRICES_SCHEMA, landing_dir, files_per_batch)


def run_to_end(query: StreamingQuery) -> None:
    """Process everything available now, then stop (for scheduled runs)."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    if query.exception() is not None:
        raise query.exception()
