"""How rows meet: small dimensions broadcast behind a size check, large groups dealt to many tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in rows, that we hand to every executor.  A price snapshot has
# one row per ticker; the whole price history is tickers x days.
DEFAULT_BROADCAST_ROWS = 2_000_000

# Size checks by application, plan and bound.  A check only steers the join
# strategy, never the result.
_CHECKED_BOUNDS: dict[tuple[str, int, int], bool] = {}


def fits(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows.

    Runs one ``limit(max_rows + 1).count()`` job per distinct plan (cheap for the
    small inputs this is asked about) and remembers the answer.
    """
    key = (df.sparkSession.sparkContext.applicationId, df.semanticHash(), max_rows)
    if key not in _CHECKED_BOUNDS:
        _CHECKED_BOUNDS[key] = df.limit(max_rows + 1).count() <= max_rows
    return _CHECKED_BOUNDS[key]


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS,
                      basis: DataFrame | None = None) -> DataFrame:
    """Return ``df`` with a broadcast hint if its row count is proven small.

    The bound is checked on ``df`` itself, or on ``basis`` when ``df`` is
    derived from ``basis`` without multiplying rows (a filter, projection or
    aggregate of it), which lets several snapshots of one price table share a
    single check.  Beyond the bound the plain DataFrame is returned: Spark
    then plans a shuffle join, and AQE may still convert it at run time.
    """
    return F.broadcast(df) if fits(df if basis is None else basis, max_rows) else df


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Rows with equal ``keys`` together, dealt to as many tasks as the session shuffles to.

    Left to itself, Spark merges shuffled rows until there is one task for each core.
    A task that sorts or groups whole members would then hold a large part of the table.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)
