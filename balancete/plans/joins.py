"""Helpers that fit joins and shuffles to the size of their tables.

Only sides with a proven size bound are broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A lookup side with at most this many rows is broadcast; a larger one is
# joined by shuffle, where adaptive execution splits skewed keys.
BROADCAST_ROW_LIMIT = 2_000_000

#: Rows that one task sorts or groups at once.
TASK_ROWS = 2_000_000


def bounded_broadcast(small: DataFrame, row_bound: int | None) -> DataFrame:
    """Mark ``small`` for broadcast when its row count is known to be small.

    ``row_bound`` is an upper bound on the rows of ``small`` (for a
    dimension built from the registry, the registry's own row count).
    """
    if row_bound is not None and row_bound <= BROADCAST_ROW_LIMIT:
        return F.broadcast(small)
    return small


def row_bound(df: DataFrame) -> int:
    """Row count of a stored table, used as a size bound for broadcasts.

    On Parquet the count is answered from file footers, without reading
    column data.
    """
    return df.count()


def dealt(df: DataFrame, rows: int | None, *keys: str) -> DataFrame:
    """``df`` shuffled by ``keys`` into parts of about ``TASK_ROWS`` rows at most.

    ``rows`` is an upper bound of its rows. The session's number of shuffle partitions
    does not follow the tables, so without this a task would hold more the larger
    they are. Grouping or joining by ``keys`` afterwards needs no other shuffle.
    Small tables, and those of unknown size, stay as they are.
    """
    if rows is None or rows <= TASK_ROWS:
        return df
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(usual, rows // TASK_ROWS + 1), *keys)
