"""Sizes of joins and tasks: broadcast a side only after its size has been checked, and keep
tasks small where many steps follow one shuffle.

Dimension-like inputs (rates per currency and day, the chart of ledger accounts,
file headers) are small by construction, but their size is still measured before a
broadcast hint is attached.  Above the limit the plain join is returned and Spark
plans a shuffle join; AQE may still switch to a broadcast at run time from the real
shuffle statistics.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a broadcast side may hold.  A row of these tables is well under 200 bytes,
# so the limit keeps a broadcast below ~200 MB.
BROADCAST_ROW_LIMIT = 1_000_000


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint a broadcast when the side holds at most ``limit`` rows.

    The count stops at limit + 1 rows, so checking a large side costs no full scan.
    """
    if df.limit(limit + 1).count() <= limit:
        return F.broadcast(df)
    return df


def spread(df: DataFrame, *columns: str) -> DataFrame:
    """Deal rows out by ``columns`` over all shuffle partitions of the session.

    As the number is given, adaptive execution does not merge them into fewer and larger
    ones; the steps that follow without a shuffle each hold a task's rows in memory.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *columns)
