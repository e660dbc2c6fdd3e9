"""A 1-based row number over a total order, computed without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one task.  Here
the rows are range-partitioned and sorted by a global sort, numbered inside each
partition, and shifted by the row counts of the partitions before them.  The sorted
rows are checkpointed first, so both passes see the same partitioning; only one
count per partition reaches the driver.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import checkpoint_root

LOW_BITS = 33  # monotonically_increasing_id keeps the record number in its low 33 bits


def global_row_number(spark: SparkSession, df: DataFrame, order: list, name: str = "row_no") -> DataFrame:
    checkpoint_root(spark)
    sorted_ = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright(F.col("_mid"), LOW_BITS)
    counts = sorted_.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n")).collect()
    offsets, total = [], 0
    for row in sorted(counts, key=lambda r: r["_part"]):
        offsets.append((int(row["_part"]), total))
        total += int(row["_n"])
    offset_df = spark.createDataFrame(offsets or [(0, 0)], "_part long, _offset long")
    numbered = sorted_.join(F.broadcast(offset_df), part == F.col("_part"), "left")
    low = F.col("_mid").bitwiseAND(F.lit((1 << LOW_BITS) - 1))
    return numbered.select(
        (F.col("_offset") + low + 1).alias(name), *[F.col(c) for c in df.columns]
    )
