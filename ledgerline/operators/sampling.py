"""Reproducible per-group random samples.

Each row gets a priority from a 64-bit hash of a seed and all its values; a group's
sample is its k rows of smallest priority.  For distinct rows the priorities behave
like independent uniform draws, so every k-subset of a group is equally likely, and
the same seed always picks the same rows whatever the partitioning.  The rank
filter is planned as a per-task group limit before the shuffle, so a hot group
moves at most k rows per map task.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sample_per_group(df: DataFrame, group: list[str], k: int, seed: int) -> DataFrame:
    priority = F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns])
    w = Window.partitionBy(*group).orderBy("_priority", *df.columns)
    return (
        df.withColumn("_priority", priority)
        .withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") <= k)
        .drop("_priority", "_rank")
    )
