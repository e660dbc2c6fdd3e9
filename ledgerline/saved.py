"""Intermediate tables in the session's shared folder."""

from pyspark.sql import DataFrame

from ledgerline.session import new_work_folder, setting

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder under ``spark.checkpoint.dir`` and read it back.

    Later steps then neither repeat the work behind it nor depend on the executors
    that did it. What was shuffled for it is removed from their disks at once, not when
    the driver happens to collect its garbage.
    """
    spark = df.sparkSession
    path = new_work_folder(spark, purpose)
    with setting(spark, SHUFFLE_CLEANUP, "true"):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
