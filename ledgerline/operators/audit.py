"""The audit log: one row per finished step, its purge and its summary."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.schemas import AUDIT_LOG

# Message openings and fragments of audit rows that the purge removes: export
# messages, "18 rows" counts, data-load messages and mart-calculation messages.
PURGE_CONTAINS = ["экспортир", "18 строк"]
PURGE_STARTS = ["Загрузка данных", "Расчет"]


def audit_rows(
    spark: SparkSession, start: dt.datetime, end: dt.datetime, table_name: str, message: str
) -> DataFrame:
    """One audit row; the duration is measured from the two timestamps."""
    return spark.createDataFrame(
        [(start, end, end - start, table_name, message)], AUDIT_LOG.schema
    )


def purge(run_log: DataFrame) -> DataFrame:
    """Keep the rows whose message matches none of the purge patterns; a null
    message is kept.  Matching is exact and case-sensitive."""
    msg = F.col("message")
    hit = F.lit(False)
    for s in PURGE_CONTAINS:
        hit = hit | F.contains(msg, F.lit(s))
    for s in PURGE_STARTS:
        hit = hit | F.startswith(msg, F.lit(s))
    return run_log.where(~F.coalesce(hit, F.lit(False)))


def run_summary(run_log: DataFrame) -> DataFrame:
    """Per target table: runs, total and longest elapsed seconds (from the two
    timestamps, microsecond precision), rows whose end precedes their start, and
    the latest start."""
    rows = run_log.dropDuplicates()
    # Wall-clock difference of the two local timestamps, independent of the
    # session time zone.
    micros = F.timestamp_diff("MICROSECOND", F.col("start_time"), F.col("end_time"))
    elapsed = (micros.cast("decimal(20,0)") / F.lit(1_000_000)).cast("decimal(20,6)")
    return rows.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("runs"),
        F.sum(elapsed).cast("decimal(20,6)").alias("total_seconds"),
        F.max(elapsed).cast("decimal(20,6)").alias("max_seconds"),
        F.count(F.when(F.col("end_time") < F.col("start_time"), 1)).alias("backwards"),
        F.max("start_time").alias("last_start"),
    )
