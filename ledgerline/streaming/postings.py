"""Structured Streaming jobs over posting files arriving in a landing folder.

Every query keeps its progress and state in a checkpoint folder, so a stopped query
restarted on the same checkpoint resumes after the last committed micro-batch.
Sinks are either Spark's file sink (exactly-once through its own log) or
``foreachBatch`` upserts of absolute values: a stateful aggregation in update mode
emits each touched group's full total, so replaying a micro-batch after a failure
rewrites the same values instead of adding them twice.

State holds every posting seen, so it is kept in RocksDB on the executors' disks instead of
their heaps.  A micro-batch is computed anew, state included, by each action on it: one that
serves several actions is saved first.
"""

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ledgerline.functions.dates import as_date
from ledgerline.functions.money import AMOUNT_SUM, measure, valued
from ledgerline.operators.postings import POSTING_COLUMNS, posting_legs
from ledgerline.operators.rates import RateCalendar
from ledgerline.operators.turnover import with_snapshot_currency, value_turnover
from ledgerline.plans.store import VersionedTable
from ledgerline.plans.warehouse import Warehouse
from ledgerline.saved import saved
from ledgerline.schemas import POSTINGS
from ledgerline.session import setting

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
SHARED_MEMORY = "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage"


def posting_stream(spark: SparkSession, landing: str, files_per_batch: int | None = 1) -> DataFrame:
    """Posting files of a landing folder as a stream, a few files per micro-batch, or with
    None all that have arrived."""
    reader = spark.readStream.schema(POSTINGS.schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing).select(*POSTING_COLUMNS)


def drain(query: StreamingQuery) -> None:
    """Wait until an available-now query has processed everything, then surface any
    failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def start_stateful(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a query with its state on disk; an executor's stores share a fixed amount of
    memory.  A checkpoint keeps the kind of store it began with."""
    with setting(spark, STATE_STORE, ROCKSDB), setting(spark, SHARED_MEMORY, "true"):
        return writer.trigger(availableNow=True).start()


# -- de-duplication ---------------------------------------------------------------
def dedup_postings(stream: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Forward every posting not seen before to a Parquet sink.  The seen postings
    are kept in the checkpointed state without a watermark, so copies are caught
    however far apart they arrive; nulls compare equal."""
    return start_stateful(
        stream.sparkSession,
        stream.dropDuplicates(POSTING_COLUMNS)
        .writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append"),
    )


# -- daily turnover ---------------------------------------------------------------
def native_totals(stream: DataFrame) -> DataFrame:
    """Running native credit and debit totals per (day, account) of the distinct
    postings seen so far."""
    legs = posting_legs(stream.dropDuplicates(POSTING_COLUMNS))
    return legs.groupBy(F.col("oper_date").alias("on_date"), "account_rk").agg(
        F.sum(F.when(F.col("leg") == "credit", F.col("amount"))).alias("credit_sum"),
        F.sum(F.when(F.col("leg") == "debit", F.col("amount"))).alias("debet_sum"),
    )


def upsert_days(table: VersionedTable, rows: DataFrame, key: list[str], day_col: str = "on_date") -> None:
    """Replace the given rows (by key) in the days they touch, keeping the other
    rows of those days."""
    rows = saved(rows, "stream-batch")
    days = [r[0] for r in rows.select(day_col).distinct().collect()]
    if not days:
        return
    current = table.read().where(F.col(day_col).isin(days))
    kept = current.join(rows.select(*key), key, "left_anti")
    table.replace_parts(kept.unionByName(rows.select(*current.columns)), days, note="stream upsert")


def daily_turnover_stream(
    stream: DataFrame, wh: Warehouse, balances: DataFrame, rates: DataFrame, checkpoint: str
) -> StreamingQuery:
    """Keep the turnover mart up to date: each micro-batch revalues the touched
    (day, account) totals and upserts them into their days."""
    calendar = RateCalendar(rates)

    def apply(batch: DataFrame, batch_id: int) -> None:
        native = batch.select(
            "on_date", "account_rk",
            F.coalesce(F.col("credit_sum"), F.lit(0)).cast(AMOUNT_SUM).alias("credit_sum"),
            F.coalesce(F.col("debet_sum"), F.lit(0)).cast(AMOUNT_SUM).alias("debet_sum"),
        )
        upsert_days(wh.turnover, value_turnover(native, balances, calendar), ["on_date", "account_rk"])

    return start_stateful(
        stream.sparkSession,
        native_totals(stream).writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(apply),
    )


# -- running balances -------------------------------------------------------------
BALANCE_SUMS = "account_rk long, delta decimal(38,10), delta_rub decimal(38,10), bucket int"
BUCKETS = 64


def balance_sums_table(spark: SparkSession, path: str) -> VersionedTable:
    from pyspark.sql.types import _parse_datatype_string

    return VersionedTable(spark, path, _parse_datatype_string(BALANCE_SUMS), "bucket")


def balance_moves_stream(
    stream: DataFrame, sums: VersionedTable, balances: DataFrame, rates: DataFrame,
    lo, hi, checkpoint: str,
) -> StreamingQuery:
    """Running totals per account of (debit - credit), native and valued at the
    day's rate of the snapshot currency, over the distinct postings of [lo, hi].
    Totals live in the checkpointed aggregation state; each micro-batch upserts the
    touched accounts' totals into ``sums`` (bucketed by account)."""
    lo, hi = as_date(lo), as_date(hi)
    calendar = RateCalendar(rates, lo, hi)
    in_range = stream.where(F.col("oper_date").between(F.lit(lo), F.lit(hi)))
    legs = posting_legs(in_range.dropDuplicates(POSTING_COLUMNS))
    legs = with_snapshot_currency(legs, balances)
    legs = calendar.apply(legs, "currency_rk", "oper_date", gap="one")
    signed_amount = F.when(F.col("leg") == "debit", F.col("amount")).otherwise(-F.col("amount"))
    moves = legs.select(
        "account_rk",
        measure(signed_amount).alias("delta"),
        F.when(F.col("leg") == "debit", valued(F.col("amount"), F.col("rate")))
        .otherwise(-valued(F.col("amount"), F.col("rate"))).alias("delta_rub"),
    ).groupBy("account_rk").agg(
        F.sum("delta").cast("decimal(38,10)").alias("delta"),
        F.sum("delta_rub").cast("decimal(38,10)").alias("delta_rub"),
    )

    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("bucket", F.pmod(F.xxhash64("account_rk"), F.lit(BUCKETS)).cast("int"))
        upsert_days(sums, rows, ["account_rk"], day_col="bucket")

    return start_stateful(
        stream.sparkSession,
        moves.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(apply),
    )


def current_balances(accounts_set: DataFrame, opening: DataFrame, sums: DataFrame) -> DataFrame:
    """Balances of the balance account set: opening balance plus signed totals."""
    o = opening.select(
        "account_rk", F.col("balance_out").alias("o"), F.col("balance_out_rub").alias("o_rub")
    )
    j = accounts_set.join(o, "account_rk", "left").join(sums.drop("bucket"), "account_rk", "left")

    def signed(c):
        v = measure(F.coalesce(F.col(c), F.lit(0)))
        return F.when(F.col("sign") == 1, v).otherwise(-v)

    return j.select(
        "account_rk",
        "currency_rk",
        measure(F.coalesce(F.col("o"), F.lit(0)) + signed("delta")).alias("balance_out"),
        measure(F.coalesce(F.col("o_rub"), F.lit(0)) + signed("delta_rub")).alias("balance_out_rub"),
    )


def stream_name(checkpoint: str) -> str:
    """Names a stream by its checkpoint folder."""
    return hashlib.sha256(checkpoint.encode()).hexdigest()[:12]


def stream_key(checkpoint: str, batch_id: int) -> str:
    """Names a micro-batch of one stream among those of all streams."""
    return f"{stream_name(checkpoint)}-{batch_id}"


# -- late postings ----------------------------------------------------------------
LATE_SCHEMA = (
    "batch_id long, oper_date date, credit_account_rk long, debet_account_rk long, "
    "credit_amount decimal(19,2), debet_amount decimal(19,2), watermark date, days_late int"
)
MARK_SCHEMA = "stream string, batch_id long, max_oper_date date"


def late_posting_stream(
    spark: SparkSession, stream: DataFrame, late: VersionedTable, marks: VersionedTable,
    delay_days: int, checkpoint: str,
) -> StreamingQuery:
    """Flag postings whose day was already closed when they arrived.

    As in Spark's event-time watermark, the watermark of a micro-batch is the latest
    posting date of the earlier micro-batches minus ``delay_days``; a posting dated
    before it is late.  The running maximum is stored per stream and batch id, so a
    replayed batch sees the same watermark and writes the same flags, and streams can share
    both tables.
    """
    name = stream_name(checkpoint)

    def apply(batch: DataFrame, batch_id: int) -> None:
        own = marks.read().where(F.col("stream") == name)
        previous = own.where(F.col("batch_id") < batch_id).agg(F.max("max_oper_date")).first()[0]
        done = own.where(F.col("batch_id") == batch_id).limit(1).count() > 0
        if done:
            return
        if previous is not None:
            wm = previous - dt.timedelta(days=delay_days)
            flagged = batch.where(F.col("oper_date") < F.lit(wm)).select(
                F.lit(batch_id).cast("long").alias("batch_id"), *POSTING_COLUMNS,
                F.lit(wm).alias("watermark"),
                F.datediff(F.lit(wm), F.col("oper_date")).alias("days_late"),
            )
            late.append(flagged, note=f"batch {batch_id}", key=stream_key(checkpoint, batch_id))
        batch_max = batch.agg(F.max("oper_date")).first()[0]
        newest = max([d for d in (previous, batch_max) if d is not None], default=None)
        marks.append(
            spark.createDataFrame([(name, batch_id, newest)], MARK_SCHEMA), note=f"batch {batch_id}"
        )

    return (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(apply)
        .trigger(availableNow=True)
        .start()
    )


# -- audit of a load stream -------------------------------------------------------
def audited_load_stream(
    stream: DataFrame, target: VersionedTable, wh: Warehouse, checkpoint: str
) -> StreamingQuery:
    """Append each micro-batch of postings to ``target`` and write one audit row per
    finished batch with its timing and row count.  A replayed batch adds its rows and its
    audit row once; batches are told apart by the stream's checkpoint folder."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        key = stream_key(checkpoint, batch_id)
        if not wh.audit_rows().where(F.col("message").endswith(f"[{key}]")).isEmpty():
            return
        start = dt.datetime.now()
        target.append(batch, note=f"batch {batch_id}", key=key)
        wh.audit(start, "postings", f"batch {batch_id}: {batch.count()} rows appended [{key}]")

    return (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(apply)
        .trigger(availableNow=True)
        .start()
    )


__all__ = [
    "posting_stream", "drain", "dedup_postings", "daily_turnover_stream", "balance_moves_stream",
    "current_balances", "late_posting_stream", "audited_load_stream", "balance_sums_table",
]
