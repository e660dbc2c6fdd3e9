import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql.types import _parse_datatype_string

from ledgerline.plans.store import VersionedTable
from ledgerline.schemas import POSTINGS
from ledgerline.streaming import postings as sp


def test_streams_that_share_a_marks_table_each_flag_their_late_postings(spark, tmp_path):
    late = VersionedTable(spark, f"{tmp_path}/late", _parse_datatype_string(sp.LATE_SCHEMA))
    marks = VersionedTable(spark, f"{tmp_path}/marks", _parse_datatype_string(sp.MARK_SCHEMA))
    for table in (late, marks):
        table.create_if_absent()
    for name, account in (("a", 1), ("b", 2)):
        landing, checkpoint = f"{tmp_path}/landing-{name}", f"{tmp_path}/checkpoint-{name}"
        for day in (20, 2):  # the second file arrives with a day long closed
            row = {"oper_date": dt.date(2018, 1, day), "credit_account_rk": account, "debet_account_rk": 9}
            row |= {"credit_amount": Decimal(5), "debet_amount": Decimal(5)}
            values = [tuple(row.get(f.name) for f in POSTINGS.schema)]
            spark.createDataFrame(values, POSTINGS.schema).coalesce(1).write.mode("append").parquet(landing)
            sp.drain(sp.late_posting_stream(spark, sp.posting_stream(spark, landing), late, marks, 3, checkpoint))
    assert sorted((r.credit_account_rk, r.oper_date.day) for r in late.read().collect()) == [(1, 2), (2, 2)]


def test_rows_of_a_micro_batch_are_computed_once(spark, tmp_path):
    table = sp.balance_sums_table(spark, f"{tmp_path}/sums")
    computed = spark.sparkContext.accumulator(0)

    def counted(account):
        computed.add(1)
        return account

    account = F.udf(counted, "long")("id").alias("account_rk")
    rows = spark.range(7).select(account, *[F.lit(1).cast("decimal(38,10)").alias(c) for c in ("delta", "delta_rub")], F.lit(3).alias("bucket"))
    sp.upsert_days(table, rows, ["account_rk"], day_col="bucket")
    assert computed.value == 7
    assert table.read().count() == 7


def test_seen_postings_are_kept_on_disk(spark, tmp_path):
    posting = (dt.date(2018, 1, 5), 1, 2, Decimal(5), Decimal(5))
    rows = spark.createDataFrame([posting, posting], POSTINGS.schema)
    for _ in range(2):
        rows.write.mode("append").parquet(f"{tmp_path}/landing")
        stream = sp.posting_stream(spark, f"{tmp_path}/landing", files_per_batch=None)
        sp.drain(sp.dedup_postings(stream, f"{tmp_path}/sink", f"{tmp_path}/checkpoint"))
    assert spark.read.parquet(f"{tmp_path}/sink").count() == 1
    state = tmp_path / "checkpoint" / "state"
    assert list(state.rglob("*.zip")) and not list(state.rglob("*.delta"))
