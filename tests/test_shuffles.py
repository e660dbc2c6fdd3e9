"""The costly steps shuffle the ledger no more often than they need to."""

import datetime as dt
from decimal import Decimal

from ledgerline.operators import balances as bal
from ledgerline.operators.analytics import valued_postings
from ledgerline.operators.turnover import turnover_range
from ledgerline.plans.warehouse import Warehouse
from ledgerline.schemas import ACCOUNTS, BALANCES, EXCHANGE_RATES, POSTINGS

DAY = dt.date(2018, 1, 9)


def turnover(spark):
    posting = (DAY, 1, 2, Decimal(5), Decimal(7))
    postings = spark.createDataFrame([posting, posting, (DAY, 1, 3, None, Decimal(1))], POSTINGS.schema)
    return turnover_range(
        postings, spark.createDataFrame([], BALANCES.schema), spark.createDataFrame([], EXCHANGE_RATES.schema), DAY, DAY
    )


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_turnover_is_dealt_out_by_account_only(spark):
    rows = turnover(spark)
    assert "hashpartitioning(on_date" not in plan(rows) and "hashpartitioning(oper_date#" in plan(rows)
    assert {(r.account_rk, int(r.credit_amount), int(r.debet_amount)) for r in rows.collect()} == {(1, 5, 0), (2, 0, 7), (3, 0, 1)}


def test_balance_segments_take_turnover_where_it_lies(spark):
    versions = [(dt.date(2018, 1, 1), dt.date(2018, 1, 31), rk, str(rk), "А", 34, "643") for rk in (2, 4)]
    accounts = bal.balance_accounts(spark.createDataFrame(versions, ACCOUNTS.schema))
    seed = spark.createDataFrame([(2, Decimal(10), Decimal(10))], "account_rk long, balance_out decimal(32,10), balance_out_rub decimal(32,10)")
    first, last, cut = dt.date(2018, 1, 1), dt.date(2018, 1, 31), dt.date(2018, 1, 20)
    segments = bal.balance_segments(accounts, seed, turnover(spark), first, last, [cut])
    assert "hashpartitioning(account_rk#" in plan(segments) and ", start#" not in "".join(
        line for line in plan(segments).splitlines() if "Exchange hashpartitioning" in line
    )
    after = dt.date(2018, 2, 1)
    assert {(r.account_rk, r.start, r.stop, int(r.balance_out)) for r in segments.collect()} == {
        (2, first, DAY, 10), (2, DAY, cut, 17), (2, cut, after, 17), (4, first, cut, 0), (4, cut, after, 0),
    }


def test_daily_marts_keep_the_days_of_an_account_together(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    days = [dt.date(2018, 1, d) for d in range(1, 31)]
    balances = spark.createDataFrame([(d, 7, 34, Decimal(1), Decimal(1)) for d in days], wh.balance.schema).coalesce(1)
    wh.balance.replace_parts(balances, days)
    assert len(list((tmp_path / "dm" / "account_balance" / "data").rglob("*.parquet"))) == 1
    wh.balance.replace_parts(balances.where(balances.on_date == days[3]), days[3:5])
    assert sorted(r.on_date for r in wh.balance.read().collect()) == days[:4] + days[5:]


def test_postings_are_read_once_to_value_both_legs(spark):
    end = dt.date(2018, 1, 31)
    versions = [(dt.date(2018, 1, 1), dt.date(2018, 1, 8), 1, "40817", "А", 34, "643"), (DAY, end, 1, "40820", "А", 35, "978"), (DAY, end, 2, "30102", "А", 34, "643")]
    rates = spark.createDataFrame([(dt.date(2018, 1, 1), end, 35, Decimal(70), "978")], EXCHANGE_RATES.schema)
    one, other = (DAY, 2, 1, Decimal(5), Decimal(7)), (dt.date(2018, 1, 8), 9, 1, None, Decimal(3))
    postings = spark.createDataFrame([one, one, other], POSTINGS.schema)
    valued = valued_postings(postings, spark.createDataFrame(versions, ACCOUNTS.schema), rates)
    assert plan(valued).count("Scan ExistingRDD[oper_date") == 1
    assert {(r.oper_date, r.d_account_number, r.c_account_number, r.d_amount_rub, r.c_amount_rub) for r in valued.collect()} == {
        (DAY, "40820", "30102", Decimal(490), Decimal(5)), (dt.date(2018, 1, 8), "40817", None, Decimal(3), None),
    }
