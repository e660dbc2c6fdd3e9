"""Parsing, quarantine and keyed upserts of delivered CSV lines."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from compare import data_dir
from ledgerline.operators.upsert import last_line_wins, merge
from ledgerline.plans.loads import batch_rows, load_delivery, merged_table, seed_detail_layer
from ledgerline.plans.warehouse import Warehouse
from ledgerline.schemas import ACCOUNTS, BALANCES, CURRENCIES, LEDGER_ACCOUNTS, POSTINGS
from ledgerline.sources.extracts import bad_lines, parse_extract, posting_dates
from ledgerline.sources.tables import LedgerTables


D = dt.date
DIR = "incoming/2018-07-02"


def lines(spark, file_name, rows):
    return spark.createDataFrame(
        [(f"{DIR}/{file_name}", i + 1, text) for i, text in enumerate(rows)],
        "file_name string, line_no long, line string",
    )


# Made-up delivery lines for the tests, with deliberately broken ones.
POSTING_LINES = [
    "OPER_DATE;CREDIT_ACCOUNT_RK;DEBET_ACCOUNT_RK;CREDIT_AMOUNT;DEBET_AMOUNT",
    "27.06.2018;1;2;100.50;100.5",
    "2018-06-28;1;2;7;",
    "27.06.2018;1;2;100.50;100.5",
    "31.06.2018;1;2;1;1",
    "30.06.18;1;2;1;1",
    "2018/06/30;1;2;1;1",
    "28.06.2018;1;2;12 345,67;1",
    "28.06.2018;1;2;1.234;1",
    "28.06.2018;1;2;5",
    "28.06.2018;;2;5;5",
    "28-06-2018;3;4;-2885;-49.83",
]


def test_posting_lines_are_validated(spark):
    parsed = parse_extract(lines(spark, "ft_posting_f.000.csv", POSTING_LINES), POSTINGS)
    reasons = {r.line_no: r.reason for r in parsed.collect()}
    assert reasons[2] is None and reasons[3] is None and reasons[4] is None and reasons[12] is None
    assert "date" in reasons[5] and "date" in reasons[6] and "date" in reasons[7]
    assert "decimal" in reasons[8] and "decimal" in reasons[9]
    assert "field count" in reasons[10]
    assert "empty" in reasons[11]
    good = batch_rows(parsed, POSTINGS).collect()
    assert len(good) == 3
    assert {(r.oper_date, r.debet_amount) for r in good} == {
        (D(2018, 6, 27), Decimal("100.50")), (D(2018, 6, 28), None), (D(2018, 6, 28), Decimal("-49.83")),
    }


def test_posting_dates_keep_the_text(spark):
    rows = {r.line_no: (r.date_text, r.oper_date) for r in posting_dates(
        lines(spark, "ft_posting_f.000.csv", POSTING_LINES)).collect()}
    assert rows[2] == ("27.06.2018", D(2018, 6, 27))
    assert rows[5] == ("31.06.2018", None)
    assert rows[12] == ("28-06-2018", D(2018, 6, 28))


ACCOUNT_LINES = [
    "DATA_ACTUAL_DATE;DATA_ACTUAL_END_DATE;ACCOUNT_RK;ACCOUNT_NUMBER;CHAR_TYPE;CURRENCY_RK;CURRENCY_CODE\r",
    "2018-07-01;2999-12-31;7;40817810000000000007;П;2101;643\r",
    "2018-07-01;2999-12-31;7;40817810000000000007;А;2101;643\r",
    "2018-07-01;2999-12-31;7;40817810000000000007;П;2101;643\r",
    "2018-07-01;2999-12-31;8;408178100000000000081;П;2101;643\r",
    "2018-01-01;2018-06-30;9;40817810000000000009;A;2101;643\r",
]


def test_last_line_wins_after_dropping_repeats(spark):
    parsed = parse_extract(lines(spark, "md_account_d.000.csv", ACCOUNT_LINES), ACCOUNTS)
    bad = {r.line_no: r.reason for r in parsed.where("reason is not null").collect()}
    assert list(bad) == [5] and "longer than 20" in bad[5]
    batch = {r.account_rk: r.char_type for r in batch_rows(parsed, ACCOUNTS).collect()}
    # Values X, Y, X for one key leave Y; the Latin letter stays as delivered.
    assert batch == {7: "А", 9: "A"}


def test_upsert_keeps_other_keys_and_replaces_batch_keys(spark):
    target = spark.createDataFrame(
        [(D(2017, 12, 31), 1, 2101, Decimal("5.00")), (D(2017, 12, 31), 1, 2101, Decimal("5.00")),
         (D(2017, 12, 31), 2, 2101, Decimal("6.00"))],
        BALANCES.schema,
    )
    delivered = lines(spark, "ft_balance_f.000.csv", [
        "ON_DATE,ACCOUNT_RK,CURRENCY_RK,BALANCE_OUT",
        "31.12.2017,2,,12.5",
        "30.06.2018,3,2101,7",
    ])
    batch = batch_rows(parse_extract(delivered, BALANCES), BALANCES)
    merged = {(r.on_date, r.account_rk): (r.currency_rk, r.balance_out) for r in merged_table(target, batch, BALANCES).collect()}
    assert merged == {
        (D(2017, 12, 31), 1): (2101, Decimal("5.00")),
        (D(2017, 12, 31), 2): (None, Decimal("12.50")),
        (D(2018, 6, 30), 3): (2101, Decimal("7.00")),
    }


def test_currency_codes_keep_leading_zeros(spark):
    delivered = lines(spark, "md_currency_d.csv", [
        "CURRENCY_RK;DATA_ACTUAL_DATE;DATA_ACTUAL_END_DATE;CURRENCY_CODE;CODE_ISO_CHAR",
        "2111;2018-07-01;;008;ALL",
    ])
    rows = batch_rows(parse_extract(delivered, CURRENCIES), CURRENCIES).collect()
    assert [(r.currency_code, r.data_actual_end_date) for r in rows] == [("008", None)]


def test_partial_chart_upsert_keeps_absent_columns(spark):
    row = [20202, D(2008, 1, 1), D(2050, 12, 31), "А", "old", 2, "s", "sub", 202, "g", "name", "А",
           1, None, None, None, None, None, None, "20203", None, None, None, None, None, None, None, None]
    target = spark.createDataFrame([tuple(row)], LEDGER_ACCOUNTS.schema)
    delivered = lines(spark, "md_ledger_account_s.csv", [
        "Chapter;CHAPTER_NAME;LEDGER_ACCOUNT;LEDGER_ACCOUNT_NAME;START_DATE;END_DATE\r",
        "А;Счета баланса ;20202;Средства, новая редакция ;2008-01-01;2050-12-31\r",
        "А;Счета баланса ;30109;Расчеты ;2018-07-01;\r",
    ])
    batch = batch_rows(parse_extract(delivered, LEDGER_ACCOUNTS), LEDGER_ACCOUNTS)
    merged = {r.ledger_account: r for r in merged_table(target, batch, LEDGER_ACCOUNTS).collect()}
    old = merged[20202]
    assert old.chapter_name == "Счета баланса " and old.ledger_account_name == "Средства, новая редакция "
    assert old.is_resident == 1 and old.pair_account == "20203" and old.section_number == 2
    assert merged[30109].is_resident is None and merged[30109].end_date is None


def test_merge_without_partial_replaces_whole_rows(spark):
    t = spark.createDataFrame([(1, "a", "x")], "k int, v string, w string")
    w = spark.createDataFrame([(1, None, "y"), (2, "b", "z")], "k int, v string, w string")
    assert sorted(tuple(r) for r in merge(t, w, ["k"], ["k", "v", "w"]).collect()) == [(1, None, "y"), (2, "b", "z")]


def test_last_line_wins_orders_by_file_then_line(spark):
    b = spark.createDataFrame(
        [("f2", 1, 1, "late"), ("f1", 9, 1, "early"), ("f1", 1, 2, "only")],
        "file_name string, line_no long, k int, v string",
    )
    got = {r.k: r.v for r in last_line_wins(b, ["k"], ["k", "v"], ["file_name", "line_no"]).collect()}
    assert got == {1: "late", 2: "only"}


def test_delivery_load_and_rerun_leave_the_same_tables(spark, tmp_path):
    folder = data_dir("sf0.001")
    t = LedgerTables(spark, folder)
    wh = Warehouse(spark, str(tmp_path / "wh"))
    seed_detail_layer(wh, t)
    first = {r.table_name: (r.loaded_rows, r.quarantined_rows) for r in load_delivery(spark, wh, t.extract_lines()).collect()}
    snapshot = {s.name: sorted(map(tuple, wh.detail(s).read().collect()), key=str) for s in (POSTINGS, ACCOUNTS)}
    load_delivery(spark, wh, t.extract_lines())
    again = {s.name: sorted(map(tuple, wh.detail(s).read().collect()), key=str) for s in (POSTINGS, ACCOUNTS)}
    assert snapshot == again
    assert set(first) == {"postings", "accounts", "balances", "currencies", "exchange_rates", "ledger_accounts"}
    assert wh.audit_rows().count() == 12
    assert bad_lines(t.extract_lines()).count() == sum(q for _, q in first.values())
    assert wh.detail(POSTINGS).read().where(F.col("oper_date") < D(2018, 6, 1)).count() == 0
