"""Statements, restated reports, stale marts, and errors that no query may skip."""

import datetime as dt
import os
from decimal import Decimal

import pytest

from compare import data_dir
from ledgerline.operators.reconciliation import changed_figures, compare_turnover, rebuild_days
from ledgerline.schemas import POSTINGS
from ledgerline.sources.extracts import bad_lines, parse_extract

D, T = dt.date, dt.datetime


def folder_with(spark, tmp_path, **changed):
    """The smallest tables with some of them replaced."""
    for name in os.listdir(data_dir()):
        table = name.removesuffix(".parquet")
        if table in changed:
            changed[table].write.parquet(str(tmp_path / name))
        else:
            (tmp_path / name).symlink_to(os.path.join(data_dir(), name))
    return str(tmp_path)


def test_rebuild_days_tell_missing_stale_and_current(spark):
    turnover, balance = "dm_account_turnover_f", "dm_account_balance_f"
    at = lambda hour: T(2018, 7, 1, hour)
    log = [
        (at(1), turnover, "Done 2018-01-01 after 2018-01-09"), (at(1), balance, "2018-01-01"),
        (at(1), turnover, "2018-01-02"), (at(2), balance, "2018-01-02"), (at(2), balance, "2018-01-02"), (at(3), turnover, "again 2018-01-02"),
        (at(4), turnover, "2018-01-03"), (at(5), balance, "2018-99-99, 2018-01-03"),
        (at(4), turnover, "2018-01-04"), (at(4), balance, "2018-01-04"),
        (at(6), balance, "2018-01-06"), (at(7), "other", "2018-01-05"), (at(7), balance, None),
    ]
    got = rebuild_days(spark, spark.createDataFrame(log, "end_time timestamp_ntz, table_name string, message string"), "2018-01-01", "2018-01-06")
    assert [tuple(r) for r in got.orderBy("on_date").drop("turnover_end", "balance_end").collect()] == [
        (D(2018, 1, 1), 1, "current", 1, "current"),
        (D(2018, 1, 2), 2, "current", 1, "stale"),  # turnover came later
        (D(2018, 1, 3), 1, "current", 1, "current"),
        (D(2018, 1, 4), 1, "current", 1, "stale"),  # the day before came later
        (D(2018, 1, 5), 0, "missing", 0, "missing"),
        (D(2018, 1, 6), 0, "missing", 1, "stale"),
    ]


def test_changed_figures_tell_null_from_zero(spark):
    kinds = "chapter string, account int, a decimal(9,2), b decimal(9,2)"
    old = spark.createDataFrame([("x", 1, Decimal(1), None), (None, 2, Decimal(0), Decimal(3)), ("gone", 3, Decimal(0), None)], kinds)
    new = spark.createDataFrame([("x", 1, Decimal(1), Decimal(0)), (None, 2, None, Decimal(3)), ("new", 4, None, Decimal(5))], kinds)
    got = {(r.chapter, r.account, r.measure): (r.old_value, r.new_value) for r in changed_figures(old, new, ["chapter", "account"], ["a", "b"]).collect()}
    assert got == {("x", 1, "b"): (None, 0), (None, 2, "a"): (0, None), ("gone", 3, "a"): (0, None), ("new", 4, "b"): (None, 5)}


def test_turnover_comparison_keeps_rows_of_either_side(spark):
    kinds = "on_date date, account_rk long, credit_amount decimal(32,10)"
    day = D(2018, 6, 1)
    files = spark.createDataFrame([(day, 1, Decimal(5)), (day, 2, Decimal(5)), (day, 3, Decimal(5))], kinds)
    mart = spark.createDataFrame([(day, 1, Decimal(5)), (day, 2, Decimal(6)), (day, 4, Decimal(0))], kinds)
    got = {r.account_rk: (r.file_credit_amount, r.mart_credit_amount, r.matches) for r in compare_turnover(files, mart).collect()}
    assert got == {1: (5, 5, True), 2: (5, 6, False), 3: (5, None, False), 4: (None, 0, False)}


def test_stray_carriage_returns_make_lines_bad(spark):
    """Lines made up for the test, each with a carriage return too many at one of its values."""
    good = ["01.06.2018", "1", "2", "5.00", "5.00"]
    rows = [";".join(POSTINGS.column_names), *[";".join(v + "\r" * (i == k) for k, v in enumerate(good)) for i in range(4)], ";".join(good) + "\r", ";".join(good) + "\r\r"]
    lines = spark.createDataFrame([("ft_posting_f.csv", i + 1, r) for i, r in enumerate(rows)], "file_name string, line_no long, line string")
    assert sorted(r.line_no for r in bad_lines(lines, ["ft_posting_f"]).collect()) == [2, 3, 4, 5, 7]
    assert parse_extract(lines, POSTINGS).where("reason IS NULL").count() == 1
