"""A four-account ledger worked out by hand: marts and Form 101 for January 2018.

Accounts 1 and 3 are in roubles (codes 643 and 810), account 2 in dollars (rate 50
until 01-09, 60 from 01-10) and account 4 in euros (rate 70 until 01-09, then no
rate).  Two identical postings on 01-09 count once.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.functions.dates import report_period
from ledgerline.operators import balances as bal
from ledgerline.operators import report as rep
from ledgerline.operators.turnover import turnover_range
from ledgerline.plans import jobs
from ledgerline.schemas import ACCOUNTS, BALANCES, EXCHANGE_RATES, LEDGER_ACCOUNTS, POSTINGS

D = dt.date
JAN1, JAN31 = D(2018, 1, 1), D(2018, 1, 31)
A, P = "А", "П"


def ledger(spark, *, latin_first=False, passive_second=False, euro_from=D(2017, 12, 31), overlap=False):
    accounts = [
        (JAN1, JAN31, 1, "30110810000000000001", "A" if latin_first else A, 34, "643"),
        (JAN1, JAN31, 2, "30110840000000000002", P if passive_second else A, 35, "840"),
        (JAN1, JAN31, 3, "30220810000000000003", P, 34, "810"),
        (JAN1, JAN31, 4, "30220978000000000004", P, 44, "978"),
    ]
    balances = [
        (D(2017, 12, 31), 1, 34, Decimal("1000")),
        (D(2017, 12, 31), 2, 35, Decimal("10")),
        (D(2017, 12, 31), 3, 34, Decimal("500")),
        (D(2017, 12, 31), 4, 44, Decimal("20")),
    ]
    rates = [
        (D(2017, 12, 31), D(2018, 1, 9), 35, Decimal("50"), "840"),
        (D(2018, 1, 10), JAN31, 35, Decimal("60"), "840"),
        (euro_from, D(2018, 1, 9), 44, Decimal("70"), "978"),
    ]
    if overlap:
        rates.append((D(2018, 1, 5), D(2018, 1, 12), 35, Decimal("55"), "840"))
    postings = [
        (D(2018, 1, 9), 3, 1, Decimal("100"), Decimal("100")),
        (D(2018, 1, 9), 3, 1, Decimal("100"), Decimal("100")),
        (D(2018, 1, 9), 1, 2, Decimal("250"), Decimal("5")),
        (D(2018, 1, 10), 2, 3, Decimal("2"), Decimal("120")),
        (D(2018, 1, 10), 4, 1, Decimal("3"), Decimal("210")),
    ]
    ledgers = [
        (la, D(2008, 1, 1), D(2050, 12, 31), A) + (None,) * 24
        for la in (30110, 30220, 30999)
    ]
    return {
        "accounts": spark.createDataFrame(accounts, ACCOUNTS.schema),
        "balances": spark.createDataFrame(balances, BALANCES.schema),
        "rates": spark.createDataFrame(rates, EXCHANGE_RATES.schema),
        "postings": spark.createDataFrame(postings, POSTINGS.schema),
        "ledger": spark.createDataFrame(ledgers, LEDGER_ACCOUNTS.schema),
    }


def marts(spark, t, lo=JAN1, hi=JAN31):
    turnover = turnover_range(t["postings"], t["balances"], t["rates"], lo, hi)
    opening = bal.opening_balance(t["balances"], t["rates"])
    accounts_set = bal.balance_accounts(t["accounts"])
    balances = bal.running_balances(spark, accounts_set, opening, turnover, lo, hi)
    return turnover, opening, balances


def as_map(rows, key, cols):
    return {tuple(r[k] for k in key): tuple(r[c] for c in cols) for r in rows}


def test_turnover_has_seven_rows_in_both_units(spark):
    turnover, _, _ = marts(spark, ledger(spark))
    got = as_map(turnover.collect(), ["on_date", "account_rk"],
                 ["credit_amount", "credit_amount_rub", "debet_amount", "debet_amount_rub"])
    n = Decimal
    assert got == {
        (D(2018, 1, 9), 1): (n(250), n(250), n(100), n(100)),
        (D(2018, 1, 9), 2): (n(0), n(0), n(5), n(250)),
        (D(2018, 1, 9), 3): (n(100), n(100), n(0), n(0)),
        (D(2018, 1, 10), 1): (n(0), n(0), n(210), n(210)),
        (D(2018, 1, 10), 2): (n(2), n(120), n(0), n(0)),
        (D(2018, 1, 10), 3): (n(0), n(0), n(120), n(120)),
        (D(2018, 1, 10), 4): (n(3), n(3), n(0), n(0)),
    }


def test_month_end_balances(spark):
    _, opening, balances = marts(spark, ledger(spark))
    assert balances.count() == 124
    end = as_map(balances.where(F.col("on_date") == JAN31).collect(), ["account_rk"], ["balance_out", "balance_out_rub"])
    assert end == {
        (1,): (Decimal(1060), Decimal(1060)),
        (2,): (Decimal(13), Decimal(630)),
        (3,): (Decimal(480), Decimal(480)),
        (4,): (Decimal(23), Decimal(1403)),
    }
    op = as_map(opening.collect(), ["account_rk"], ["balance_out_rub"])
    assert op[(2,)] == (Decimal(500),) and op[(4,)] == (Decimal(1400),)


def report_rows(spark, t, argument=D(2018, 2, 1)):
    turnover, opening, balances = marts(spark, t)
    periods = [report_period(argument)]
    measures = jobs.report_inputs(turnover, opening.unionByName(balances), periods)
    members = rep.report_members(t["accounts"], t["ledger"])
    return rep.form101(members, t["ledger"], measures, periods)


def test_form101_matches_hand_computation(spark):
    rows = report_rows(spark, ledger(spark)).collect()
    cols = [f"{m}_{b}" for m in ("balance_in", "turn_deb", "turn_cre", "balance_out") for b in ("rub", "val", "total")]
    got = as_map(rows, ["ledger_account", "characteristic"], cols)

    def n(*v):
        return tuple(Decimal(x) for x in v)

    assert got == {
        ("30110", A): n(1000, 10, 1500, 310, 5, 560, 250, 2, 370, 1060, 13, 1690),
        ("30220", P): n(500, 20, 1900, 120, 0, 120, 100, 3, 103, 480, 23, 1883),
        ("30999", None): n(*[0] * 12),
    }
    assert all(r["from_date"] == JAN1 and r["to_date"] == JAN31 for r in rows)
    assert all(r["r_balance_in_rub"] is None for r in rows)


def test_any_day_of_a_month_reports_the_previous_month(spark):
    t = ledger(spark)
    a = sorted(tuple(r) for r in report_rows(spark, t, D(2018, 2, 17)).collect())
    b = sorted(tuple(r) for r in report_rows(spark, t, D(2018, 2, 1)).collect())
    assert a == b


def test_rate_gap_drops_the_opening_row(spark):
    t = ledger(spark, euro_from=D(2018, 1, 1))
    _, opening, balances = marts(spark, t)
    assert 4 not in {r.account_rk for r in opening.collect()}
    end = as_map(balances.where(F.col("on_date") == JAN31).collect(), ["account_rk"], ["balance_out"])
    assert end[(4,)] == (Decimal(3),)
    rows = report_rows(spark, t).collect()
    assert len([r for r in rows if r.ledger_account == "30220"]) == 1


def test_overlapping_rates_raise(spark):
    turnover, _, _ = marts(spark, ledger(spark, overlap=True))
    with pytest.raises(Exception, match="two different exchange-rate versions"):
        turnover.collect()


def test_latin_type_gets_no_balance(spark):
    _, _, balances = marts(spark, ledger(spark, latin_first=True))
    assert 1 not in {r.account_rk for r in balances.collect()}


def test_two_types_under_one_ledger_give_two_rows(spark):
    rows = report_rows(spark, ledger(spark, passive_second=True)).collect()
    assert sorted(r.characteristic for r in rows if r.ledger_account == "30110") == [A, P]


def test_validity_guard_refuses_a_day_without_accounts(spark):
    t = ledger(spark)
    with pytest.raises(ValueError, match="no account version"):
        jobs.check_validity(spark, t["accounts"], D(2018, 2, 1), D(2018, 2, 1))


def test_balance_without_previous_day_starts_from_zero(spark):
    t = ledger(spark)
    turnover = turnover_range(t["postings"], t["balances"], t["rates"], D(2018, 1, 10), D(2018, 1, 10))
    seed = bal.opening_balance(t["balances"], t["rates"]).where("false")
    rows = bal.running_balances(spark, bal.balance_accounts(t["accounts"]), seed, turnover, D(2018, 1, 10), D(2018, 1, 10))
    assert as_map(rows.collect(), ["account_rk"], ["balance_out"])[(1,)] == (Decimal(210),)
