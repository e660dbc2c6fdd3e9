"""Repaired versions, posting breaks, aged balances, dry runs and far end dates of rates."""

import datetime as dt
import random
from decimal import Decimal

import pytest

from compare import data_dir
from ledgerline.operators.ageing import balance_origins
from ledgerline.operators.analytics import posting_anomaly_scores
from ledgerline.operators.pseudonyms import pseudonymised
from ledgerline.operators.quality import rate_overlaps
from ledgerline.operators.rates import RateCalendar
from ledgerline.operators.reconciliation import changed_values, posting_differences
from ledgerline.operators.version_repair import repaired_versions
from ledgerline.plans import deliveries

D = dt.date
POSTING = "oper_date date, credit_account_rk long, debet_account_rk long, credit_amount decimal(19,2), debet_amount decimal(19,2)"
RATE = "currency_rk long, data_actual_date date, data_actual_end_date date, reduced_cource decimal(12,8)"


def day(n):
    return D(2018, 1, 1) + dt.timedelta(days=n)


def test_repaired_versions_equal_a_day_by_day_version(spark):
    kinds = "start date, end date, id long, name string, code long"
    rng = random.Random(5)
    rows = []
    for key in range(30):
        for s in rng.sample(range(12), 5):  # starts of a key are unique
            rows.append((day(s), day(s + rng.randint(-2, 8)), key, rng.choice("AАb"), rng.choice([1, None])))
    want = {}
    for s, e, key, *values in sorted(rows, key=lambda r: r[0]):
        want.update({(key, s + dt.timedelta(days=n)): tuple(values) for n in range((e - s).days + 1)})
    repaired = repaired_versions(spark.createDataFrame(rows + rows[:3], kinds), "id", "start", "end")
    found, got = [tuple(r) for r in repaired.collect()], {}
    for s, e, key, *values in found:
        for n in range((e - s).days + 1):
            assert (key, s + dt.timedelta(days=n)) not in got
            got[key, s + dt.timedelta(days=n)] = tuple(values)
        assert want.get((key, s - dt.timedelta(days=1))) != tuple(values) != want.get((key, e + dt.timedelta(days=1)))
    assert got == want
    assert {tuple(r) for r in repaired_versions(repaired, "id", "start", "end").collect()} == set(found)


def test_account_dimension_has_one_version_a_day(spark):
    repaired = deliveries.account_version_repair(spark, data_dir())
    periods = {}
    for r in repaired.collect():
        periods.setdefault(r.account_rk, []).append((r.data_actual_date, r.data_actual_end_date))
    assert periods and all(a[1] < b[0] for p in periods.values() for a, b in zip(sorted(p), sorted(p)[1:]))


def test_posting_breaks_are_told_apart(spark):
    a, b, one, two = day(1), day(2), Decimal(1), Decimal(2)
    files = [(a, 1, 2, one, one), (a, 1, 2, one, one), (a, 1, 2, None, one), (b, 3, 4, one, two), (b, 5, 6, one, None), (b, 7, 8, one, one)]
    posted = [(a, 1, 2, one, one), (a, 1, 2, two, one), (a, 3, 4, one, two), (a, 5, 6, one, None), (a, 9, 9, None, None)]
    got = posting_differences(spark.createDataFrame(files, POSTING), spark.createDataFrame(posted, POSTING))
    assert {tuple(r) for r in got.collect()} == {
        ("amount", 1, 2, a, None, one, a, two, one), ("date", 3, 4, b, one, two, a, one, two), ("date", 5, 6, b, one, None, a, one, None),
        ("not_posted", 7, 8, b, one, one, None, None, None), ("not_in_files", 9, 9, None, None, None, a, None, None),
    }


def test_balances_consist_of_their_newest_inflows(spark):
    accounts = spark.createDataFrame([(1, 1), (2, -1), (3, 1), (4, 1)], "account_rk long, sign int")
    balances = spark.createDataFrame([(1, 9, Decimal(70)), (2, 9, Decimal(10)), (3, 9, Decimal(0)), (4, None, Decimal(5))], "account_rk long, currency_rk long, balance_out decimal(32,10)")
    moves = [(D(2018, 1, 5), 1, 0, 50), (D(2018, 2, 1), 1, 99, 30), (D(2018, 2, 2), 1, 0, -30), (D(2018, 3, 1), 1, 0, 20), (D(2018, 3, 1), 2, 40, 7), (D(2018, 3, 1), 3, 5, 5)]
    turnover = spark.createDataFrame([(d, k, Decimal(c), Decimal(b)) for d, k, c, b in moves], "on_date date, account_rk long, credit_amount decimal(32,10), debet_amount decimal(32,10)")
    assert {(r.account_rk, r.origin_month, int(r.amount)) for r in balance_origins(balances, accounts, turnover).collect()} == {
        (1, D(2018, 3, 1), 20), (1, D(2018, 2, 1), 30), (1, D(2018, 1, 1), 20), (2, D(2018, 3, 1), 10), (4, None, 5),
    }


def test_changed_values_keep_null_and_case_apart(spark):
    kinds = "on date, id long, name string, amount decimal(12,8)"
    old = [(day(1), 1, "a", Decimal(0)), (day(1), 2, None, Decimal(1)), (day(1), 3, "same", None)]
    new = [(day(1), 1, "A", Decimal("0.00000001")), (day(1), 2, None, Decimal(0)), (day(1), 3, "same", None), (day(2), 1, None, None)]
    got = changed_values(spark.createDataFrame(old, kinds), spark.createDataFrame(new, kinds), ["on", "id"], ["name", "amount"])
    assert {tuple(r) for r in got.collect()} == {
        (day(1), 1, "name", "updated", "a", "A"), (day(1), 1, "amount", "updated", "0.00000000", "0.00000001"),
        (day(1), 2, "amount", "updated", "1.00000000", "0.00000000"), (day(2), 1, "name", "added", None, None), (day(2), 1, "amount", "added", None, None),
    }


def test_a_far_end_date_costs_no_rows(spark):
    far = D(2999, 12, 31)
    rates = [(1, day(0), day(9), Decimal(2)), (1, day(10), far, Decimal(3)), (2, day(0), day(20), Decimal(4)), (2, day(15), day(30), Decimal(5))]
    calendar = RateCalendar(spark.createDataFrame(rates[:3], RATE))
    assert calendar.days.count() == 11 + 11
    asked = spark.createDataFrame([(1, day(9)), (1, day(10)), (1, far), (2, day(20)), (2, day(21)), (1, None), (3, far)], "cur long, day date")
    got = {(r.cur, r.day): r.rate for r in calendar.apply(asked, "cur", "day", gap="null").collect()}
    assert got == {(1, day(9)): 2, (1, day(10)): 3, (1, far): 3, (2, day(20)): 4, (2, day(21)): None, (1, None): None, (3, far): 1}
    table = spark.createDataFrame(rates, RATE)
    assert [tuple(r) for r in rate_overlaps(table).collect()] == [(2, 1, day(15))]
    twice = RateCalendar(table)
    late = lambda n: twice.apply(spark.createDataFrame([(2, day(n))], "cur long, day date"), "cur", "day").collect()
    assert late(21)[0].rate == 5
    for n in (15, 20):
        with pytest.raises(Exception, match="two different exchange-rate versions"):
            late(n)


def test_odd_postings_score_highest(spark):
    usual = [(day(n), 1, 2, Decimal(100 + n), Decimal(100 + n)) for n in range(30)]
    odd = [(day(1), 1, 2, Decimal(10**6), Decimal(10**6)), (day(1), 3, 2, Decimal(110), Decimal(110)), (day(2), 5, 6, None, None)]
    accounts = spark.createDataFrame([(1, "40702" + "0" * 15), (2, "40817" + "0" * 15), (3, "70601" + "0" * 15)], "account_rk long, account_number string")
    got = posting_anomaly_scores(spark.createDataFrame(usual + odd, POSTING), accounts).collect()
    score = {(r.oper_date, r.credit_account_rk, r.debet_amount): r for r in got}
    amount, pair, empty = (score[r[0], r[1], r[4]] for r in odd)
    rest = [score[r[0], r[1], r[4]] for r in usual]
    assert amount.amount_z > max(r.amount_z for r in rest) and pair.pair_rarity > max(r.pair_rarity for r in rest)
    assert (empty.amount_z, empty.pair_rarity, empty.score) == (0, 0, 0)


def test_a_copy_under_new_keys_keeps_every_figure(spark):
    """Renaming the copy's keys back, by the rows they stand in, gives the old tables."""
    read = lambda name: spark.read.parquet(f"{data_dir()}/{name}.parquet")
    old = [read(n) for n in ("accounts", "balances", "postings")]
    copy = [df.checkpoint() for df in pseudonymised(*old)]
    legs = lambda df: [(r.debet_account_rk, (r.oper_date, r.credit_amount, r.debet_amount)) for r in df.collect()]

    def groups(pairs):
        found = {}
        for key, value in pairs:
            found.setdefault(key, []).append(str(value))
        return sorted(sorted(v) for v in found.values())

    assert groups(legs(old[2])) == groups(legs(copy[2]))
    joined = lambda p, a: sorted(map(str, p.join(a, p["credit_account_rk"] == a["account_rk"]).select("oper_date", "credit_amount", "char_type", "currency_rk").collect()))
    assert joined(old[2], old[0]) == joined(copy[2], copy[0])
    keys = lambda frames: {r[0] for df, c in zip(frames, ("account_rk", "account_rk", "credit_account_rk")) for r in df.select(c).collect()}
    assert len(keys(old)) == len(keys(copy)) and not keys(old) & keys(copy)
    numbers = [[r.account_number for r in df.select("account_number").collect()] for df in (old[0], copy[0])]
    assert sorted((n[:8], len(n)) for n in numbers[0]) == sorted((n[:8], len(n)) for n in numbers[1])
    assert len(set(numbers[0])) == len(set(numbers[1])) and not set(numbers[0]) & set(numbers[1])
