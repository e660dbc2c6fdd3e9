"""Properties of the jobs: reruns, split ranges, partitioning, storage and round trips."""

import collections
import datetime as dt
import random
from decimal import Decimal

from compare import data_dir
from pyspark.sql import functions as F

from ledgerline.operators import audit, quality
from ledgerline.operators import balances as bal
from ledgerline.operators.graph import connected_components
from ledgerline.operators.ordering import global_row_number
from ledgerline.operators.turnover import turnover_range
from ledgerline.plans import half_year as hy
from ledgerline.plans import jobs
from ledgerline.plans.store import VersionedTable
from ledgerline.plans.warehouse import Warehouse
from ledgerline.schemas import REPORT_MART, TURNOVER_MART
from ledgerline.sources import csv_files


D = dt.date


def rows(df):
    return collections.Counter(tuple(r) for r in df.collect())


def test_replacing_days_keeps_other_days_and_empties_missing_ones(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"), TURNOVER_MART.schema, "on_date")
    one = Decimal("1.0000000000")
    first = spark.createDataFrame(
        [(D(2018, 1, 1), 1, one, one, one, one), (D(2018, 1, 2), 1, one, one, one, one)], TURNOVER_MART.schema
    )
    table.replace_parts(first, [D(2018, 1, 1), D(2018, 1, 2)])
    table.stage(first)
    table.replace_parts(first.where("false"), [D(2018, 1, 2)])
    assert [r.on_date for r in table.read().collect()] == [D(2018, 1, 1)]


def test_turnover_over_two_halves_equals_one_run_and_reruns_change_nothing(spark, tmp_path):
    t = hy.tables(spark, data_dir("sf0.001"))
    whole = turnover_range(t.postings(), t.balances(), t.exchange_rates(), D(2018, 1, 1), D(2018, 2, 28))
    wh = Warehouse(spark, str(tmp_path / "wh"))
    for lo, hi in [(D(2018, 1, 1), D(2018, 1, 20)), (D(2018, 1, 21), D(2018, 2, 28)), (D(2018, 1, 21), D(2018, 2, 28))]:
        jobs.write_turnover(wh, t.postings(), t.balances(), t.exchange_rates(), lo, hi)
    assert rows(wh.turnover.read()) == rows(whole)


def test_results_do_not_depend_on_partition_count(spark):
    t = hy.tables(spark, data_dir("sf0.001"))
    a = rows(turnover_range(t.postings(), t.balances(), t.exchange_rates(), D(2018, 1, 1), D(2018, 1, 31)))
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = rows(turnover_range(t.postings().repartition(5), t.balances(), t.exchange_rates(), D(2018, 1, 1), D(2018, 1, 31)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert a == b


def test_month_end_balances_equal_the_dense_mart(spark):
    t = hy.tables(spark, data_dir("sf0.001"))
    days = [D(2018, 1, 31), D(2018, 3, 31), D(2018, 6, 30)]
    dense = hy.balance_rows(spark, t).where(F.col("on_date").isin(days))
    assert rows(hy.balance_rows_on(spark, t, days).select(*dense.columns)) == rows(dense)


def test_range_equals_applying_single_days_in_turn(spark):
    t = hy.tables(spark, data_dir("sf0.001"))
    lo, hi = D(2018, 1, 1), D(2018, 1, 4)
    accounts_set = hy.balance_set(t)
    turnover = hy.turnover_rows(t, lo, hi)
    seed = hy.opening_rows(t).where(F.col("on_date") == D(2017, 12, 31))
    ranged = bal.running_balances(spark, accounts_set, seed, turnover, lo, hi)
    day, chained = lo, []
    while day <= hi:
        step = bal.running_balances(spark, accounts_set, seed, turnover, day, day)
        chained.append(step)
        seed = step
        day += dt.timedelta(days=1)
    union = chained[0]
    for s in chained[1:]:
        union = union.unionByName(s)
    assert rows(union) == rows(ranged)


def test_resumed_balance_run_equals_one_run(spark, tmp_path):
    t = hy.tables(spark, data_dir("sf0.001"))
    lo, hi = D(2018, 1, 1), D(2018, 2, 28)
    wh = Warehouse(spark, str(tmp_path / "wh"))
    jobs.write_opening_balance(wh, t.balances(), t.exchange_rates())
    jobs.write_turnover(wh, t.postings(), t.balances(), t.exchange_rates(), lo, hi)
    jobs.write_balances(spark, wh, t.accounts(), lo, D(2018, 1, 20), chunk_days=20)
    assert jobs.committed_prefix_end(wh, lo, hi) == D(2018, 1, 20)
    jobs.write_balances(spark, wh, t.accounts(), lo, hi, chunk_days=20, resume=True)
    got = wh.balance.read().where(F.col("on_date").between(lo, hi))
    assert rows(got) == rows(hy.balance_rows(spark, t, lo, hi))


def test_csv_export_round_trip_is_exact_and_zero_fill_fills(spark, tmp_path):
    # A made-up report row: text with a comma and a quote, a null type, tiny and zero values.
    values = {c: None for c in REPORT_MART.column_names}
    values.update(from_date=D(2018, 1, 1), to_date=D(2018, 1, 31), chapter="А",
                  ledger_account='30,1"0', characteristic=None,
                  balance_in_rub=Decimal("0E-10"), balance_in_val=Decimal("0.0000000001"),
                  balance_in_total=Decimal("-12345678901234567.1234567890"))
    df = spark.createDataFrame([tuple(values[c] for c in REPORT_MART.column_names)], REPORT_MART.schema)
    path = str(tmp_path / "report.csv")
    csv_files.write_csv(df, path)
    back = csv_files.read_csv_typed(spark, path, REPORT_MART.schema)
    assert rows(back) == rows(df)
    filled = csv_files.zero_fill(csv_files.read_csv_text(spark, path), REPORT_MART.schema)
    out = str(tmp_path / "report_v2.csv")
    csv_files.write_csv(filled, out)
    r = csv_files.read_csv_typed(spark, out, REPORT_MART.schema).first()
    assert r.characteristic == "0" and r.r_balance_in_rub == 0 and r.from_date == D(2018, 1, 1)
    text = "".join(p.read_text(encoding="utf-8") for p in (tmp_path / "report.csv").glob("part-*"))
    assert "E-" not in text and '"30,1""0"' in text


def test_global_row_number_counts_across_partitions(spark):
    df = spark.range(0, 1000, 1, 7).select((F.col("id") * 7919 % 1000).alias("k"), (F.col("id") % 3).alias("g"))
    got = global_row_number(spark, df, ["g", "k"]).collect()
    assert sorted(r.row_no for r in got) == list(range(1, 1001))
    ordered = [(r.g, r.k) for r in sorted(got, key=lambda r: r.row_no)]
    assert ordered == sorted(ordered)


def test_components_match_a_union_find(spark):
    edges = [(1, 2), (2, 3), (4, 5), (6, 6), (7, 3), (8, 9), (9, 10), (10, 8), (2, 1)]
    postings = spark.createDataFrame(
        [(D(2018, 1, 1), a, b, None, None) for a, b in edges],
        "oper_date date, credit_account_rk long, debet_account_rk long, credit_amount decimal(19,2), debet_amount decimal(19,2)",
    )
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = collections.defaultdict(list)
    for n in {x for e in edges for x in e}:
        members[find(n)].append(n)
    want = {n: (min(m), len(m)) for m in members.values() for n in m}
    got = {r.account_rk: (r.component_id, r.size) for r in connected_components(spark, postings).collect()}
    assert got == want


def test_rate_overlap_pairs_match_brute_force(spark):
    rates = [
        (D(2018, 1, 1), D(2018, 1, 10), 1, Decimal(1), "1"),
        (D(2018, 1, 5), D(2018, 1, 6), 1, Decimal(2), "1"),
        (D(2018, 1, 10), D(2018, 1, 12), 1, Decimal(3), "1"),
        (D(2018, 1, 13), D(2018, 1, 20), 1, Decimal(4), "1"),
        (D(2018, 1, 13), D(2018, 1, 20), 1, Decimal(4), "1"),
        (D(2018, 1, 1), None, 1, Decimal(5), "1"),
        (D(2018, 1, 1), D(2018, 1, 2), 2, Decimal(1), "2"),
    ]
    df = spark.createDataFrame(rates, "data_actual_date date, data_actual_end_date date, currency_rk long, reduced_cource decimal(12,8), code_iso_num string")
    got = {r.currency_rk: (r.pairs, r.first_day) for r in quality.rate_overlaps(df).collect()}
    assert got == {1: (2, D(2018, 1, 5))}


def test_audit_purge_keeps_nulls_and_unmatched_rows(spark):
    # Made-up audit messages for the test.
    msgs = ["Данные экспортированы", "записано 118 строк", "Загрузка данных завершена", "Расчет витрины",
            "Другое сообщение", None, "расчет в нижнем регистре"]
    df = spark.createDataFrame([(m,) for m in msgs], "message string")
    kept = [r.message for r in audit.purge(df).collect()]
    assert kept == ["Другое сообщение", None, "расчет в нижнем регистре"]


def test_components_of_a_long_chain(spark):
    n = 1000
    # Accounts numbered at random, so that no order of theirs helps along the chain.
    order = list(range(n))
    random.Random(3).shuffle(order)
    number = F.array(*map(F.lit, order))
    postings = spark.range(n - 1).select(
        F.lit(D(2018, 1, 1)).alias("oper_date"), number[F.col("id").cast("int")].cast("long").alias("credit_account_rk"),
        number[(F.col("id") + 1).cast("int")].cast("long").alias("debet_account_rk"),
        F.lit(None).cast("decimal(19,2)").alias("credit_amount"), F.lit(None).cast("decimal(19,2)").alias("debet_amount"),
    )
    got = connected_components(spark, postings).collect()
    assert len(got) == n and {(r.component_id, r.size) for r in got} == {(0, n)}


def test_segment_reports_equal_the_dense_mart(spark):
    from ledgerline.operators import analytics as an
    from ledgerline.plans import inspections

    t = hy.tables(spark, data_dir("sf0.001"))
    dense = hy.balance_rows(spark, t)
    assert rows(inspections.negative_balances(spark, data_dir("sf0.001"))) == rows(an.negative_balances(dense))
    sparse = {(r.month, r.account_rk): r for r in inspections.average_daily_balance(spark, data_dir("sf0.001")).collect()}
    full = {(r.month, r.account_rk): r for r in an.average_daily_balance(dense).collect()}
    assert set(sparse) == set(full)
    for k, r in full.items():
        for c in ("avg_balance", "avg_balance_rub"):
            assert abs(sparse[k][c] - r[c]) <= 1e-9 * max(1.0, abs(r[c]))
    exposure = inspections.currency_exposure(spark, data_dir("sf0.001"))
    assert rows(exposure) == rows(an.currency_exposure(dense).select(*exposure.columns))


def test_compaction_keeps_the_rows_and_empty_days(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "c"), TURNOVER_MART.schema, "on_date")
    one = Decimal("1.0000000000")
    for day in (D(2018, 1, 1), D(2018, 1, 2), D(2018, 1, 3)):
        table.replace_parts(spark.createDataFrame([(day, 1, one, one, one, one)], TURNOVER_MART.schema), [day])
    table.replace_parts(spark.createDataFrame([], TURNOVER_MART.schema), [D(2018, 1, 2)])
    before = rows(table.read())
    table.compact()
    assert rows(table.read()) == before
    assert len({f for fs in table.parts().values() for f in fs}) == 1
    assert table.parts()["2018-01-02"]


def test_trial_balance_check_equals_summed_legs(spark):
    from ledgerline.plans import inspections

    folder = data_dir("sf0.001")
    legs = collections.defaultdict(dict)
    counts = collections.Counter()
    for r in inspections.posting_leg_valuation(spark, folder).collect():
        key = (r.oper_date, r.credit_account_rk, r.debet_account_rk, r.credit_amount, r.debet_amount)
        legs[key][r.leg] = r
    sums = collections.defaultdict(lambda: [Decimal(0), Decimal(0)])
    for key, both in legs.items():
        debit, credit = both["debit"], both["credit"]
        if debit.currency_rk is not None and debit.currency_rk == credit.currency_rk:
            counts[key[0]] += 1
            sums[key[0]][0] += debit.amount_rub or 0
            sums[key[0]][1] += credit.amount_rub or 0
    got = {r.oper_date: r for r in inspections.daily_trial_balance_check(spark, folder).collect()}
    assert got and {d: r.postings for d, r in got.items()} == dict(counts)
    for day, (debit, credit) in sums.items():
        assert (got[day].debit_rub, got[day].credit_rub, got[day].balanced) == (debit, credit, debit == credit)
