"""Mart jobs: each validates its input, writes its mart atomically and audits itself.

Every job covers a whole date range in one plan.  Marts are partitioned by day (the
report by month), and a job replaces exactly the partitions of its range, so a rerun
or a run over two halves of the range leaves the same rows, each once.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.dates import as_date, report_period
from ledgerline.operators import balances as bal
from ledgerline.operators import report as rep
from ledgerline.operators.turnover import turnover_range
from ledgerline.plans.warehouse import Warehouse


def days_of(lo, hi) -> list[dt.date]:
    lo, hi = as_date(lo), as_date(hi)
    return [lo + dt.timedelta(days=i) for i in range((hi - lo).days + 1)]


def between(col: str, lo, hi):
    return F.col(col).between(F.lit(as_date(lo)), F.lit(as_date(hi)))


def write_opening_balance(wh: Warehouse, balances: DataFrame, rates: DataFrame) -> DataFrame:
    """Seed the balance mart with the snapshot balances valued in roubles.  A rerun
    replaces the seed days."""
    snapshot_days = [r[0] for r in balances.select("on_date").distinct().collect()]
    with wh.step("dm_account_balance_f", "Opening balances written for " + ", ".join(map(str, sorted(snapshot_days)))):
        wh.balance.replace_parts(bal.opening_balance(balances, rates), snapshot_days)
    return wh.balance.read().where(F.col("on_date").isin(snapshot_days))


def write_turnover(
    wh: Warehouse, postings: DataFrame, balances: DataFrame, rates: DataFrame, lo, hi
) -> DataFrame:
    """Replace the turnover mart's days of [lo, hi]; a day without postings ends up
    with no rows."""
    with wh.step("dm_account_turnover_f", f"Turnover written for {as_date(lo)} to {as_date(hi)}"):
        wh.turnover.replace_parts(turnover_range(postings, balances, rates, lo, hi), days_of(lo, hi))
    return wh.turnover.read().where(between("on_date", lo, hi))


def check_validity(spark: SparkSession, accounts: DataFrame, lo, hi) -> None:
    """Refuse a balance run if some day of the range has no valid account version."""
    bad = bal.uncovered_days(spark, accounts, lo, hi).orderBy("on_date").limit(5).collect()
    if bad:
        days = ", ".join(str(r.on_date) for r in bad)
        raise ValueError(f"{bal.NO_VALID_ACCOUNT}: {days}")


def committed_prefix_end(wh: Warehouse, lo, hi) -> dt.date | None:
    """Last day d such that every day of [lo, d] is committed in the balance mart."""
    parts = wh.balance.parts()
    last = None
    for d in days_of(lo, hi):
        if str(d) not in parts:
            break
        last = d
    return last


def write_balances(
    spark: SparkSession,
    wh: Warehouse,
    accounts: DataFrame,
    lo,
    hi,
    chunk_days: int | None = None,
    resume: bool = False,
) -> DataFrame:
    """Running balances for [lo, hi], seeded from the balance mart at lo - 1 and
    built from the turnover mart.

    The validity of every day is checked before anything is written.  The range is
    written in chunks of ``chunk_days`` (all at once by default); each chunk commits
    atomically and is seeded from the committed day before it, so a run stopped at
    any moment can be resumed (``resume``) after its last complete day and ends
    with the same rows as an uninterrupted run.
    """
    lo, hi = as_date(lo), as_date(hi)
    check_validity(spark, accounts, lo, hi)
    start = lo
    if resume:
        done = committed_prefix_end(wh, lo, hi)
        if done is not None:
            start = done + dt.timedelta(days=1)
    accounts_set = bal.balance_accounts(accounts.dropDuplicates())
    step = chunk_days or (hi - lo).days + 1
    a = start
    while a <= hi:
        b = min(hi, a + dt.timedelta(days=step - 1))
        seed_day = a - dt.timedelta(days=1)
        seed = wh.balance.read().where(F.col("on_date") == F.lit(seed_day))
        moves = wh.turnover.read().where(between("on_date", a, b))
        rows = bal.running_balances(spark, accounts_set, seed, moves, a, b)
        with wh.step("dm_account_balance_f", f"Balances written for {a} to {b}"):
            wh.balance.replace_parts(rows, days_of(a, b), note=f"balances {a}..{b}")
        a = b + dt.timedelta(days=1)
    return wh.balance.read().where(between("on_date", lo, hi))


def report_inputs(
    turnover: DataFrame, balance: DataFrame, periods: list[tuple[dt.date, dt.date]]
) -> DataFrame:
    """Per-account measures of each report period from the two marts."""
    in_days = [a - dt.timedelta(days=1) for a, _ in periods]
    out_days = [b for _, b in periods]
    firsts = [a for a, _ in periods]
    bi = balance.where(F.col("on_date").isin(in_days)).withColumn(
        "from_date", F.date_add("on_date", 1)
    )
    bo = balance.where(F.col("on_date").isin(out_days)).withColumn(
        "from_date", F.trunc("on_date", "month")
    )
    tu = (
        turnover.where(between("on_date", min(firsts), max(out_days)))
        .withColumn("from_date", F.trunc("on_date", "month"))
        .where(F.col("from_date").isin(firsts))
        .groupBy("from_date", "account_rk")
        .agg(*[F.sum(c).alias(c) for c in (
            "credit_amount", "credit_amount_rub", "debet_amount", "debet_amount_rub")])
    )
    return rep.month_measures(bi, tu, bo)


def write_reports(
    wh: Warehouse, accounts: DataFrame, ledger_accounts: DataFrame, arguments: list
) -> DataFrame:
    """Form 101 for each argument date (each reports the month before it), from the
    turnover and balance marts; replaces each month's rows, one audit row per month."""
    periods = [report_period(a) for a in arguments]
    measures = report_inputs(wh.turnover.read(), wh.balance.read(), periods)
    members = rep.report_members(accounts, ledger_accounts)
    rows = rep.form101(members, ledger_accounts, measures, periods)
    start = dt.datetime.now()
    wh.report.replace_parts(rows, [a for a, _ in periods], note="f101")
    wh.audit_many(start, "dm_f101_round_f", [f"Form 101 written for {a} to {b}" for a, b in periods])
    return wh.report.read().where(F.col("from_date").isin([a for a, _ in periods]))


def replace_turnover_days(
    wh: Warehouse, postings: DataFrame, balances: DataFrame, rates: DataFrame, days: list
) -> DataFrame:
    """Recompute the turnover of the given days from the current postings and
    replace exactly those days; a day without postings is left with no rows."""
    days = sorted({as_date(d) for d in days})
    if not days:
        return wh.turnover.read()
    rows = turnover_range(postings, balances, rates, days[0], days[-1]).where(F.col("on_date").isin(days))
    with wh.step("dm_account_turnover_f", f"Turnover rebuilt for {len(days)} days from {days[0]}"):
        wh.turnover.replace_parts(rows, days, note="replace days")
    return wh.turnover.read()
