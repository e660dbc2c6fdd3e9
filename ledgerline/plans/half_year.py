"""The half-year runs over a ledger folder.

Each function takes a Spark session and a folder of detail tables and returns the
result of one job with the standard parameters of the first half of 2018: opening
balances dated 2017-12-31, marts over 2018-01-01..2018-06-30 and Form 101 for
January to June.  Jobs that write (marts, reports, audit) do so in a fresh work
folder under the session's checkpoint root and return what they wrote, read back.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.dates import report_period
from ledgerline.functions.money import measure
from ledgerline.operators import balances as bal
from ledgerline.operators import report as rep
from ledgerline.operators.rates import RateCalendar
from ledgerline.operators.turnover import TURNOVER_COLUMNS
from ledgerline.operators.turnover import turnover_range as turnover_job
from ledgerline.plans import jobs
from ledgerline.plans.warehouse import Warehouse
from ledgerline.saved import saved
from ledgerline.schemas import REPORT_BUCKETS
from ledgerline.session import new_work_folder
from ledgerline.sources.tables import LedgerTables

SNAPSHOT_DAY = dt.date(2017, 12, 31)
RANGE_START = dt.date(2018, 1, 1)
RANGE_END = dt.date(2018, 6, 30)
TURNOVER_DAY = dt.date(2018, 1, 31)
BALANCE_DAY = dt.date(2018, 1, 1)
REPORT_ARGUMENT = dt.date(2018, 2, 1)
REPORT_ARGUMENTS = [dt.date(2018, m, 1) for m in range(2, 8)]
VALIDITY_RANGE = (dt.date(2017, 12, 1), dt.date(2018, 7, 31))


def tables(spark: SparkSession, folder: str) -> LedgerTables:
    return LedgerTables(spark, folder)


def warehouse(spark: SparkSession, purpose: str) -> Warehouse:
    return Warehouse(spark, new_work_folder(spark, purpose))


# -- pure plans shared by several reports ---------------------------------------
def calendar(t: LedgerTables, lo=None, hi=None) -> RateCalendar:
    """The folder's rate calendar for a window, built once per folder."""
    return t.remember(("calendar", lo, hi), lambda: RateCalendar(t.exchange_rates(), lo, hi))


def turnover_rows(t: LedgerTables, lo=RANGE_START, hi=RANGE_END) -> DataFrame:
    return t.remember(("turnover", lo, hi), lambda: turnover_job(
        t.postings(), t.balances(), t.exchange_rates(), lo, hi, calendar(t, lo, hi)))


def opening_rows(t: LedgerTables) -> DataFrame:
    return t.remember("opening", lambda: bal.opening_balance(t.balances(), t.exchange_rates(), calendar(t)))


def balance_set(t: LedgerTables) -> DataFrame:
    return t.remember("balance_set", lambda: bal.balance_accounts(t.accounts().dropDuplicates()))


def checked_validity(spark: SparkSession, t: LedgerTables, lo, hi) -> None:
    t.remember(("validity", lo, hi), lambda: jobs.check_validity(spark, t.accounts(), lo, hi) or True)


def balance_rows(spark: SparkSession, t: LedgerTables, lo=RANGE_START, hi=RANGE_END) -> DataFrame:
    """The dense balance mart of [lo, hi] as a plan (validity checked first)."""
    checked_validity(spark, t, lo, hi)
    seed = opening_rows(t).where(F.col("on_date") == F.lit(lo - dt.timedelta(days=1)))
    return bal.running_balances(spark, balance_set(t), seed, turnover_rows(t, lo, hi), lo, hi)


def balance_rows_on(spark: SparkSession, t: LedgerTables, days: list, turnover: DataFrame | None = None) -> DataFrame:
    """balance_rows restricted to a few days, without the dense spine. ``turnover`` may pass
    the turnover up to the last day if it is known, summed up to any of the days."""
    checked_validity(spark, t, RANGE_START, max(days))
    seed = opening_rows(t).where(F.col("on_date") == F.lit(SNAPSHOT_DAY))
    moves = turnover_rows(t, RANGE_START, max(days)) if turnover is None else turnover
    return bal.balances_on(balance_set(t), seed, moves, RANGE_START, days)


def monthly_turnover(t: LedgerTables, hi) -> DataFrame:
    """Turnover from the start of the range to ``hi`` per account and month, dated to the
    month's last day; computed once and kept for several readers."""
    months = turnover_rows(t, RANGE_START, hi).groupBy(F.last_day("on_date").alias("on_date"), "account_rk").agg(
        *[measure(F.sum(c)).alias(c) for c in TURNOVER_COLUMNS if c not in ("on_date", "account_rk")]
    )
    return saved(months, "monthly-turnover")


def balance_segments(spark: SparkSession, t: LedgerTables, breaks=()) -> DataFrame:
    """The half year's balances as constant segments (see operators.balances)."""
    checked_validity(spark, t, RANGE_START, RANGE_END)
    seed = opening_rows(t).where(F.col("on_date") == F.lit(SNAPSHOT_DAY))
    return bal.balance_segments(balance_set(t), seed, turnover_rows(t), RANGE_START, RANGE_END, breaks)


def report_rows(spark: SparkSession, t: LedgerTables, arguments: list, parts=("bi", "tu", "bo")) -> DataFrame:
    """Form 101 rows for the argument dates, computed from the detail tables.

    Opening balances of January come from the snapshot; every other balance is the
    running balance at a month end, computed per account without the dense mart.
    Measures a caller does not need (``parts``) are left out of the plan.
    """
    periods = [report_period(a) for a in arguments]
    need = set()
    if "bi" in parts:
        need |= {a - dt.timedelta(days=1) for a, _ in periods}
    if "bo" in parts:
        need |= {b for _, b in periods}
    frames = []
    run_days = sorted(need - {SNAPSHOT_DAY})
    # Periods are whole months, so both balances and turnover follow from monthly sums.
    monthly = monthly_turnover(t, max(b for _, b in periods)) if run_days and "tu" in parts else None
    if run_days:
        frames.append(balance_rows_on(spark, t, run_days, monthly))
    if SNAPSHOT_DAY in need:
        frames.append(opening_rows(t).where(F.col("on_date") == F.lit(SNAPSHOT_DAY)))
    balance = opening_rows(t).limit(0)
    for f in frames:
        balance = balance.unionByName(f)
    if monthly is not None:
        turnover = monthly
    elif "tu" in parts:
        turnover = turnover_rows(t, min(a for a, _ in periods), max(b for _, b in periods))
    else:
        turnover = turnover_rows(t).limit(0)
    measures = jobs.report_inputs(turnover, balance, periods)
    members = rep.report_members(t.accounts(), t.ledger_accounts())
    return rep.form101(members, t.ledger_accounts(), measures, periods)


# -- marts ----------------------------------------------------------------------
def opening_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot balances valued in roubles, written as the balance mart's seed."""
    t = tables(spark, folder)
    return jobs.write_opening_balance(warehouse(spark, "opening"), t.balances(), t.exchange_rates())


def daily_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """Turnover of one day (2018-01-31), replacing that day in the turnover mart."""
    t = tables(spark, folder)
    return jobs.write_turnover(
        warehouse(spark, "turnover-day"), t.postings(), t.balances(), t.exchange_rates(),
        TURNOVER_DAY, TURNOVER_DAY,
    )


def turnover_range(spark: SparkSession, folder: str) -> DataFrame:
    """Daily turnover for every day of the half year, replacing those days."""
    t = tables(spark, folder)
    return jobs.write_turnover(
        warehouse(spark, "turnover"), t.postings(), t.balances(), t.exchange_rates(),
        RANGE_START, RANGE_END,
    )


def rate_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """The rate each snapshot account's turnover is valued at, per day of the range."""
    from ledgerline.operators.turnover import CURRENCY_CONFLICT, snapshot_currency

    t = tables(spark, folder)
    cur = snapshot_currency(t.balances()).select(
        "account_rk",
        F.when(F.col("currencies") > 1, F.raise_error(F.lit(CURRENCY_CONFLICT)))
        .otherwise(F.col("currency_rk")).alias("currency_rk"),
        F.explode(F.sequence(F.lit(RANGE_START), F.lit(RANGE_END))).alias("on_date"),
    )
    cal = calendar(t, RANGE_START, RANGE_END)
    return cal.apply(cur, "currency_rk", "on_date", gap="one").select(
        "on_date", "account_rk", "currency_rk", "rate"
    )


def daily_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Balances of 2018-01-01 from the seed and that day's turnover."""
    t = tables(spark, folder)
    jobs.check_validity(spark, t.accounts(), BALANCE_DAY, BALANCE_DAY)
    wh = warehouse(spark, "balance-day")
    jobs.write_opening_balance(wh, t.balances(), t.exchange_rates())
    jobs.write_turnover(wh, t.postings(), t.balances(), t.exchange_rates(), BALANCE_DAY, BALANCE_DAY)
    return jobs.write_balances(spark, wh, t.accounts(), BALANCE_DAY, BALANCE_DAY)


def build_marts(spark: SparkSession, t: LedgerTables, wh: Warehouse, chunk_days=None) -> DataFrame:
    """Opening balances, turnover, then the running balances that read both.  Nothing is
    written if a day has no valid account version, and a failed step ends the run."""
    jobs.check_validity(spark, t.accounts(), RANGE_START, RANGE_END)
    jobs.write_opening_balance(wh, t.balances(), t.exchange_rates())
    jobs.write_turnover(wh, t.postings(), t.balances(), t.exchange_rates(), RANGE_START, RANGE_END)
    return jobs.write_balances(spark, wh, t.accounts(), RANGE_START, RANGE_END, chunk_days=chunk_days)


def balance_range(spark: SparkSession, folder: str) -> DataFrame:
    """Running daily balances of the half year, written to the balance mart."""
    t = tables(spark, folder)
    return build_marts(spark, t, warehouse(spark, "balances"))


def validity_guard(spark: SparkSession, folder: str) -> DataFrame:
    """Days from 2017-12-01 to 2018-07-31 on which no account version is valid."""
    return bal.uncovered_days(spark, tables(spark, folder).accounts(), *VALIDITY_RANGE)


# -- Form 101 -------------------------------------------------------------------
def f101_report(spark: SparkSession, folder: str) -> DataFrame:
    """Form 101 for argument 2018-02-01 (January), written to the report table."""
    t = tables(spark, folder)
    wh = warehouse(spark, "f101")
    rows = report_rows(spark, t, [REPORT_ARGUMENT])
    a, b = report_period(REPORT_ARGUMENT)
    start = dt.datetime.now()
    wh.report.replace_parts(rows, [a], note="f101")
    wh.audit(start, "dm_f101_round_f", f"Form 101 written for {a} to {b}")
    return wh.report.read().where(F.col("from_date") == F.lit(a))


def _report_part(spark, folder, measures, parts):
    t = tables(spark, folder)
    rows = report_rows(spark, t, [REPORT_ARGUMENT], parts=parts)
    return rows.select(
        *rep.GROUP, *[f"{m}_{b}" for m in measures for b in REPORT_BUCKETS]
    )


def f101_balance_in(spark: SparkSession, folder: str) -> DataFrame:
    """Opening-balance columns of the January report."""
    return _report_part(spark, folder, ["balance_in"], ("bi",))


def f101_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """Turnover columns of the January report."""
    return _report_part(spark, folder, ["turn_deb", "turn_cre"], ("tu",))


def f101_balance_out(spark: SparkSession, folder: str) -> DataFrame:
    """Closing-balance columns of the January report."""
    return _report_part(spark, folder, ["balance_out"], ("bo",))


def f101_report_range(spark: SparkSession, folder: str) -> DataFrame:
    """Form 101 for each month of the half year, from one set of marts."""
    t = tables(spark, folder)
    wh = warehouse(spark, "f101-range")
    build_marts(spark, t, wh)
    return jobs.write_reports(wh, t.accounts(), t.ledger_accounts(), REPORT_ARGUMENTS)


def report_range_rows(spark: SparkSession, folder: str) -> DataFrame:
    return report_rows(spark, tables(spark, folder), REPORT_ARGUMENTS)


def f101_roll_forward_check(spark: SparkSession, folder: str) -> DataFrame:
    """Closing = opening + signed turnover, per monthly report row and bucket."""
    return rep.roll_forward_check(report_range_rows(spark, folder))


def f101_ledger1_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly reports summed up to three-digit first-order ledger accounts."""
    return rep.ledger1_rollup(report_range_rows(spark, folder))

