"""Data-quality checks and analytic reports over a ledger folder, with the standard
half-year parameters.  None of these writes anything, except the audit purge and
the reports that rank or number rows over checkpointed data."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import analytics as an
from ledgerline.operators import audit
from ledgerline.operators import balances as bal
from ledgerline.operators import dimensions as dim
from ledgerline.operators import quality as q
from ledgerline.operators.graph import connected_components
from ledgerline.operators.ordering import global_row_number
from ledgerline.operators.postings import POSTING_COLUMNS
from ledgerline.operators.sampling import sample_per_group
from ledgerline.plans import half_year as hy
from ledgerline.plans.store import VersionedTable
from ledgerline.schemas import DETAIL_TABLES
from ledgerline.session import new_work_folder

ACCOUNT_ASOF_DAY = dt.date(2018, 3, 31)
LEDGER_ASOF_DAY = dt.date(2018, 5, 1)
QUIET_FROM = dt.date(2018, 4, 1)
MONTH_ENDS = [dt.date(2018, m + 1, 1) - dt.timedelta(days=1) for m in range(1, 6)] + [dt.date(2018, 6, 30)]
RATE_WINDOW = (dt.date(2017, 12, 31), dt.date(2018, 6, 30))
SAMPLE_SIZE = 20
SAMPLE_SEED = 2018


def _t(spark, folder):
    return hy.tables(spark, folder)


# -- dimensions -------------------------------------------------------------------
def account_dimension_asof(spark: SparkSession, folder: str) -> DataFrame:
    """Account versions valid on 2018-03-31."""
    return dim.account_as_of(_t(spark, folder).accounts(), ACCOUNT_ASOF_DAY)


def ledger_dimension_asof(spark: SparkSession, folder: str) -> DataFrame:
    """The chart of ledger accounts valid on 2018-05-01."""
    return dim.ledger_as_of(_t(spark, folder).ledger_accounts(), LEDGER_ASOF_DAY)


def prefix_join(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts mapped to the ledger accounts their numbers start with."""
    t = _t(spark, folder)
    return dim.prefix_join(t.accounts(), t.ledger_accounts())


# -- checks -----------------------------------------------------------------------
def orphan_postings(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return q.orphan_postings(t.postings(), t.accounts())


def orphan_balances(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return q.orphan_balances(t.balances(), t.accounts())


def duplicate_postings(spark: SparkSession, folder: str) -> DataFrame:
    return q.duplicate_postings(_t(spark, folder).postings())


def currency_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return q.currency_mismatch(t.accounts(), t.balances())


def unbalanced_postings(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return q.unbalanced_postings(t.postings(), t.accounts())


def posting_outside_validity(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return q.posting_outside_validity(t.postings(), t.accounts())


def account_number_check(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return q.account_number_check(t.accounts(), t.ledger_accounts())


def ledger_type_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return q.ledger_type_mismatch(t.accounts(), t.ledger_accounts())


def account_version_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return q.account_version_conflicts(_t(spark, folder).accounts())


def rate_overlap_check(spark: SparkSession, folder: str) -> DataFrame:
    return q.rate_overlaps(_t(spark, folder).exchange_rates())


def rate_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return q.rate_gaps(_t(spark, folder).exchange_rates(), *RATE_WINDOW)


def check_constraints(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return q.constraint_violations({s.name: t.table(s.name) for s in DETAIL_TABLES})


# -- turnover reports -------------------------------------------------------------
def monthly_account_turnover(spark: SparkSession, folder: str) -> DataFrame:
    return an.monthly_account_turnover(hy.turnover_rows(_t(spark, folder)))


def top_accounts_by_turnover(spark: SparkSession, folder: str) -> DataFrame:
    return an.top_accounts_by_turnover(monthly_account_turnover(spark, folder))


def turnover_by_currency(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return an.turnover_by_currency(hy.turnover_rows(t), t.accounts())


def ledger_daily_turnover(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return an.ledger_daily_turnover(hy.turnover_rows(t), dim.prefix_join(t.accounts(), t.ledger_accounts()))


# -- posting reports --------------------------------------------------------------
def account_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    return an.account_activity_summary(_t(spark, folder).postings())


def dormant_accounts(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return an.dormant_accounts(t.accounts(), t.postings(), hy.RANGE_END, QUIET_FROM)


def _valued(spark, folder, lo=None, hi=None):
    t = _t(spark, folder)
    return an.valued_postings(t.postings(), t.accounts(), t.exchange_rates(), lo, hi)


def posting_leg_valuation(spark: SparkSession, folder: str) -> DataFrame:
    return an.leg_valuation(_valued(spark, folder))


def daily_posting_totals(spark: SparkSession, folder: str) -> DataFrame:
    return an.daily_posting_totals(_valued(spark, folder))


def daily_trial_balance_check(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each day's debit and credit turnover agree, currency by currency."""
    return an.daily_trial_balance_check(_valued(spark, folder))


def ledger_correspondence(spark: SparkSession, folder: str) -> DataFrame:
    return an.ledger_correspondence(_valued(spark, folder, hy.RANGE_START, hy.RANGE_END))


def approx_posting_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return an.approx_debit_quantiles(_valued(spark, folder, hy.RANGE_START, hy.RANGE_END))


def approx_daily_active_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return an.approx_daily_active_accounts(_t(spark, folder).postings())


def approx_distinct_counterparties(spark: SparkSession, folder: str) -> DataFrame:
    return an.distinct_counterparties(_t(spark, folder).postings())


def audit_sample_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Up to 20 random distinct postings per month and debit ledger account."""
    t = _t(spark, folder)
    p = an.debit_versions(t.postings(), t.accounts(), hy.RANGE_START, hy.RANGE_END).select(
        F.trunc("oper_date", "month").alias("month"),
        F.substring("d_account_number", 1, 5).alias("debit_ledger"),
        *POSTING_COLUMNS,
    )
    return sample_per_group(p, ["month", "debit_ledger"], SAMPLE_SIZE, SAMPLE_SEED)


def account_components(spark: SparkSession, folder: str) -> DataFrame:
    return connected_components(spark, _t(spark, folder).postings())


def posting_prior_balance(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    opening = hy.opening_rows(t).where(F.col("on_date") == F.lit(hy.SNAPSHOT_DAY))
    return an.prior_balance(t.postings(), opening, hy.balance_segments(spark, t), hy.RANGE_START, hy.RANGE_END)


# -- balance reports --------------------------------------------------------------
MONTH_STARTS = [dt.date(2018, m, 1) for m in range(1, 7)]


def negative_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts whose daily balance went negative, from balance segments (no
    accounts x days expansion)."""
    return an.negative_balances_from_segments(hy.balance_segments(spark, _t(spark, folder)))


def average_daily_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly average daily balances, from segments cut at month starts."""
    return an.average_daily_balance_from_segments(
        hy.balance_segments(spark, _t(spark, folder), MONTH_STARTS)
    )


def currency_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Daily balance totals per currency over a currencies x days spine."""
    t = _t(spark, folder)
    hy.checked_validity(spark, t, hy.RANGE_START, hy.RANGE_END)
    seed = hy.opening_rows(t).where(F.col("on_date") == F.lit(hy.SNAPSHOT_DAY))
    return bal.currency_totals(hy.balance_set(t), seed, hy.turnover_rows(t), hy.RANGE_START, hy.RANGE_END)


def fx_revaluation(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return an.fx_revaluation(hy.balance_rows_on(spark, t, MONTH_ENDS), t.exchange_rates(), MONTH_ENDS)


def daily_rate_series(spark: SparkSession, folder: str) -> DataFrame:
    return an.daily_rate_series(_t(spark, folder).exchange_rates(), *RATE_WINDOW)


def account_history(spark: SparkSession, folder: str) -> DataFrame:
    """The balance mart numbered account by account in date order.  It has a row for each
    account and day, so only the accounts are sorted and numbered."""
    t = _t(spark, folder)
    rows = hy.balance_rows(spark, t)
    places = global_row_number(spark, hy.balance_set(t).select("account_rk"), ["account_rk"], "place")
    days = (hy.RANGE_END - hy.RANGE_START).days + 1
    row_no = (F.col("place") - 1) * days + F.datediff("on_date", F.lit(hy.RANGE_START)) + 1
    return rows.join(places.hint("shuffle_hash"), "account_rk").select(row_no.alias("row_no"), *rows.columns)


# -- audit ------------------------------------------------------------------------
def audit_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    return audit.run_summary(_t(spark, folder).run_log())


def audit_purge(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the audit log into a work folder, purge it there, return what is kept."""
    run_log = _t(spark, folder).run_log()
    table = VersionedTable(spark, new_work_folder(spark, "audit-purge") + "/logs/run_log", run_log.schema)
    table.overwrite(run_log, note="audit log")
    table.overwrite(audit.purge(table.read()), note="purge")
    return table.read()


# -- forecasting and scoring -------------------------------------------------------
FORECAST_DAY = dt.date(2018, 7, 31)


def balance_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Each ledger account's rouble balance on 2018-07-31, extrapolated from the
    trend of its daily balances over the half year."""
    t = _t(spark, folder)
    return an.ledger_balance_forecast(
        hy.balance_rows(spark, t), dim.prefix_join(t.accounts(), t.ledger_accounts()),
        hy.RANGE_START, FORECAST_DAY,
    )


def posting_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How unusual each posting's amount and counterparty are for its accounts."""
    t = _t(spark, folder)
    return an.posting_anomaly_scores(t.postings(), t.accounts())
