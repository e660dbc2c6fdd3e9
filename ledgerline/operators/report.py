"""Form 101: the monthly trial balance by chapter, ledger account and account type.

Rows are grouped by (chapter, five-digit ledger account, account type of the member
accounts).  An account belongs to the ledger account its number starts with.  Each
measure - opening balance, debit and credit turnover, closing balance - is split
into three buckets: ``rub`` sums the rouble measure of rouble accounts (codes 643 and
810), ``val`` sums the native measure of all other accounts, ``total`` sums the
rouble measure of all accounts.  A ledger account without accounts gives one row
with a null type and zeros.

Facts are reduced to one row per account and month before they meet the account
dimension, and the chart of accounts (a fixed, small table) is broadcast after a
size check, so the only shuffles are on account_rk and on the small report key.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.dates import as_date
from ledgerline.functions.ledger import is_rouble, ledger_prefix
from ledgerline.functions.money import MEASURE, measure, zero
from ledgerline.schemas import REPORT_BUCKETS, REPORT_MART, REPORT_MEASURES
from ledgerline.sizing import broadcast_if_small

GROUP = ["chapter", "ledger_account", "characteristic"]

# Per-account measure columns: (report measure, bucket source column by unit).
MEASURE_SOURCES = {
    "balance_in": ("bi", "bi_rub"),
    "turn_deb": ("td", "td_rub"),
    "turn_cre": ("tc", "tc_rub"),
    "balance_out": ("bo", "bo_rub"),
}
BALANCE_MEASURES = {"balance_in", "balance_out"}


def ledger_keys(ledger_accounts: DataFrame) -> DataFrame:
    """Distinct (chapter, ledger_account) of the chart, the ledger account as text."""
    return ledger_accounts.select(
        "chapter", F.col("ledger_account").cast("string").alias("ledger_account")
    ).distinct()


def report_members(accounts: DataFrame, ledger_accounts: DataFrame) -> DataFrame:
    """Accounts matched to the ledger accounts their numbers start with; validity
    dates play no part.  One row per distinct account tuple and matching ledger row."""
    acc = accounts.select("account_rk", "account_number", "char_type", "currency_code").distinct()
    led = broadcast_if_small(ledger_keys(ledger_accounts))
    return acc.join(led, ledger_prefix(acc["account_number"]) == led["ledger_account"], "inner").select(
        "chapter",
        "ledger_account",
        F.col("char_type").alias("characteristic"),
        "account_rk",
        "currency_code",
    )


def month_measures(
    balance_in: DataFrame, turnover: DataFrame, balance_out: DataFrame
) -> DataFrame:
    """Per (from_date, account_rk): opening and closing balances and the month's
    turnover, native and in roubles.

    ``balance_in`` and ``balance_out`` hold (from_date, account_rk, balance_out,
    balance_out_rub); ``turnover`` holds (from_date, account_rk) and the four
    turnover amounts, already summed over the month.  A missing balance stays null.
    """
    null = F.lit(None).cast(MEASURE)
    bi = balance_in.select(
        "from_date", "account_rk",
        F.col("balance_out").alias("bi"), F.col("balance_out_rub").alias("bi_rub"),
        null.alias("td"), null.alias("td_rub"), null.alias("tc"), null.alias("tc_rub"),
        null.alias("bo"), null.alias("bo_rub"),
    )
    tu = turnover.select(
        "from_date", "account_rk",
        null.alias("bi"), null.alias("bi_rub"),
        F.col("debet_amount").alias("td"), F.col("debet_amount_rub").alias("td_rub"),
        F.col("credit_amount").alias("tc"), F.col("credit_amount_rub").alias("tc_rub"),
        null.alias("bo"), null.alias("bo_rub"),
    )
    bo = balance_out.select(
        "from_date", "account_rk",
        null.alias("bi"), null.alias("bi_rub"),
        null.alias("td"), null.alias("td_rub"), null.alias("tc"), null.alias("tc_rub"),
        F.col("balance_out").alias("bo"), F.col("balance_out_rub").alias("bo_rub"),
    )
    return bi.unionByName(tu).unionByName(bo).groupBy("from_date", "account_rk").agg(
        *[measure(F.sum(c)).alias(c) for c in ("bi", "bi_rub", "td", "td_rub", "tc", "tc_rub", "bo", "bo_rub")]
    )


def _bucket(m: str, bucket: str, rub: Column, foreign: Column) -> Column:
    native, rouble = (F.col(c) for c in MEASURE_SOURCES[m])
    if bucket == "total":
        return measure(F.sum(F.coalesce(rouble, zero())))
    value, member = (rouble, rub) if bucket == "rub" else (native, foreign)
    if m in BALANCE_MEASURES:
        # Non-members add 0; members without a value add nothing, so a bucket whose
        # members all lack a value is null.
        return measure(F.sum(F.when(member, value).otherwise(zero())))
    return measure(F.sum(F.when(member, F.coalesce(value, zero())).otherwise(zero())))


def form101(
    members: DataFrame,
    ledger_accounts: DataFrame,
    measures: DataFrame,
    periods: list[tuple[dt.date, dt.date]],
) -> DataFrame:
    """Report rows for each (from_date, to_date) period.

    ``members`` comes from report_members, ``measures`` from month_measures.
    """
    periods = [(as_date(a), as_date(b)) for a, b in periods]
    period_array = F.array(
        *[F.struct(F.lit(a).alias("from_date"), F.lit(b).alias("to_date")) for a, b in periods]
    )
    grid = members.select("*", F.inline(period_array))
    facts = grid.join(measures, ["from_date", "account_rk"], "left")
    rub = is_rouble(F.col("currency_code"))
    foreign = ~is_rouble(F.col("currency_code"))
    aggs = [
        _bucket(m, b, rub, foreign).alias(f"{m}_{b}")
        for m in REPORT_MEASURES
        for b in REPORT_BUCKETS
    ]
    grouped = facts.groupBy("from_date", "to_date", *GROUP).agg(*aggs)

    led = ledger_keys(ledger_accounts)
    used = members.select(F.col("chapter").alias("_chapter"), F.col("ledger_account").alias("_ledger")).distinct()
    # A chapter may be null on both sides.
    same = led["chapter"].eqNullSafe(used["_chapter"]) & (led["ledger_account"] == used["_ledger"])
    empty = led.join(used, same, "left_anti").select(
        "chapter",
        "ledger_account",
        F.lit(None).cast("string").alias("characteristic"),
        F.inline(period_array),
        *[zero().alias(f"{m}_{b}") for m in REPORT_MEASURES for b in REPORT_BUCKETS],
    )
    return grouped.unionByName(empty).select(*report_columns())


def report_columns() -> list[Column]:
    """Columns of the report table, r_* left as typed nulls (nothing is rounded)."""
    out = []
    for name, dtype in REPORT_MART.columns:
        if name.startswith("r_"):
            out.append(F.lit(None).cast(MEASURE).alias(name))
        else:
            out.append(F.col(name).cast(dtype).alias(name))
    return out


def roll_forward_check(report: DataFrame) -> DataFrame:
    """One row per report row and bucket: is closing = opening + signed turnover?"""
    buckets = F.array(
        *[
            F.struct(
                F.lit(b).alias("bucket"),
                F.col(f"balance_in_{b}").alias("balance_in"),
                F.col(f"turn_deb_{b}").alias("turn_deb"),
                F.col(f"turn_cre_{b}").alias("turn_cre"),
                F.col(f"balance_out_{b}").alias("balance_out"),
            )
            for b in REPORT_BUCKETS
        ]
    )
    rows = report.select("from_date", *GROUP, F.inline(buckets))
    from ledgerline.functions.ledger import account_sign

    sign = account_sign(F.col("characteristic"))
    moves = measure(F.coalesce(F.col("turn_deb"), zero()) - F.coalesce(F.col("turn_cre"), zero()))
    expected = measure(
        F.coalesce(F.col("balance_in"), zero())
        + F.when(sign == 1, moves).otherwise(-moves)
    )
    return rows.select(
        "from_date", *GROUP, "bucket", "balance_in", "turn_deb", "turn_cre", "balance_out",
        F.when(sign.isNotNull(), expected).alias("expected_out"),
        F.when(sign.isNotNull(), expected == F.coalesce(F.col("balance_out"), zero())).alias("holds"),
    )


def ledger1_rollup(report: DataFrame) -> DataFrame:
    """Sum report rows up to three-digit first-order ledger accounts."""
    cols = [f"{m}_{b}" for m in REPORT_MEASURES for b in REPORT_BUCKETS]
    return report.groupBy(
        "from_date",
        "chapter",
        F.substring("ledger_account", 1, 3).alias("ledger1_account"),
        "characteristic",
    ).agg(*[F.sum(c).cast("decimal(38,10)").alias(c) for c in cols])
