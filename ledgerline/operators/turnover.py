"""Daily turnover per account, in the account's currency and in roubles.

For every day of a range and every account on either leg of that day's postings:
credit and debit totals (nulls skipped, an empty sum is 0), each valued at the
exchange rate of the account's currency on that day.  The account's currency is
taken from the balance snapshot; the rate is 1 when the account has no snapshot row,
a null currency, a currency without rates, or no rate version on the day.

The whole range is one plan with two shuffles.  The first deals out each day's postings in
shares: copies meet, and an account's legs are summed within a share, so even an account on
every posting is left with a few rows a day.  The second brings each account's rows together,
where they are summed, meet the snapshot currency and serve later steps by account.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.dates import as_date
from ledgerline.functions.money import AMOUNT_SUM, measure, valued
from ledgerline.operators.postings import POSTING_COLUMNS, posting_legs
from ledgerline.operators.rates import RateCalendar
from ledgerline.sizing import spread

CURRENCY_CONFLICT = "an account has two different currencies in the balance snapshot"

SHARES = 64  # of each day's postings

TURNOVER_COLUMNS = [
    "on_date", "account_rk", "credit_amount", "credit_amount_rub", "debet_amount",
    "debet_amount_rub",
]


def snapshot_currency(balances: DataFrame) -> DataFrame:
    """Currency of each account in the balance snapshot, with the number of distinct
    currencies it has there (more than one is an error for the user)."""
    pairs = balances.select("account_rk", "currency_rk").distinct()
    return pairs.groupBy("account_rk").agg(
        F.count(F.lit(1)).alias("currencies"), F.max("currency_rk").alias("currency_rk")
    )


def with_snapshot_currency(df: DataFrame, balances: DataFrame) -> DataFrame:
    """``df`` with the currency_rk that its accounts have in the balance snapshot, null if
    none.  An account with two currencies there raises, whichever columns are used."""
    # A hash join needs no sort of the much longer df.
    joined = df.join(snapshot_currency(balances).hint("shuffle_hash"), "account_rk", "left")
    single = F.when(F.col("currencies") > 1, F.raise_error(F.lit(CURRENCY_CONFLICT)).cast("boolean"))
    return joined.where(single.otherwise(F.lit(True))).drop("currencies")


def turnover_native(postings: DataFrame, lo, hi) -> DataFrame:
    """Native credit and debit sums per (on_date, account_rk) of the distinct postings of
    [lo, hi], dealt out by account_rk."""
    share = F.pmod(F.hash("credit_account_rk", "debet_account_rk"), F.lit(SHARES)).alias("share")
    dated = postings.where(F.col("oper_date").between(F.lit(as_date(lo)), F.lit(as_date(hi))))
    distinct = spread(dated.select(*POSTING_COLUMNS, share), "oper_date", "share").dropDuplicates()
    of = lambda leg: F.sum(F.when(F.col("leg") == leg, F.col("amount")))
    parts = posting_legs(distinct, keep=("share",)).groupBy("share", F.col("oper_date").alias("on_date"), "account_rk").agg(
        of("credit").cast(AMOUNT_SUM).alias("credit_sum"), of("debit").cast(AMOUNT_SUM).alias("debet_sum")
    )
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast(AMOUNT_SUM).alias(c)
    return spread(parts.drop("share"), "account_rk").groupBy("on_date", "account_rk").agg(total("credit_sum"), total("debet_sum"))


def value_turnover(native: DataFrame, balances: DataFrame, calendar: RateCalendar) -> DataFrame:
    """Value native turnover sums at the rate of the snapshot currency."""
    rated = calendar.apply(with_snapshot_currency(native, balances), "currency_rk", "on_date", gap="one")
    return rated.select(
        "on_date",
        "account_rk",
        measure(F.col("credit_sum")).alias("credit_amount"),
        valued(F.col("credit_sum"), F.col("rate")).alias("credit_amount_rub"),
        measure(F.col("debet_sum")).alias("debet_amount"),
        valued(F.col("debet_sum"), F.col("rate")).alias("debet_amount_rub"),
    )


def turnover_range(
    postings: DataFrame, balances: DataFrame, rates: DataFrame, lo, hi,
    calendar: RateCalendar | None = None,
) -> DataFrame:
    """Daily turnover for every day of [lo, hi] (a single day when lo == hi).
    ``calendar`` may pass a rate calendar covering [lo, hi] that is already built."""
    return value_turnover(turnover_native(postings, lo, hi), balances, calendar or RateCalendar(rates, lo, hi))
