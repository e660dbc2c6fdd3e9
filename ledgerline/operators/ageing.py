"""The age of balances: from which months' inflows they still stem."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.dates import month_start
from ledgerline.functions.money import measure, zero


def balance_origins(balances: DataFrame, accounts: DataFrame, turnover: DataFrame) -> DataFrame:
    """Positive balances split by the month whose inflows they consist of.

    Outflows use up the oldest money first, so a balance consists of the newest inflows: debit
    turnover of an active account (``sign`` 1), credit turnover of a passive one; a negative
    day's counts 0. What the given turnover doesn't cover is older and has no ``origin_month``.
    The shares of an account add up to its balance.

    Months take from a balance as a whole, so an account's days are summed before the window.
    """
    inflow = F.when(F.col("sign") > 0, F.col("debet_amount")).otherwise(F.col("credit_amount"))
    months = turnover.join(accounts.select("account_rk", "sign"), "account_rk").groupBy(
        "account_rk", month_start(F.col("on_date")).alias("origin_month")
    ).agg(measure(F.sum(F.greatest(inflow, zero()))).alias("inflow"))
    open_balances = balances.where(F.col("balance_out") > 0).select("account_rk", "currency_rk", "balance_out")
    # The older share comes last and takes whatever is left.
    older = open_balances.select("account_rk", F.lit(None).cast("date"), F.col("balance_out"))
    sources = months.union(older).join(open_balances, "account_rk")
    newer = Window.partitionBy("account_rk").orderBy(F.desc_nulls_last("origin_month")).rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("balance_out") - F.coalesce(F.sum("inflow").over(newer), zero())
    return sources.select(
        "account_rk", "currency_rk", "origin_month", measure(F.least(F.col("inflow"), left)).alias("amount")
    ).where(F.col("amount") > 0)
