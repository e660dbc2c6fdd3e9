"""Postings: de-duplication and the split of each posting into its two legs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.dates import as_date

POSTING_COLUMNS = [
    "oper_date", "credit_account_rk", "debet_account_rk", "credit_amount", "debet_amount",
]


def distinct_postings(postings: DataFrame, lo=None, hi=None) -> DataFrame:
    """Postings with exact repeats counted once, optionally limited to [lo, hi].

    The date filter is applied before the de-duplication so it reaches the scan.
    The de-duplication is one aggregation on all five columns; its partial step
    collapses repeats inside each input split before the shuffle.
    """
    p = postings.select(*POSTING_COLUMNS)
    if lo is not None:
        p = p.where(F.col("oper_date") >= F.lit(as_date(lo)))
    if hi is not None:
        p = p.where(F.col("oper_date") <= F.lit(as_date(hi)))
    return p.dropDuplicates()


def posting_legs(postings: DataFrame, keep_posting: bool = False, keep: tuple = ()) -> DataFrame:
    """One row per leg: ``leg`` ('credit' or 'debit'), ``account_rk``, ``amount``.

    Both legs come out of a single pass over the postings (an array of two structs
    made inline), so the input is scanned once.  With ``keep_posting`` the five
    posting columns are carried along, and in any case those named in ``keep``.
    """
    legs = F.array(
        F.struct(
            F.lit("credit").alias("leg"),
            F.col("credit_account_rk").alias("account_rk"),
            F.col("credit_amount").alias("amount"),
        ),
        F.struct(
            F.lit("debit").alias("leg"),
            F.col("debet_account_rk").alias("account_rk"),
            F.col("debet_amount").alias("amount"),
        ),
    )
    carried = POSTING_COLUMNS if keep_posting else ["oper_date"]
    return postings.select(*carried, *keep, F.inline(legs))
