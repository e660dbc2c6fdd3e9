"""Copies of the ledger under new account keys and numbers, for test systems."""

import secrets

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.ordering import global_row_number
from ledgerline.sizing import broadcast_if_small

KEPT = 8  # an account number's ledger account and currency
LEAST_DIGITS = 10


def shuffled_numbers(values: DataFrame) -> DataFrame:
    """The distinct non-null values of a column ``old``, numbered from 1 in an order that
    depends on a secret of this run only."""
    secret = F.lit(secrets.token_hex(32))
    known = values.where(F.col("old").isNotNull()).distinct()
    hidden = known.select(F.sha2(F.concat(secret, F.col("old").cast("string")), 256).alias("place"), "old")
    return global_row_number(values.sparkSession, hidden, ["place", "old"]).select("old", "row_no")


def pseudonymised(accounts: DataFrame, balances: DataFrame, postings: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three tables row for row with new account keys and numbers.

    Equal keys stay equal across the tables and different ones different; new keys lie above
    all old ones. An account number keeps its first eight characters and its length, if that
    leaves room for ten digits. Nulls and all other values stay.
    """
    keys = accounts.select(F.col("account_rk").alias("old")).union(balances.select("account_rk"))
    keys = keys.union(postings.select(F.explode(F.array("credit_account_rk", "debet_account_rk")))).distinct()
    highest = keys.agg(F.max("old")).first()[0] or 0
    new_keys = shuffled_numbers(keys).select("old", (F.col("row_no") + max(highest, 0)).alias("new"))
    rest = F.greatest(F.char_length("old") - KEPT, F.lit(LEAST_DIGITS))
    number = F.concat(F.substring("old", 1, KEPT), F.lpad(F.col("row_no").cast("string"), rest, F.lit("0")))
    new_numbers = shuffled_numbers(accounts.select(F.col("account_number").alias("old"))).select(
        "old", F.when(F.char_length("old") > KEPT, number).otherwise(F.col("old")).alias("new")
    )
    new_keys, new_numbers = broadcast_if_small(new_keys), broadcast_if_small(new_numbers)

    def renamed(df: DataFrame, column: str, names: DataFrame) -> DataFrame:
        found = df.join(names, F.col(column) == F.col("old"), "left")
        return found.select(*[F.col("new").alias(c) if c == column else F.col(c) for c in df.columns])

    return (
        renamed(renamed(accounts, "account_rk", new_keys), "account_number", new_numbers),
        renamed(balances, "account_rk", new_keys),
        renamed(renamed(postings, "credit_account_rk", new_keys), "debet_account_rk", new_keys),
    )
