"""Ledger codes: account types, signs, rouble codes and ledger prefixes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Account types, Cyrillic letters: active (asset) U+0410 and passive (liability) U+041F.
ACTIVE = "А"
PASSIVE = "П"
# Numeric currency codes of the rouble: the current code and the retired one.
ROUBLE_CODES = ["643", "810"]


def account_sign(char_type: Column) -> Column:
    """+1 for an active account, -1 for a passive one, null for any other type
    (a Latin 'A' included)."""
    return (
        F.when(char_type == F.lit(ACTIVE), F.lit(1))
        .when(char_type == F.lit(PASSIVE), F.lit(-1))
        .otherwise(F.lit(None).cast("int"))
    )


def is_rouble(currency_code: Column) -> Column:
    """True for a rouble code; null stays null, so it is neither rouble nor foreign."""
    return currency_code.isin(*ROUBLE_CODES)


def ledger_prefix(account_number: Column) -> Column:
    """The five-digit ledger account an account number starts with, as text,
    taken exactly (no trimming)."""
    return F.substring(account_number, 1, 5)
