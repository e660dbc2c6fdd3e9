"""Exact decimal types and casts for amounts, rates and mart measures.

Spark narrows the scale of a decimal product or sum once the precision would pass 38
digits.  Every product here is therefore formed from operands whose precisions add up
to at most 38, so the result is exact; ANSI mode makes an overflow raise instead of
returning null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Posting and balance amounts in the account's currency.
AMOUNT = DecimalType(19, 2)
# Roubles per unit of a currency.
RATE = DecimalType(12, 8)
# Measures of the turnover, balance and report marts.
MEASURE = DecimalType(32, 10)
# Sums of many mart measures (reports over marts).
WIDE = DecimalType(38, 10)
# A sum of amounts before it is valued at a rate: 22 + 12 + 1 = 35 <= 38, so
# sum * rate keeps all 10 decimals.
AMOUNT_SUM = DecimalType(22, 2)



def one_rate() -> Column:
    """The rate 1, for roubles and currencies without rates."""
    return F.lit(1).cast(RATE)


def zero() -> Column:
    """A zero mart measure."""
    return F.lit(0).cast(MEASURE)


def measure(col: Column) -> Column:
    """Cast to the mart measure type."""
    return col.cast(MEASURE)


def valued(amount: Column, rate: Column) -> Column:
    """amount * rate as an exact mart measure."""
    return measure(amount.cast(AMOUNT_SUM) * rate.cast(RATE))
