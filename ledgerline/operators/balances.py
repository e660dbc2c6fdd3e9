"""Opening balances, the balance account set and running daily balances.

The daily balance recurrence ``balance(d) = balance(d-1) + sign * (debit - credit)``
is linear, so a whole range is the seed balance plus a running sum of signed
turnover.  A balance changes only on days with turnover: the running sum is taken over
those days, one window per account, and gives segments of constant balance.  Only a job
that needs a row for every day expands them, after the last shuffle.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.dates import as_date, day_spine
from ledgerline.functions.ledger import ACTIVE, PASSIVE, account_sign
from ledgerline.functions.money import MEASURE, measure, valued
from ledgerline.operators.rates import RateCalendar

VERSION_CONFLICT = "account versions disagree on currency or account type"
NO_VALID_ACCOUNT = "no account version is valid on a day of the balance run"

BALANCE_COLUMNS = ["on_date", "account_rk", "currency_rk", "balance_out", "balance_out_rub"]


def opening_balance(balances: DataFrame, rates: DataFrame, calendar: RateCalendar | None = None) -> DataFrame:
    """Each snapshot balance valued in roubles at the rate in force on its own date.

    A currency with rate rows but no version on that date drops the row; a currency
    without rate rows, or a null currency, is valued at 1.
    """
    snap = balances.select("on_date", "account_rk", "currency_rk", "balance_out").dropDuplicates()
    calendar = calendar or RateCalendar(rates)
    rated = calendar.apply(snap, "currency_rk", "on_date", gap="drop")
    return rated.select(
        "on_date",
        "account_rk",
        "currency_rk",
        measure(F.col("balance_out")).alias("balance_out"),
        valued(F.col("balance_out"), F.col("rate")).alias("balance_out_rub"),
    )


def balance_accounts(accounts: DataFrame) -> DataFrame:
    """Accounts that get a daily balance: one row per account typed active or
    passive, with its currency and sign.  Versions must agree on currency and type;
    a disagreement raises, whichever columns are used."""
    typed = accounts.where(F.col("char_type").isin(ACTIVE, PASSIVE)).select(
        "account_rk", "currency_rk", account_sign(F.col("char_type")).alias("sign")
    ).distinct()
    grouped = typed.groupBy("account_rk").agg(
        F.count(F.lit(1)).alias("versions"),
        F.max("currency_rk").alias("currency_rk"),
        F.max("sign").alias("sign"),
    )
    # As a filter the check survives column pruning.
    agrees = F.when(F.col("versions") > 1, F.raise_error(F.lit(VERSION_CONFLICT)).cast("boolean"))
    return grouped.where(agrees.otherwise(F.lit(True))).select("account_rk", "currency_rk", "sign")


def uncovered_days(spark: SparkSession, accounts: DataFrame, lo, hi) -> DataFrame:
    """Days of [lo, hi] on which no account version is valid.

    Versions are first clipped to the range and reduced to the latest end per start
    day, so the expansion to days is bounded by the range length, not the number of
    accounts.
    """
    lo, hi = as_date(lo), as_date(hi)
    clipped = accounts.select(
        F.greatest("data_actual_date", F.lit(lo)).alias("s"),
        F.least("data_actual_end_date", F.lit(hi)).alias("e"),
    ).where(F.col("s") <= F.col("e"))
    covered = (
        clipped.groupBy("s")
        .agg(F.max("e").alias("e"))
        .select(F.explode(F.sequence("s", "e")).alias("on_date"))
        .distinct()
    )
    return day_spine(spark, lo, hi).join(covered, "on_date", "left_anti")


def signed(sign: F.Column, value: F.Column) -> F.Column:
    """sign * value without widening the decimal type."""
    return F.when(sign == 1, value).otherwise(-value)


def running_balances(
    spark: SparkSession, accounts_set: DataFrame, seed: DataFrame, turnover: DataFrame, lo, hi
) -> DataFrame:
    """Balances of every account of ``accounts_set`` on every day of [lo, hi].

    ``seed`` holds balances of the day before lo (absent or null counts 0); ``turnover``
    holds daily turnover rows.
    """
    segments = balance_segments(accounts_set, seed, turnover, lo, hi)
    days = F.explode(F.sequence("start", F.date_sub("stop", 1))).alias("on_date")
    return segments.select(days, "account_rk", "currency_rk", "balance_out", "balance_out_rub")


def balances_on(
    accounts_set: DataFrame, seed: DataFrame, turnover: DataFrame, lo, days: list
) -> DataFrame:
    """Balances of every account of ``accounts_set`` on a few given days only.

    Equal to the rows of ``running_balances`` on those days, without expanding the
    dense spine: each day's balance is the seed plus the signed turnover up to it,
    one aggregation per account and day.
    """
    lo = as_date(lo)
    days = sorted(as_date(d) for d in days)
    # Tag each turnover row with the first requested day on or after it, sum per
    # (account, tag), then accumulate over the few tags.
    tag = F.lit(None).cast("date")
    for d in reversed(days):
        tag = F.when(F.col("on_date") <= F.lit(d), F.lit(d)).otherwise(tag)
    moves = (
        turnover.where(F.col("on_date").between(F.lit(lo), F.lit(days[-1])))
        .withColumn("tag", tag)
        .groupBy("account_rk", "tag")
        .agg(
            measure(F.sum(F.col("debet_amount") - F.col("credit_amount"))).alias("delta"),
            measure(F.sum(F.col("debet_amount_rub") - F.col("credit_amount_rub"))).alias(
                "delta_rub"
            ),
        )
    )
    grid = accounts_set.select(
        "account_rk",
        "currency_rk",
        "sign",
        F.explode(F.array(*[F.lit(d) for d in days])).alias("tag"),
    )
    w = Window.partitionBy("account_rk").orderBy("tag")
    seed_cols = seed.select(
        "account_rk",
        measure(F.col("balance_out")).alias("open"),
        measure(F.col("balance_out_rub")).alias("open_rub"),
    )
    joined = grid.join(moves, ["account_rk", "tag"], "left").join(seed_cols, "account_rk", "left")
    return joined.select(
        F.col("tag").alias("on_date"),
        "account_rk",
        "currency_rk",
        measure(
            F.coalesce(F.col("open"), F.lit(0))
            + signed(F.col("sign"), measure(F.coalesce(F.sum("delta").over(w), F.lit(0))))
        ).alias("balance_out"),
        measure(
            F.coalesce(F.col("open_rub"), F.lit(0))
            + signed(F.col("sign"), measure(F.coalesce(F.sum("delta_rub").over(w), F.lit(0))))
        ).alias("balance_out_rub"),
    )


def balance_segments(
    accounts_set: DataFrame, seed: DataFrame, turnover: DataFrame, lo, hi, breaks: list = ()
) -> DataFrame:
    """Balances of [lo, hi] as constant segments instead of one row per day.

    A balance only changes on a day with turnover, so each account needs a row only
    for lo, its turnover days and any ``breaks`` (for example month starts, so no
    segment crosses them).  Each row holds the balance from ``start`` up to, not
    including, ``stop``; a quiet account is a handful of rows instead of one per day.
    """
    lo, hi = as_date(lo), as_date(hi)
    after = F.date_add(F.lit(hi), 1)
    opening = seed.select(
        "account_rk",
        measure(F.col("balance_out")).alias("open"),
        measure(F.col("balance_out_rub")).alias("open_rub"),
    )
    moves = turnover.where(F.col("on_date").between(F.lit(lo), F.lit(hi))).select(
        "account_rk", F.col("on_date").alias("start"),
        measure(F.col("debet_amount") - F.col("credit_amount")).alias("delta"),
        measure(F.col("debet_amount_rub") - F.col("credit_amount_rub")).alias("delta_rub"),
    )
    # Turnover dealt out by account stays where it is.
    known = accounts_set.join(opening, "account_rk", "left")
    rows = known.hint("shuffle_hash").join(moves, "account_rk", "left")
    w = Window.partitionBy("account_rk").orderBy("start")

    def balance(open_, delta):
        return measure(F.coalesce(F.col(open_), F.lit(0)) + signed(F.col("sign"), measure(F.coalesce(F.sum(delta).over(w), F.lit(0)))))

    rows = rows.select(
        "account_rk", "currency_rk", "sign", "open", "open_rub",
        F.coalesce("start", F.lit(lo)).alias("start"), F.coalesce(F.lead("start").over(w), after).alias("stop"),
        F.row_number().over(w).alias("place"),
        balance("open", "delta").alias("balance_out"), balance("open_rub", "delta_rub").alias("balance_out_rub"),
    )
    # Before an account's first turnover day lies a segment with its opening balance.
    own = F.struct("start", "stop", "balance_out", "balance_out_rub")
    first = F.struct(
        F.lit(lo).alias("start"), F.when(F.col("place") == 1, F.col("start")).alias("stop"),
        measure(F.coalesce("open", F.lit(0))).alias("balance_out"), measure(F.coalesce("open_rub", F.lit(0))).alias("balance_out_rub"),
    )
    segments = rows.select("account_rk", "currency_rk", "sign", F.inline(F.array(first, own))).where(F.col("start") < F.col("stop"))
    cuts = sorted({as_date(b) for b in breaks if lo < as_date(b) <= hi})
    if not cuts:
        return segments
    inside = [F.when((F.col("start") < F.lit(c)) & (F.lit(c) < F.col("stop")), F.lit(c)) for c in cuts]
    pieces = segments.select("*", F.explode(F.array("start", *inside)).alias("from")).where(F.col("from").isNotNull())
    until = F.least("stop", *[F.when(F.col("from") < F.lit(c), F.lit(c)) for c in cuts])
    return pieces.select(
        "account_rk", "currency_rk", "sign", F.col("from").alias("start"), until.alias("stop"), "balance_out", "balance_out_rub"
    )


def currency_totals(
    accounts_set: DataFrame, seed: DataFrame, turnover: DataFrame, lo, hi
) -> DataFrame:
    """Daily totals of the balances per currency over [lo, hi], unsigned across
    accounts: the opening totals plus a running sum of the signed daily turnover
    summed per currency.  The spine is currencies x days, not accounts x days."""
    lo, hi = as_date(lo), as_date(hi)
    opening = accounts_set.join(
        seed.select("account_rk", "balance_out", "balance_out_rub"), "account_rk", "left"
    ).groupBy("currency_rk").agg(
        F.sum(F.coalesce(F.col("balance_out"), F.lit(0))).cast("decimal(38,10)").alias("open"),
        F.sum(F.coalesce(F.col("balance_out_rub"), F.lit(0))).cast("decimal(38,10)").alias("open_rub"),
        F.count(F.lit(1)).alias("accounts"),
    )
    moves = turnover.where(F.col("on_date").between(F.lit(lo), F.lit(hi))).join(
        accounts_set, "account_rk"
    ).groupBy("currency_rk", "on_date").agg(
        F.sum(signed(F.col("sign"), measure(F.col("debet_amount") - F.col("credit_amount"))))
        .cast("decimal(38,10)").alias("delta"),
        F.sum(signed(F.col("sign"), measure(F.col("debet_amount_rub") - F.col("credit_amount_rub"))))
        .cast("decimal(38,10)").alias("delta_rub"),
    )
    spine = opening.select(
        "currency_rk", "open", "open_rub", "accounts",
        F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("on_date"),
    )
    w = Window.partitionBy("currency_rk").orderBy("on_date")
    daily = spine.join(moves, ["currency_rk", "on_date"], "left")
    return daily.select(
        "on_date",
        "currency_rk",
        (F.col("open") + F.coalesce(F.sum("delta").over(w), F.lit(0))).cast("decimal(38,10)").alias("balance"),
        (F.col("open_rub") + F.coalesce(F.sum("delta_rub").over(w), F.lit(0))).cast("decimal(38,10)")
        .alias("balance_rub"),
        "accounts",
    )
