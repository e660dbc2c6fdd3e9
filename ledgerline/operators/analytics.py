"""Analytic reports over the marts and the posting table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline import sizing
from ledgerline.functions.dates import as_date, month_start
from ledgerline.functions.ledger import ledger_prefix
from ledgerline.functions.money import AMOUNT_SUM, MEASURE, RATE, WIDE, measure, valued
from ledgerline.operators.dimensions import SHARE, resolve_versions, resolve_versions_of, share_of
from ledgerline.operators.postings import POSTING_COLUMNS, distinct_postings, posting_legs
from ledgerline.operators.rates import RateCalendar

AMOUNTS = ["credit_amount", "credit_amount_rub", "debet_amount", "debet_amount_rub"]


# -- turnover ---------------------------------------------------------------------
def monthly_account_turnover(turnover: DataFrame) -> DataFrame:
    """Daily turnover summed per account and month, with the number of active days."""
    return turnover.groupBy(month_start(F.col("on_date")).alias("month"), "account_rk").agg(
        *[F.sum(c).cast(WIDE).alias(c) for c in AMOUNTS],
        F.count(F.lit(1)).cast("int").alias("active_days"),
    )


def top_accounts_by_turnover(monthly: DataFrame, k: int = 10) -> DataFrame:
    """The k accounts with the largest rouble turnover per month, ties to the
    smaller account_rk.  The rank filter lets Spark keep only k rows per month in
    each map task before the shuffle."""
    ranked = monthly.select(
        "month",
        "account_rk",
        (F.col("debet_amount_rub") + F.col("credit_amount_rub")).cast(WIDE).alias("turnover_rub"),
    )
    w = Window.partitionBy("month").orderBy(F.desc("turnover_rub"), F.asc("account_rk"))
    return ranked.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "month", F.col("rank").cast("int"), "account_rk", "turnover_rub"
    )


def turnover_by_currency(turnover: DataFrame, accounts: DataFrame) -> DataFrame:
    """Daily turnover summed per account currency (null for unknown accounts)."""
    cur = accounts.select("account_rk", "currency_rk").distinct().groupBy("account_rk").agg(
        F.max("currency_rk").alias("currency_rk")
    )
    return turnover.join(cur, "account_rk", "left").groupBy("on_date", "currency_rk").agg(
        *[F.sum(c).cast(WIDE).alias(c) for c in AMOUNTS], F.count(F.lit(1)).alias("accounts")
    )


def ledger_daily_turnover(turnover: DataFrame, mapping: DataFrame) -> DataFrame:
    """Daily rouble turnover per (chapter, ledger account); unmatched accounts fall
    under nulls.  ``mapping`` is the account-to-ledger prefix join."""
    m = mapping.select("account_rk", "chapter", "ledger_account").distinct()
    joined = turnover.join(m, "account_rk", "left")
    return joined.groupBy("on_date", "chapter", "ledger_account").agg(
        F.sum("debet_amount_rub").cast(WIDE).alias("debet_rub"),
        F.sum("credit_amount_rub").cast(WIDE).alias("credit_rub"),
        F.count_distinct("account_rk").alias("accounts"),
    )


# -- postings ---------------------------------------------------------------------
def account_activity_summary(postings: DataFrame) -> DataFrame:
    """Per account: first and last posting date, distinct postings and active days.
    A posting with the account on both legs counts once for it."""
    legs = posting_legs(distinct_postings(postings), keep_posting=True)
    once = legs.where(
        ~((F.col("leg") == "debit") & (F.col("credit_account_rk") == F.col("debet_account_rk")))
    )
    return once.groupBy("account_rk").agg(
        F.min("oper_date").alias("first_date"),
        F.max("oper_date").alias("last_date"),
        F.count(F.lit(1)).alias("postings"),
        F.count_distinct("oper_date").cast("int").alias("active_days"),
    )


def dormant_accounts(accounts: DataFrame, postings: DataFrame, day, quiet_from) -> DataFrame:
    """Accounts open on ``day`` without a posting in [quiet_from, day], with their
    latest posting date before ``quiet_from``."""
    d, q = F.lit(as_date(day)), F.lit(as_date(quiet_from))
    open_ = accounts.where((F.col("data_actual_date") <= d) & (d <= F.col("data_actual_end_date"))).select(
        "account_rk"
    ).distinct()
    legs = posting_legs(postings.select(*POSTING_COLUMNS))
    activity = legs.groupBy("account_rk").agg(
        F.max(F.col("oper_date").between(q, d)).alias("active"),
        F.max(F.when(F.col("oper_date") < q, F.col("oper_date"))).alias("last_oper_date"),
    )
    joined = open_.join(activity, "account_rk", "left")
    return joined.where(~F.coalesce(F.col("active"), F.lit(False))).select("account_rk", "last_oper_date")


def dealt_postings(postings: DataFrame, lo=None, hi=None) -> DataFrame:
    """Distinct postings of [lo, hi] with their share, dealt out by debit account and share:
    copies meet where the account's versions are looked up."""
    p = postings.select(*POSTING_COLUMNS, share_of("oper_date", "credit_account_rk", "debet_account_rk").alias(SHARE))
    if lo is not None:
        p = p.where(F.col("oper_date") >= F.lit(as_date(lo)))
    if hi is not None:
        p = p.where(F.col("oper_date") <= F.lit(as_date(hi)))
    return sizing.spread(p, "debet_account_rk", SHARE).dropDuplicates()


def debit_versions(postings: DataFrame, accounts: DataFrame, lo=None, hi=None) -> DataFrame:
    """Distinct postings with the debit account's version valid on the date."""
    p = dealt_postings(postings, lo, hi)
    return resolve_versions(p, accounts, "debet_account_rk", "oper_date", "d_").drop(SHARE)


def valued_postings(postings: DataFrame, accounts: DataFrame, rates: DataFrame, lo=None, hi=None) -> DataFrame:
    """Distinct postings with both legs valued in roubles.

    Each leg's currency is that of the account version valid on the posting date;
    its rate is 1 on a day no rate version covers or for a currency without rates,
    and null for an unknown currency.  Columns: the posting, then per leg (prefix
    ``d_`` debit, ``c_`` credit) ``currency_rk``, ``account_number``, ``rate`` and
    ``amount_rub``.
    """
    p = resolve_versions_of(
        dealt_postings(postings, lo, hi), accounts,
        [("debet_account_rk", "d_"), ("credit_account_rk", "c_")], "oper_date",
    )
    cal = RateCalendar(rates)
    p = cal.apply(p, "d_currency_rk", "oper_date", out="d_rate", gap="one", null_currency="null")
    p = cal.apply(p, "c_currency_rk", "oper_date", out="c_rate", gap="one", null_currency="null")
    return p.select(
        *POSTING_COLUMNS,
        "d_currency_rk", "d_account_number", "d_rate",
        valued(F.col("debet_amount"), F.col("d_rate")).alias("d_amount_rub"),
        "c_currency_rk", "c_account_number", "c_rate",
        valued(F.col("credit_amount"), F.col("c_rate")).alias("c_amount_rub"),
    )


def leg_valuation(valued: DataFrame) -> DataFrame:
    """One row per distinct posting and leg, from valued_postings."""
    legs = F.array(
        F.struct(
            F.lit("debit").alias("leg"), F.col("debet_account_rk").alias("account_rk"),
            F.col("d_currency_rk").alias("currency_rk"), F.col("d_rate").alias("rate"),
            F.col("d_amount_rub").alias("amount_rub"),
        ),
        F.struct(
            F.lit("credit").alias("leg"), F.col("credit_account_rk").alias("account_rk"),
            F.col("c_currency_rk").alias("currency_rk"), F.col("c_rate").alias("rate"),
            F.col("c_amount_rub").alias("amount_rub"),
        ),
    )
    return valued.select(*POSTING_COLUMNS, F.inline(legs))


def daily_posting_totals(valued: DataFrame) -> DataFrame:
    """Per posting date: distinct postings, legs without an amount, and the rouble
    value of debit and credit legs (null when every leg lacks one)."""
    return valued.groupBy("oper_date").agg(
        F.count(F.lit(1)).alias("postings"),
        (F.count_if(F.col("debet_amount").isNull()) + F.count_if(F.col("credit_amount").isNull())).alias(
            "null_legs"
        ),
        F.sum("d_amount_rub").cast(WIDE).alias("debit_rub"),
        F.sum("c_amount_rub").cast(WIDE).alias("credit_rub"),
    )


def daily_trial_balance_check(valued: DataFrame) -> DataFrame:
    """Per posting date: whether debits equal credits in roubles over the postings whose
    two accounts are in one currency, with the sums and their difference."""
    zero_if_null = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast(WIDE)
    days = valued.where(F.col("d_currency_rk") == F.col("c_currency_rk")).groupBy("oper_date").agg(
        F.count(F.lit(1)).alias("postings"),
        zero_if_null("d_amount_rub").alias("debit_rub"),
        zero_if_null("c_amount_rub").alias("credit_rub"),
    )
    return days.withColumn("difference", (F.col("debit_rub") - F.col("credit_rub")).cast(WIDE)).withColumn(
        "balanced", F.col("difference") == 0
    )


def ledger_correspondence(valued: DataFrame) -> DataFrame:
    """Monthly flows between debit and credit ledger accounts (first five characters
    of the account number valid on the posting date; null when none is valid)."""
    return valued.groupBy(
        month_start(F.col("oper_date")).alias("month"),
        ledger_prefix(F.col("d_account_number")).alias("debit_ledger"),
        ledger_prefix(F.col("c_account_number")).alias("credit_ledger"),
    ).agg(F.count(F.lit(1)).alias("postings"), F.sum("d_amount_rub").cast(WIDE).alias("debit_rub"))


# -- balances ---------------------------------------------------------------------
def negative_balances_from_segments(segments: DataFrame) -> DataFrame:
    """negative_balances over balance segments: a negative segment contributes its
    length in days, and the first negative day is the start of the first one."""
    negative = F.col("balance_out") < 0
    days = F.datediff(F.col("stop"), F.col("start"))
    return (
        segments.groupBy("account_rk")
        .agg(
            F.min(F.when(negative, F.col("start"))).alias("first_negative"),
            F.sum(F.when(negative, days).otherwise(0)).cast("int").alias("negative_days"),
            F.min("balance_out").alias("min_balance"),
        )
        .where(F.col("negative_days") > 0)
    )


def average_daily_balance_from_segments(segments: DataFrame) -> DataFrame:
    """average_daily_balance over segments that never cross a month start: each
    segment weighs its balance by its length, divided by the days of the month."""
    days = F.datediff(F.col("stop"), F.col("start"))
    month = month_start(F.col("start"))
    month_days = F.dayofmonth(F.last_day(F.col("start"))).cast("double")
    return segments.groupBy(month.alias("month"), "account_rk").agg(
        (F.sum(F.col("balance_out").cast("double") * days) / F.first(month_days)).alias("avg_balance"),
        (F.sum(F.col("balance_out_rub").cast("double") * days) / F.first(month_days)).alias("avg_balance_rub"),
    )


def negative_balances(balances: DataFrame) -> DataFrame:
    """Accounts whose native daily balance went below zero: first such day, number
    of such days, and the smallest balance of the range."""
    return (
        balances.groupBy("account_rk")
        .agg(
            F.min(F.when(F.col("balance_out") < 0, F.col("on_date"))).alias("first_negative"),
            F.count_if(F.col("balance_out") < 0).cast("int").alias("negative_days"),
            F.min("balance_out").alias("min_balance"),
        )
        .where(F.col("negative_days") > 0)
    )


def average_daily_balance(balances: DataFrame) -> DataFrame:
    """Mean daily native and rouble balance per account and month."""
    return balances.groupBy(month_start(F.col("on_date")).alias("month"), "account_rk").agg(
        F.avg(F.col("balance_out").cast("double")).alias("avg_balance"),
        F.avg(F.col("balance_out_rub").cast("double")).alias("avg_balance_rub"),
    )


def currency_exposure(balances: DataFrame) -> DataFrame:
    """Daily totals of balances per currency, native and in roubles, unsigned."""
    return balances.groupBy("on_date", "currency_rk").agg(
        F.sum("balance_out").cast(WIDE).alias("balance"),
        F.sum("balance_out_rub").cast(WIDE).alias("balance_rub"),
        F.count(F.lit(1)).alias("accounts"),
    )


def fx_revaluation(balances: DataFrame, rates: DataFrame, days: list) -> DataFrame:
    """Balances of rated currencies on the given days revalued at that day's rate,
    with the difference from the accumulated rouble balance."""
    cal = RateCalendar(rates, min(days), max(days))
    rows = balances.where(F.col("on_date").isin([as_date(d) for d in days])).join(
        cal.rated, "currency_rk", "left_semi"
    )
    rated = cal.apply(rows, "currency_rk", "on_date", gap="null")
    # Native balances carry two decimals, so narrowing to the amount-sum type first
    # keeps the product exact within 38 digits.
    revalued = (F.col("balance_out").cast(AMOUNT_SUM) * F.col("rate")).cast(WIDE)
    return rated.select(
        "on_date",
        "account_rk",
        "currency_rk",
        "balance_out",
        "balance_out_rub",
        revalued.alias("revalued_rub"),
        (revalued - F.col("balance_out_rub")).cast(WIDE).alias("difference"),
    )


def daily_rate_series(rates: DataFrame, lo, hi) -> DataFrame:
    """Per rated currency and day of [lo, hi]: the rate of the version in force
    (null if none or if its rate is null) and the last non-null rate carried."""
    cal = RateCalendar(rates, lo, hi)
    spine = cal.rated.select(
        "currency_rk", F.explode(F.sequence(F.lit(as_date(lo)), F.lit(as_date(hi)))).alias("on_date")
    )
    joined = spine.join(cal.days, ["currency_rk", "on_date"], "left")
    rate = F.when(
        F.col("versions") > 1, F.raise_error(F.lit("two rate versions in force on one day"))
    ).otherwise(F.col("rate")).cast(RATE)
    w = Window.partitionBy("currency_rk").orderBy("on_date").rowsBetween(Window.unboundedPreceding, 0)
    with_rate = joined.select("on_date", "currency_rk", rate.alias("rate"))
    return with_rate.withColumn("carried", F.last("rate", ignorenulls=True).over(w))


def prior_balance(postings: DataFrame, opening: DataFrame, segments: DataFrame, lo, hi) -> DataFrame:
    """Each distinct posting of [lo, hi] with the debit account's balance of the day before.

    ``opening`` holds the balances of the day before lo, ``segments`` those from lo on, each
    from its ``start``. The accounts and days asked for are reduced to distinct pairs, and a
    pair takes the last segment that has started, so neither a row for every day nor a
    range join is needed, and a hot account counts once a day.
    """
    p = distinct_postings(postings, lo, hi).withColumn("_prev", F.date_sub("oper_date", 1))
    none = F.lit(None).cast(MEASURE)
    asked = p.select(F.col("debet_account_rk").alias("_acc"), F.col("_prev").alias("_day"), F.lit(1).alias("_asks"), none.alias("_out")).distinct()
    known = segments.select("account_rk", "start", F.lit(0), measure(F.col("balance_out")))
    order = Window.partitionBy("_acc").orderBy("_day", "_asks").rowsBetween(Window.unboundedPreceding, 0)
    found = asked.union(known).withColumn("_out", F.last("_out", ignorenulls=True).over(order)).where("_asks = 1").drop("_asks")
    before = F.date_sub(F.lit(as_date(lo)), 1)
    first = opening.select("account_rk", before, measure(F.col("balance_out")))
    mart = found.where(F.col("_day") > before).union(first).toDF("_account", "_on", "prior_balance")
    joined = p.join(mart, (F.col("debet_account_rk") == F.col("_account")) & (F.col("_prev") == F.col("_on")), "left")
    return joined.select(*POSTING_COLUMNS, "prior_balance")


# -- sketches ---------------------------------------------------------------------
def approx_daily_active_accounts(postings: DataFrame, rsd: float = 0.004) -> DataFrame:
    """Estimated distinct accounts on either leg per posting date (HyperLogLog++).

    Days are few, so one sketch per day is cheap and no distinct account list is
    shuffled.  rsd 0.4% puts the 2% error bound at five standard deviations."""
    legs = posting_legs(postings.select(*POSTING_COLUMNS))
    return legs.groupBy("oper_date").agg(
        F.approx_count_distinct("account_rk", rsd).alias("active_accounts")
    )


def distinct_counterparties(postings: DataFrame) -> DataFrame:
    """Distinct counterparties per account, counted exactly.

    A HyperLogLog++ buffer tight enough for a 5% bound costs about 13 KB per group;
    with one group per account that is far more state than the distinct
    (account, counterparty) pairs themselves, so the pairs are de-duplicated in one
    shuffle (spread over both columns, so a hub account is not one task) and counted.
    """
    p = postings.select("credit_account_rk", "debet_account_rk")
    pairs = p.select(
        F.inline(
            F.array(
                F.struct(F.col("credit_account_rk").alias("account_rk"), F.col("debet_account_rk").alias("other")),
                F.struct(F.col("debet_account_rk").alias("account_rk"), F.col("credit_account_rk").alias("other")),
            )
        )
    ).distinct()
    return pairs.groupBy("account_rk").agg(F.count(F.lit(1)).alias("counterparties"))


def approx_debit_quantiles(valued: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 99th percentile of debit legs' rouble amounts per month
    and debit ledger account, with the exact number of values."""
    legs = valued.where(F.col("d_amount_rub").isNotNull()).select(
        month_start(F.col("oper_date")).alias("month"),
        ledger_prefix(F.col("d_account_number")).alias("debit_ledger"),
        F.col("d_amount_rub").alias("v"),
    )
    value = F.col("v").cast("double")
    q = F.percentile_approx(value, [0.5, 0.99], accuracy)
    found = legs.groupBy("month", "debit_ledger").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    found = found.withColumnsRenamed({"month": "_month", "debit_ledger": "_ledger"})
    same = (legs["month"] == found["_month"]) & legs["debit_ledger"].eqNullSafe(found["_ledger"])
    # Quantiles are found as doubles; the group's own value behind each is exact.
    exact = lambda k: measure(F.min(F.when(value == F.col("q")[k], F.col("v"))))
    return legs.join(found, same).groupBy("month", "debit_ledger").agg(
        F.max("n").alias("n"), exact(0).alias("p50"), exact(1).alias("p99")
    )


# -- forecasting and scoring -------------------------------------------------------
def ledger_balance_forecast(balances: DataFrame, mapping: DataFrame, history_from, target_day) -> DataFrame:
    """Forecast each ledger account's rouble balance on ``target_day``.

    The daily rouble balances of the member accounts are summed per ledger account
    and day; a least-squares line through the days since ``history_from`` (built-in
    regression aggregates, one pass, no per-group data on the driver) is extended to
    the target day.
    """
    members = mapping.where(F.col("ledger_account").isNotNull()).select(
        "account_rk", "chapter", "ledger_account"
    ).distinct()
    daily = (
        balances.where(F.col("on_date") >= F.lit(as_date(history_from)))
        .join(members, "account_rk")
        .groupBy("chapter", "ledger_account", "on_date")
        .agg(F.sum("balance_out_rub").alias("balance_rub"))
    )
    x = F.datediff(F.col("on_date"), F.lit(as_date(history_from))).cast("double")
    y = F.col("balance_rub").cast("double")
    fit = daily.groupBy("chapter", "ledger_account").agg(
        F.regr_slope(y, x).alias("slope"),
        F.regr_intercept(y, x).alias("intercept"),
        F.max("on_date").alias("last_day"),
        F.max_by("balance_rub", "on_date").alias("last_balance_rub"),
        F.count(F.lit(1)).alias("days"),
    )
    target_x = float((as_date(target_day) - as_date(history_from)).days)
    return fit.select(
        "chapter", "ledger_account", "last_day", F.col("last_balance_rub").cast(WIDE).alias("last_balance_rub"),
        F.col("slope").alias("trend_per_day"), "days",
        F.lit(as_date(target_day)).alias("forecast_day"),
        F.coalesce(F.col("intercept") + F.col("slope") * F.lit(target_x), F.col("last_balance_rub").cast("double"))
        .alias("forecast_rub"),
    )


def posting_anomaly_scores(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Score each distinct posting by how unusual it is for its two accounts.

    For each leg, ``amount_z`` is the distance of log10 of the amount from the mean of the
    account's legs on that side, in standard deviations, and ``pair_rarity`` is -log10 of the
    share of those legs that have this counterparty's ledger account (for an account without a
    number: this counterparty). A posting gets the greater value of its legs, and ``score``
    is the sum of both. Without an amount, or where all amounts are alike, ``amount_z`` is 0.
    """
    numbers = accounts.groupBy("account_rk").agg(F.max(ledger_prefix(F.col("account_number"))).alias("ledger"))
    legs = posting_legs(distinct_postings(postings), keep_posting=True)
    partner = F.when(F.col("leg") == "debit", F.col("credit_account_rk")).otherwise(F.col("debet_account_rk"))
    legs = legs.withColumn("partner", partner).join(numbers.withColumnRenamed("account_rk", "partner"), "partner", "left")
    legs = legs.select(
        *POSTING_COLUMNS, "leg", "account_rk", F.coalesce("ledger", F.col("partner").cast("string")).alias("partner"),
        F.log10(F.greatest(F.abs(F.col("amount").cast("double")), F.lit(0.01))).alias("size"),
        F.col("amount").isNotNull().alias("known"),
    ).withColumn("size", F.when(F.col("known"), F.col("size")))
    # One aggregate per account, side and partner; the account's own figures are sums over it.
    pairs = legs.groupBy("account_rk", "leg", "partner").agg(
        F.count(F.lit(1)).alias("n"), F.count("size").alias("sizes"), F.sum("size").alias("total"), F.sum(F.col("size") * F.col("size")).alias("squares")
    )
    own = pairs.groupBy(F.col("account_rk").alias("of_account"), F.col("leg").alias("of_leg")).agg(
        *[F.sum(c).alias(f"all_{c}") for c in ("n", "sizes", "total", "squares")]
    )
    mean = F.try_divide("all_total", "all_sizes")
    spread = F.sqrt(F.greatest(F.try_divide("all_squares", "all_sizes") - mean * mean, F.lit(0.0)))
    same = F.col("account_rk").eqNullSafe(F.col("of_account")) & (F.col("leg") == F.col("of_leg"))
    usual = pairs.join(own, same).select(
        "of_account", "of_leg", F.col("partner").alias("of_partner"), mean.alias("mean"), spread.alias("spread"),
        (-F.log10(F.col("n") / F.col("all_n"))).alias("rarity"),
    )
    scored = legs.join(usual, same & F.col("partner").eqNullSafe(F.col("of_partner")))
    # Sums of equal sizes leave a spread of rounding errors.
    z = F.when(F.col("spread") > 1e-6, F.abs(F.col("size") - F.col("mean")) / F.col("spread"))
    return scored.groupBy(*POSTING_COLUMNS).agg(
        F.coalesce(F.max(z), F.lit(0.0)).alias("amount_z"), F.max(F.abs("rarity")).alias("pair_rarity")
    ).withColumn("score", F.col("amount_z") + F.col("pair_rarity"))
