"""Data-quality checks on the detail layer.

Checks that compare large fact tables with the account dimension first reduce the
facts to distinct keys (partial aggregation absorbs hot accounts), find the bad keys
there, and only then pick the matching fact rows with a join against the - usually
small and size-checked - set of bad keys.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.dates import as_date
from ledgerline.functions.ledger import ROUBLE_CODES, ledger_prefix
from ledgerline.operators.dimensions import ACCOUNT_COLUMNS, resolve_versions, resolve_versions_of
from ledgerline.operators.postings import POSTING_COLUMNS, distinct_postings, posting_legs
from ledgerline.schemas import DETAIL_TABLES, TableSpec
from ledgerline.sizing import broadcast_if_small


def known_accounts(accounts: DataFrame) -> DataFrame:
    return accounts.select("account_rk").distinct()


def rows_with_keys(facts: DataFrame, keys: DataFrame, col: str) -> DataFrame:
    """Rows of ``facts`` whose ``col`` is among ``keys`` (one column, named col)."""
    return facts.join(broadcast_if_small(keys), col, "left_semi")


def orphan_postings(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Distinct posting legs whose account is unknown to the dimension."""
    legs = posting_legs(distinct_postings(postings), keep_posting=True)
    leg_keys = legs.select("account_rk").distinct()
    orphan_keys = leg_keys.join(known_accounts(accounts), "account_rk", "left_anti")
    return rows_with_keys(legs, orphan_keys, "account_rk").select(*POSTING_COLUMNS, "leg")


def orphan_balances(balances: DataFrame, accounts: DataFrame) -> DataFrame:
    """Distinct snapshot rows of accounts the dimension does not know."""
    return balances.dropDuplicates().join(known_accounts(accounts), "account_rk", "left_anti").select(
        "on_date", "account_rk", "currency_rk", "balance_out"
    )


def duplicate_postings(postings: DataFrame) -> DataFrame:
    """Postings that occur more than once, with their number of copies (nulls equal)."""
    return (
        postings.select(*POSTING_COLUMNS)
        .groupBy(*POSTING_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def currency_mismatch(accounts: DataFrame, balances: DataFrame) -> DataFrame:
    """Accounts whose snapshot currency differs from the dimension's; a null snapshot
    currency counts as different."""
    acc = accounts.select("account_rk", F.col("currency_rk").alias("account_currency_rk")).distinct()
    snap = balances.dropDuplicates().select(
        "account_rk", F.col("currency_rk").alias("snapshot_currency_rk")
    )
    joined = acc.join(snap, "account_rk")
    return joined.where(
        ~F.col("account_currency_rk").eqNullSafe(F.col("snapshot_currency_rk"))
    ).distinct()


def posting_versions(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Distinct postings with the version of both leg accounts valid on the date."""
    return resolve_versions_of(
        distinct_postings(postings), accounts,
        [("debet_account_rk", "d_"), ("credit_account_rk", "c_")], "oper_date",
    )


def unbalanced_postings(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Postings between two accounts of one currency whose amounts differ or are
    missing; a leg without a valid version leaves the posting unchecked."""
    p = posting_versions(postings, accounts)
    same = F.col("d_currency_rk").isNotNull() & (F.col("d_currency_rk") == F.col("c_currency_rk"))
    differ = F.coalesce(F.col("credit_amount") != F.col("debet_amount"), F.lit(True))
    return p.where(same & differ).select(*POSTING_COLUMNS, F.col("d_currency_rk").alias("currency_rk"))


def posting_outside_validity(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Legs on known accounts with no version valid on the posting date."""
    legs = posting_legs(distinct_postings(postings), keep_posting=True)
    r = resolve_versions(legs, accounts, "account_rk", "oper_date", "v_")
    return r.where(F.col("v_known") & ~F.col("v_valid")).select(*POSTING_COLUMNS, "leg", "account_rk")


def account_number_check(accounts: DataFrame, ledger_accounts: DataFrame) -> DataFrame:
    """Account numbers failing a check: length 20, digits only, a known ledger prefix,
    and a currency part (characters 6-8) equal to the currency code, 810 and 643
    being the same rouble.  No trimming."""
    acc = accounts.select("account_rk", "account_number", "currency_code").distinct()
    led = broadcast_if_small(
        ledger_accounts.select(F.col("ledger_account").cast("string").alias("_key")).distinct()
    )
    joined = acc.join(led, ledger_prefix(acc["account_number"]) == led["_key"], "left")

    def rouble_norm(c):
        return F.when(c.isin(*ROUBLE_CODES), F.lit(ROUBLE_CODES[0])).otherwise(c)

    checks = joined.select(
        "account_rk",
        "account_number",
        "currency_code",
        (F.char_length("account_number") != 20).alias("bad_length"),
        F.col("account_number").rlike("[^0-9]").alias("non_digit"),
        F.col("_key").isNull().alias("unknown_ledger"),
        (
            ~rouble_norm(F.substring("account_number", 6, 3)).eqNullSafe(rouble_norm(F.col("currency_code")))
        ).alias("currency_mismatch"),
    )
    return checks.where(
        F.col("bad_length") | F.col("non_digit") | F.col("unknown_ledger") | F.col("currency_mismatch")
    )


def ledger_type_mismatch(accounts: DataFrame, ledger_accounts: DataFrame) -> DataFrame:
    """Accounts typed differently from their ledger account's characteristic,
    compared exactly (a Latin 'A' is not the Cyrillic one)."""
    acc = accounts.select("account_rk", "account_number", "char_type").distinct()
    led = broadcast_if_small(
        ledger_accounts.where(F.col("characteristic").isNotNull())
        .select("ledger_account", "characteristic", F.col("ledger_account").cast("string").alias("_key"))
        .distinct()
    )
    joined = acc.join(led, ledger_prefix(acc["account_number"]) == led["_key"], "inner")
    return joined.where(F.col("char_type") != F.col("characteristic")).select(
        "account_rk", "account_number", "char_type", "ledger_account", "characteristic"
    )


def account_version_conflicts(accounts: DataFrame) -> DataFrame:
    """Accounts with several distinct version rows: how many, whether they disagree
    on (currency, type), and whether two of them cover a common day."""
    rows = accounts.select(*ACCOUNT_COLUMNS).dropDuplicates()
    w = Window.partitionBy("account_rk").orderBy("data_actual_date", "data_actual_end_date")
    # A row overlaps an earlier-starting one when it starts before the latest end
    # seen so far (rows ordered by start).
    # A row that ends before it starts covers no day and overlaps nothing.
    covers = F.col("data_actual_date") <= F.col("data_actual_end_date")
    ends = F.when(covers, F.col("data_actual_end_date"))
    prev_end = F.max(ends).over(w.rowsBetween(Window.unboundedPreceding, -1))
    flagged = rows.withColumn("_overlap", F.coalesce(covers & (F.col("data_actual_date") <= prev_end), F.lit(False)))
    return (
        flagged.groupBy("account_rk")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            (F.count_distinct(F.struct("currency_rk", "char_type")) > 1).alias("conflicting"),
            F.max("_overlap").alias("overlapping"),
        )
        .where(F.col("versions") >= 2)
    )


def rate_overlaps(rates: DataFrame) -> DataFrame:
    """Currencies with two distinct rate rows covering a common day: the number of
    overlapping unordered pairs and the first day covered twice.

    Pairs are counted without listing them: of the n(n-1)/2 pairs of a currency's
    closed intervals, exactly those with one interval ending before the other
    starts are disjoint, and for each interval the number of intervals ending
    before its start is a running count over the sorted start and end events. The first day
    covered twice is the first start with another interval still in force.
    """
    rows = rates.dropDuplicates().where(
        F.col("data_actual_end_date").isNotNull()
        & (F.col("data_actual_date") <= F.col("data_actual_end_date"))
    )
    starts = rows.select("currency_rk", F.col("data_actual_date").alias("day"), F.lit(1).alias("kind"))
    ends = rows.select("currency_rk", F.col("data_actual_end_date").alias("day"), F.lit(0).alias("kind"))
    # Ends sort before starts of a later day only; an end on the same day as a start
    # does not separate the two intervals, so starts come first within a day.
    events = starts.unionByName(ends)
    w = Window.partitionBy("currency_rk").orderBy("day", F.desc("kind")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    started = events.select("*", F.sum(1 - F.col("kind")).over(w).alias("ended"), F.sum("kind").over(w).alias("started")).where("kind = 1")
    in_force = F.col("started") - F.col("ended")
    found = started.groupBy("currency_rk").agg(
        F.count(F.lit(1)).alias("n"), F.sum("ended").alias("disjoint"), F.min(F.when(in_force > 1, F.col("day"))).alias("first_day")
    )
    pairs = (F.col("n") * (F.col("n") - 1) / 2 - F.col("disjoint")).cast("long")
    return found.select("currency_rk", pairs.alias("pairs"), "first_day").where("pairs > 0")


def rate_gaps(rates: DataFrame, lo, hi) -> DataFrame:
    """Maximal runs of days in [lo, hi] on which a rated currency has no version in
    force (a version with a null rate still covers; a null end covers nothing)."""
    lo, hi = as_date(lo), as_date(hi)
    versions = rates.dropDuplicates()
    rated = versions.select("currency_rk").distinct()
    spine = rated.select("currency_rk", F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("day"))
    covered = versions.where(F.col("data_actual_end_date").isNotNull()).select(
        "currency_rk",
        F.greatest("data_actual_date", F.lit(lo)).alias("s"),
        F.least("data_actual_end_date", F.lit(hi)).alias("e"),
    ).where("s <= e").select("currency_rk", F.explode(F.sequence("s", "e")).alias("day")).distinct()
    gaps = spine.join(covered, ["currency_rk", "day"], "left_anti")
    w = Window.partitionBy("currency_rk").orderBy("day")
    runs = gaps.withColumn("_run", F.date_sub("day", F.row_number().over(w).cast("int")))
    return runs.groupBy("currency_rk", "_run").agg(
        F.min("day").alias("gap_from"), F.max("day").alias("gap_to"), F.count(F.lit(1)).cast("int").alias("days")
    ).drop("_run")


def constraint_violations(tables: dict[str, DataFrame], specs: list[TableSpec] = DETAIL_TABLES) -> DataFrame:
    """Violations of NOT NULL, text length and primary key constraints, one row per
    table and constraint, zeros included.  Key violations count the distinct rows
    whose key is shared with a different row."""
    frames = []
    for spec in specs:
        df = tables[spec.name]
        checks = [(f"not_null:{c}", F.count_if(F.col(c).isNull())) for c in spec.not_null]
        checks += [
            (f"max_length:{c}", F.count_if(F.char_length(F.col(c)) > F.lit(n)))
            for c, n in spec.max_length.items()
        ]
        if checks:
            agg = df.agg(*[e.alias(f"c{i}") for i, (_, e) in enumerate(checks)])
            pairs = F.array(
                *[
                    F.struct(F.lit(name).alias("constraint_name"), F.col(f"c{i}").alias("violations"))
                    for i, (name, _) in enumerate(checks)
                ]
            )
            frames.append(agg.select(F.lit(spec.name).alias("table_name"), F.inline(pairs)))
        if spec.key:
            keyed = df.select(*spec.column_names).dropDuplicates().groupBy(*spec.key).agg(
                F.count(F.lit(1)).alias("n")
            )
            frames.append(
                keyed.agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias("violations"))
                .select(
                    F.lit(spec.name).alias("table_name"),
                    F.lit("primary_key").alias("constraint_name"),
                    F.col("violations").cast("long"),
                )
            )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
