"""Comparisons of two versions of the same figures, and of marts with what they build on."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.dates import as_date, day_spine, parse_date_text
from ledgerline.functions.money import MEASURE
from ledgerline.operators.postings import POSTING_COLUMNS

TURNOVER, BALANCE = "dm_account_turnover_f", "dm_account_balance_f"


def compare_turnover(files: DataFrame, mart: DataFrame) -> DataFrame:
    """Daily turnover from delivered files (file_*) beside the mart's (mart_*), one row per
    day and account of either; ``matches`` if both have a row and its amounts are equal."""
    key = ["on_date", "account_rk"]
    amounts = [c for c in mart.columns if c not in key]
    sides = [
        df.select(*key, F.lit(True).alias(f"in_{name}"), *[F.col(c).alias(f"{name}_{c}") for c in amounts])
        for name, df in (("file", files), ("mart", mart))
    ]
    equal = F.col("in_file") & F.col("in_mart")
    for c in amounts:
        equal = equal & (F.col(f"file_{c}") == F.col(f"mart_{c}"))
    return sides[0].join(sides[1], key, "full").select(
        *key, *[f"{name}_{c}" for name in ("file", "mart") for c in amounts], F.coalesce(equal, F.lit(False)).alias("matches")
    )


def changed_figures(old: DataFrame, new: DataFrame, key: list[str], measures: list[str]) -> DataFrame:
    """One row per figure that differs between two versions of a report: key, measure,
    old_value, new_value. Null equals null only, in keys too; a missing row has nulls."""
    figures = F.inline(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast(MEASURE).alias("value")) for m in measures]))
    sides = [df.select(F.struct(*key).alias("key"), figures).withColumn("side", F.lit(s)) for s, df in enumerate((old, new))]
    # Grouping takes nulls for equal, which a join would not.
    value = lambda side: F.max(F.when(F.col("side") == side, F.col("value")))
    both = sides[0].union(sides[1]).groupBy("key", "measure").agg(value(0).alias("old_value"), value(1).alias("new_value"))
    return both.where(~F.col("old_value").eqNullSafe(F.col("new_value"))).select("key.*", "measure", "old_value", "new_value")


def changed_values(old: DataFrame, new: DataFrame, key: list[str], columns: list[str]) -> DataFrame:
    """One row per value that ``new`` changes or adds: key_date, key_id, column_name, change
    ('updated' or 'added'), old_value, new_value as text.

    ``key`` names the date and the number of the key. A key that only ``new`` has gives a row
    for every column, nulls included. Where several old rows share a key, the greatest counts.
    """
    sides = [df.select(*key, F.lit(s).alias("side"), F.struct(*columns).alias("row")) for s, df in enumerate((old, new))]
    row = lambda side: F.max(F.when(F.col("side") == side, F.col("row")))
    both = sides[0].union(sides[1]).groupBy(*key).agg(row(0).alias("old"), row(1).alias("new")).where(F.col("new").isNotNull())
    pairs = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"old.{c}").cast("string").alias("old_value"), F.col(f"new.{c}").cast("string").alias("new_value"))
        for c in columns
    ]
    change = F.when(F.col("old").isNull(), "added").otherwise("updated").alias("change")
    values = both.select(F.col(key[0]).alias("key_date"), F.col(key[1]).cast("long").alias("key_id"), change, F.inline(F.array(*pairs)))
    differs = (F.col("change") == "added") | ~F.col("old_value").eqNullSafe(F.col("new_value"))
    return values.where(differs).select("key_date", "key_id", "column_name", "change", "old_value", "new_value")


def _side_by_side(rows: DataFrame, same: list[str], order: list[str]) -> DataFrame:
    """Pair the rows of both sides that agree in ``same``, first with first in ``order``;
    ``file`` or ``posted`` is null for a row without a partner."""
    place = F.row_number().over(Window.partitionBy("side", *same).orderBy(*[F.asc_nulls_first(c) for c in order]))
    of = lambda side: F.max(F.when(F.col("side") == side, F.struct(*POSTING_COLUMNS))).alias(side)
    return rows.withColumn("place", place).groupBy(*same, "place").agg(of("file"), of("posted")).select("file", "posted")


def posting_differences(files: DataFrame, posted: DataFrame) -> DataFrame:
    """Every difference between the postings of delivered files and the posting table.

    Postings with all values on both sides are settled. The rest is paired by date and accounts
    (kind 'amount'), then by accounts and amounts (kind 'date'); what is left is 'not_posted' or
    'not_in_files'. Equal rows of a side count once, and null equals null.
    """
    sides = [df.select(*POSTING_COLUMNS, F.lit(name).alias("side")) for name, df in (("file", files), ("posted", posted))]
    found = sides[0].union(sides[1]).groupBy(*POSTING_COLUMNS).agg(F.min("side").alias("side"), F.max("side").alias("last"))
    unsettled = found.where(F.col("side") == F.col("last")).drop("last")
    accounts, amounts = ["credit_account_rk", "debet_account_rk"], ["credit_amount", "debet_amount"]
    # Two plans read the first pairs.
    first = _side_by_side(unsettled, ["oper_date", *accounts], amounts).checkpoint()
    paired = F.col("file").isNotNull() & F.col("posted").isNotNull()
    alone = first.where(~paired).select(
        F.when(F.col("file").isNotNull(), "file").otherwise("posted").alias("side"), F.coalesce("file", "posted").alias("row")
    ).select("side", "row.*")
    second = _side_by_side(alone, [*accounts, *amounts], ["oper_date"])
    kind = F.when(paired, "date").when(F.col("posted").isNull(), "not_posted").otherwise("not_in_files")
    pairs = first.where(paired).withColumn("kind", F.lit("amount")).union(second.withColumn("kind", kind))
    values = [F.col(f"{side}.{c}").alias(f"{side}_{c.replace('oper_', '')}") for side in ("file", "posted") for c in ("oper_date", *amounts)]
    return pairs.select("kind", *[F.coalesce(f"file.{c}", f"posted.{c}").alias(c) for c in accounts], *values)


def rebuild_days(spark: SparkSession, run_log: DataFrame, lo, hi) -> DataFrame:
    """For each day of [lo, hi] how often the audit log says its turnover and balances were
    computed, when last, and whether they are 'missing', 'stale' or 'current'.

    A run computed the first date in its message. Balances are stale if their day's turnover
    or the balances of the day before are missing or were computed later; the day before
    ``lo`` holds the opening balances and never makes them stale.
    """
    dates = F.regexp_extract_all("message", F.lit(r"(\d{4}-\d{2}-\d{2})"))
    day = F.get(F.filter(F.transform(dates, parse_date_text), lambda d: d.isNotNull()), F.lit(0))
    runs = run_log.where(F.col("table_name").isin(TURNOVER, BALANCE)).distinct().select("table_name", "end_time", day.alias("on_date"))
    of = lambda table: F.when(F.col("table_name") == table, F.col("end_time"))
    done = runs.groupBy("on_date").agg(
        F.count(of(TURNOVER)).alias("turnover_runs"), F.max(of(TURNOVER)).alias("turnover_end"),
        F.count(of(BALANCE)).alias("balance_runs"), F.max(of(BALANCE)).alias("balance_end"),
    )
    before = done.select(F.date_add("on_date", 1).alias("on_date"), F.col("balance_end").alias("before_end"))
    days = day_spine(spark, lo, hi).join(done, "on_date", "left").join(before, "on_date", "left")
    ended = F.col("balance_end")
    older = lambda c: F.col(c).isNull() | (F.col(c) > ended)
    stale = older("turnover_end") | ((F.col("on_date") > F.lit(as_date(lo))) & older("before_end"))
    return days.select(
        "on_date", F.coalesce("turnover_runs", F.lit(0)).alias("turnover_runs"), "turnover_end",
        F.when(F.col("turnover_end").isNull(), "missing").otherwise("current").alias("turnover_state"),
        F.coalesce("balance_runs", F.lit(0)).alias("balance_runs"), "balance_end",
        F.when(ended.isNull(), "missing").when(stale, "stale").otherwise("current").alias("balance_state"),
    )
