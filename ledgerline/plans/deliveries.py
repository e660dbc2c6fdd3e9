"""Jobs over the 2018-07-02 delivery of CSV extracts held in ``extract_lines``.

Each load works on a fresh warehouse that starts with the folder's detail tables,
loads the delivered lines into it and returns the resulting table.
"""

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.money import AMOUNT, MEASURE
from ledgerline.operators.version_repair import repaired_versions
from ledgerline.plans import half_year as hy
from ledgerline.plans import jobs
from ledgerline.plans.loads import delivered_rows, load_delivery, load_extract, seed_detail_layer
from ledgerline.schemas import ACCOUNTS, BALANCES, BY_EXTRACT, POSTINGS
from ledgerline.sources.extracts import parse_extract, posting_dates
from ledgerline.sources.tables import LedgerTables

RECONCILE_DAY = dt.date(2018, 6, 30)


def parse_dates(spark: SparkSession, folder: str) -> DataFrame:
    """The date text of every delivered posting line and the date it names."""
    return posting_dates(LedgerTables(spark, folder).extract_lines())


def quarantine_bad_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Validate every delivered data line; write and return the bad ones.  Each
    extract is validated by its own job (run concurrently) and replaces its own
    partition of the quarantine table."""
    wh = hy.warehouse(spark, "quarantine")
    lines = LedgerTables(spark, folder).extract_lines()

    def check(extract: str) -> None:
        bad = parse_extract(lines, BY_EXTRACT[extract]).where(F.col("reason").isNotNull()).select(
            F.lit(extract).alias("extract"), "file_name", "line_no", "reason"
        )
        wh.quarantine.replace_parts(bad, [extract], note=f"quarantine {extract}")

    with ThreadPoolExecutor(max_workers=len(BY_EXTRACT)) as pool:
        list(pool.map(check, sorted(BY_EXTRACT)))
    return wh.quarantine.read().select("file_name", "line_no", "reason")


def _load_one(spark: SparkSession, folder: str, extract: str) -> DataFrame:
    t = LedgerTables(spark, folder)
    spec = BY_EXTRACT[extract]
    wh = hy.warehouse(spark, f"load-{spec.name}")
    seed_detail_layer(wh, t, [spec])
    load_extract(wh, t.extract_lines(), extract)
    return wh.detail(spec).read()


def load_postings_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Reload the posting table from the delivered posting files."""
    return _load_one(spark, folder, "ft_posting_f")


def load_accounts_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the delivered account files into the account dimension."""
    return _load_one(spark, folder, "md_account_d")


def account_version_repair(spark: SparkSession, folder: str) -> DataFrame:
    """The account dimension after the delivery, rewritten with one version a day."""
    loaded = load_accounts_extract(spark, folder)
    table = hy.warehouse(spark, "repair-accounts").detail(ACCOUNTS)
    table.overwrite(repaired_versions(loaded, "account_rk", "data_actual_date", "data_actual_end_date"), note="one version a day")
    return table.read()


def load_balances_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the delivered balance files into the balance snapshot."""
    return _load_one(spark, folder, "ft_balance_f")


def load_currencies_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the delivered currency file, codes kept as text."""
    return _load_one(spark, folder, "md_currency_d")


def load_exchange_rates_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the delivered exchange-rate file."""
    return _load_one(spark, folder, "md_exchange_rate_d")


def load_ledger_accounts_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the delivered chart of accounts, replacing only the columns it carries."""
    return _load_one(spark, folder, "md_ledger_account_s")


def load_detail_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Load the whole delivery into the six detail tables."""
    t = LedgerTables(spark, folder)
    wh = hy.warehouse(spark, "load-delivery")
    seed_detail_layer(wh, t)
    return load_delivery(spark, wh, t.extract_lines())


def balance_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered closing balances of 2018-06-30 against the computed balance mart."""
    t = LedgerTables(spark, folder)
    delivered = delivered_rows(t.extract_lines(), BALANCES).where(
        F.col("on_date") == F.lit(RECONCILE_DAY)
    )
    computed = hy.balance_rows_on(spark, t, [RECONCILE_DAY]).select(
        "account_rk", F.col("balance_out").alias("computed_balance")
    )
    joined = delivered.join(computed, "account_rk", "left")
    return joined.select(
        "account_rk",
        F.col("balance_out").cast(AMOUNT).alias("delivered_balance"),
        F.col("computed_balance").cast(MEASURE),
        (F.col("balance_out").cast(MEASURE) - F.col("computed_balance")).cast("decimal(33,10)").alias("difference"),
    )


def late_posting_recompute(spark: SparkSession, folder: str) -> DataFrame:
    """Take in the delivered postings for past days: rebuild the turnover of each
    affected day and the balances from the earliest affected day on."""
    t = LedgerTables(spark, folder)
    wh = hy.warehouse(spark, "late-postings")
    hy.build_marts(spark, t, wh)
    new = delivered_rows(t.extract_lines(), POSTINGS).select(*POSTINGS.column_names)
    affected = sorted(
        r[0] for r in new.where(F.col("oper_date").between(F.lit(hy.RANGE_START), F.lit(hy.RANGE_END)))
        .select("oper_date").distinct().collect()
    )
    if not affected:
        return wh.balance.read().where(F.col("on_date").between(F.lit(hy.RANGE_START), F.lit(hy.RANGE_END)))
    combined = t.postings().select(*POSTINGS.column_names).unionByName(new)
    jobs.replace_turnover_days(wh, combined, t.balances(), t.exchange_rates(), affected)
    return jobs.write_balances(spark, wh, t.accounts(), affected[0], hy.RANGE_END).unionByName(
        wh.balance.read().where(F.col("on_date").between(F.lit(hy.RANGE_START), F.lit(affected[0] - dt.timedelta(days=1))))
    )
