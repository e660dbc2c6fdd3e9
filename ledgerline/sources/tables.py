"""Reading the detail tables of a ledger folder.

A folder holds one Parquet dataset per table (``<folder>/<name>.parquet``).  Reads
are lazy: Catalyst prunes the columns each job uses and pushes its date filters into
the scan.
"""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass
class LedgerTables:
    spark: SparkSession
    folder: str
    # Per-folder memo of read tables and derived lookups (rate calendars), so a job
    # plans each of them once.
    memo: dict = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        key = ("table", name)
        if key not in self.memo:
            self.memo[key] = self.spark.read.parquet(f"{self.folder.rstrip('/')}/{name}.parquet")
        return self.memo[key]

    def remember(self, key, build):
        """The memoised value for ``key``, built once."""
        if key not in self.memo:
            self.memo[key] = build()
        return self.memo[key]

    def postings(self) -> DataFrame:
        return self.table("postings")

    def balances(self) -> DataFrame:
        return self.table("balances")

    def accounts(self) -> DataFrame:
        return self.table("accounts")

    def currencies(self) -> DataFrame:
        return self.table("currencies")

    def exchange_rates(self) -> DataFrame:
        return self.table("exchange_rates")

    def ledger_accounts(self) -> DataFrame:
        return self.table("ledger_accounts")

    def extract_lines(self) -> DataFrame:
        return self.table("extract_lines")

    def run_log(self) -> DataFrame:
        return self.table("run_log")
