"""The warehouse: detail, mart and audit tables under one root folder."""

import datetime as dt
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators.audit import audit_rows
from ledgerline.plans.store import VersionedTable
from ledgerline.schemas import (
    AUDIT_LOG,
    BALANCE_MART,
    BY_EXTRACT,
    QUARANTINE,
    REPORT_MART,
    TURNOVER_MART,
    TableSpec,
)


class Warehouse:
    """Tables of the three layers: ``ds`` detail, ``dm`` marts, ``logs`` audit."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # An account's days stay together, as they are computed. They need no further shuffle, and
        # a balance that stays the same for days packs well.
        self.turnover = VersionedTable(spark, f"{self.root}/dm/account_turnover", TURNOVER_MART.schema, "on_date", apart=False)
        self.balance = VersionedTable(spark, f"{self.root}/dm/account_balance", BALANCE_MART.schema, "on_date", apart=False)
        self.report = VersionedTable(spark, f"{self.root}/dm/f101_report", REPORT_MART.schema, "from_date")
        self.audit_log = VersionedTable(spark, f"{self.root}/logs/data_load_logs", AUDIT_LOG.schema)
        self.quarantine = VersionedTable(spark, f"{self.root}/ds/quarantine", QUARANTINE.schema, "extract")

    def detail(self, spec: TableSpec) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/ds/{spec.name}", spec.schema)

    def detail_for_extract(self, extract: str) -> VersionedTable:
        if extract not in BY_EXTRACT:
            raise ValueError(f"unknown extract {extract!r}")
        return self.detail(BY_EXTRACT[extract])

    def table(self, name: str, spec: TableSpec, partition: str | None = None) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/{spec.layer}/{name}", spec.schema, partition)

    def audit(self, start: dt.datetime, table_name: str, message: str) -> None:
        end = dt.datetime.now()
        self.audit_log.append(audit_rows(self.spark, start, end, table_name, message), message)

    def audit_many(self, start: dt.datetime, table_name: str, messages: list[str]) -> None:
        """Several audit rows of one finished step, appended together."""
        end = dt.datetime.now()
        rows = [(start, end, end - start, table_name, m) for m in messages]
        self.audit_log.append(self.spark.createDataFrame(rows, AUDIT_LOG.schema), f"{len(rows)} rows")

    @contextmanager
    def step(self, table_name: str, message: str):
        """Time a step and append its audit row when it finishes.  A failing step
        writes no audit row and the failure propagates, so later steps do not run."""
        start = dt.datetime.now()
        yield
        self.audit(start, table_name, message)

    def audit_rows(self) -> DataFrame:
        return self.audit_log.read()
