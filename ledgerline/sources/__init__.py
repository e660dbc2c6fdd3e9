"""Sources and sinks: detail tables, raw CSV deliveries, CSV files and JDBC."""

from ledgerline.sources.tables import LedgerTables

__all__ = ["LedgerTables"]
