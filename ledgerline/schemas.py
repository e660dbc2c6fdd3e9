"""Table specifications of the detail, mart and audit layers.

Each spec carries the column types, the primary key, the NOT NULL columns and the
text length limits of the table, and for detail tables the dialect of the extract
that feeds it.  Loads, constraint checks and table creation all read these specs.
"""

from dataclasses import dataclass, field

from pyspark.sql.types import (
    DataType,
    DateType,
    DayTimeIntervalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from ledgerline.functions.money import AMOUNT, MEASURE, RATE


@dataclass(frozen=True)
class TableSpec:
    name: str
    layer: str
    columns: list[tuple[str, DataType]]
    key: list[str] = field(default_factory=list)
    not_null: list[str] = field(default_factory=list)
    max_length: dict[str, int] = field(default_factory=dict)
    # Field delimiter of the extract that feeds the table.
    delimiter: str = ";"
    extract: str | None = None

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(c, t, c not in self.not_null) for c, t in self.columns]
        )

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    def type_of(self, column: str) -> DataType:
        return dict(self.columns)[column]


STR = StringType()
INT = IntegerType()
BIG = LongType()
DATE = DateType()

POSTINGS = TableSpec(
    "postings", "ds",
    [("oper_date", DATE), ("credit_account_rk", BIG), ("debet_account_rk", BIG),
     ("credit_amount", AMOUNT), ("debet_amount", AMOUNT)],
    key=[],
    not_null=["oper_date", "credit_account_rk", "debet_account_rk"],
    extract="ft_posting_f",
)

BALANCES = TableSpec(
    "balances", "ds",
    [("on_date", DATE), ("account_rk", BIG), ("currency_rk", BIG), ("balance_out", AMOUNT)],
    key=["on_date", "account_rk"],
    not_null=["on_date", "account_rk"],
    delimiter=",", extract="ft_balance_f",
)

ACCOUNTS = TableSpec(
    "accounts", "ds",
    [("data_actual_date", DATE), ("data_actual_end_date", DATE), ("account_rk", BIG),
     ("account_number", STR), ("char_type", STR), ("currency_rk", BIG), ("currency_code", STR)],
    key=["data_actual_date", "account_rk"],
    not_null=["data_actual_date", "data_actual_end_date", "account_rk", "account_number",
              "char_type", "currency_rk", "currency_code"],
    max_length={"account_number": 20, "char_type": 1, "currency_code": 3},
    extract="md_account_d",
)

CURRENCIES = TableSpec(
    "currencies", "ds",
    [("currency_rk", BIG), ("data_actual_date", DATE), ("data_actual_end_date", DATE),
     ("currency_code", STR), ("code_iso_char", STR)],
    key=["currency_rk", "data_actual_date"],
    not_null=["currency_rk", "data_actual_date"],
    max_length={"currency_code": 3, "code_iso_char": 3},
    extract="md_currency_d",
)

EXCHANGE_RATES = TableSpec(
    "exchange_rates", "ds",
    [("data_actual_date", DATE), ("data_actual_end_date", DATE), ("currency_rk", BIG),
     ("reduced_cource", RATE), ("code_iso_num", STR)],
    key=["data_actual_date", "currency_rk"],
    not_null=["data_actual_date", "currency_rk"],
    max_length={"code_iso_num": 3},
    extract="md_exchange_rate_d",
)

LEDGER_ACCOUNTS = TableSpec(
    "ledger_accounts", "ds",
    [("ledger_account", INT), ("start_date", DATE), ("end_date", DATE), ("chapter", STR),
     ("chapter_name", STR), ("section_number", INT), ("section_name", STR),
     ("subsection_name", STR), ("ledger1_account", INT), ("ledger1_account_name", STR),
     ("ledger_account_name", STR), ("characteristic", STR), ("is_resident", INT),
     ("is_reserve", INT), ("is_reserved", INT), ("is_loan", INT),
     ("is_reserved_assets", INT), ("is_overdue", INT), ("is_interests", INT),
     ("pair_account", STR), ("is_rub_only", INT), ("min_term", STR),
     ("min_term_measure", STR), ("max_term", STR), ("max_term_measure", STR),
     ("ledger_acc_full_name_translit", STR), ("is_revaluation", STR), ("is_correct", STR)],
    key=["ledger_account", "start_date"],
    not_null=["ledger_account", "start_date"],
    max_length={"chapter": 1, "characteristic": 1, "pair_account": 5},
    extract="md_ledger_account_s",
)

DETAIL_TABLES = [POSTINGS, ACCOUNTS, BALANCES, CURRENCIES, EXCHANGE_RATES, LEDGER_ACCOUNTS]
BY_EXTRACT = {t.extract: t for t in DETAIL_TABLES}

# Declared length limits of the chart's longer text columns; a delivered line that
# exceeds them cannot be stored.  The constraint report covers the short code limits
# in each spec's max_length.
LEDGER_TEXT_LIMITS = {
    "chapter_name": 16, "section_name": 22, "subsection_name": 21,
    "ledger1_account_name": 47, "ledger_account_name": 153, "min_term": 1,
    "min_term_measure": 1, "max_term": 1, "max_term_measure": 1,
    "ledger_acc_full_name_translit": 1, "is_revaluation": 1, "is_correct": 1,
}


def load_length_limits(spec: TableSpec) -> dict[str, int]:
    """All text limits a load enforces for a table."""
    limits = dict(spec.max_length)
    if spec is LEDGER_ACCOUNTS:
        limits.update(LEDGER_TEXT_LIMITS)
    return limits


TURNOVER_MART = TableSpec(
    "account_turnover", "dm",
    [("on_date", DATE), ("account_rk", BIG), ("credit_amount", MEASURE),
     ("credit_amount_rub", MEASURE), ("debet_amount", MEASURE), ("debet_amount_rub", MEASURE)],
    key=["on_date", "account_rk"],
)

BALANCE_MART = TableSpec(
    "account_balance", "dm",
    [("on_date", DATE), ("account_rk", BIG), ("currency_rk", BIG),
     ("balance_out", MEASURE), ("balance_out_rub", MEASURE)],
    key=["on_date", "account_rk"],
)

REPORT_MEASURES = ["balance_in", "turn_deb", "turn_cre", "balance_out"]
REPORT_BUCKETS = ["rub", "val", "total"]

REPORT_MART = TableSpec(
    "f101_report", "dm",
    [("from_date", DATE), ("to_date", DATE), ("chapter", STR), ("ledger_account", STR),
     ("characteristic", STR)]
    + [
        (name, MEASURE)
        for m in REPORT_MEASURES
        for b in REPORT_BUCKETS
        for name in (f"{m}_{b}", f"r_{m}_{b}")
    ],
    key=["from_date", "chapter", "ledger_account", "characteristic"],
)

AUDIT_LOG = TableSpec(
    "data_load_logs", "logs",
    [("start_time", TimestampNTZType()), ("end_time", TimestampNTZType()),
     ("duration", DayTimeIntervalType()), ("table_name", STR), ("message", STR)],
    not_null=["start_time", "end_time", "duration", "table_name"],
)

QUARANTINE = TableSpec(
    "quarantine", "ds",
    [("extract", STR), ("file_name", STR), ("line_no", BIG), ("reason", STR)],
    key=["file_name", "line_no"],
)

ALL_TABLES = DETAIL_TABLES + [TURNOVER_MART, BALANCE_MART, REPORT_MART, AUDIT_LOG, QUARANTINE]
