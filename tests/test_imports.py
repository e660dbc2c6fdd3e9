"""Types inferred from values, and declarations kept with the tables. Rows are made up."""

import datetime as dt
from dataclasses import replace
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerline.plans.imports import fill_declared, import_undeclared, stored_schema
from ledgerline.plans.store import VersionedTable
from ledgerline.plans.warehouse import Warehouse
from ledgerline.schemas import CURRENCIES

FILES = {
    "in/some.1.csv": ["ID;Code;Amount;Day;Name;Empty;Big\r", "1;008;1;01.02.2018;x;;9\r", "-0;10;2.50;2018-02-03;;;1234567890123456789\r", "2;3"],
    "in/some.2.csv": ["name;id", "y;7", ";"],
    "in/ft_balance_f.csv": ["a,b", "1;2,31.02.2018"],
    "in/bare.csv": ["only;header"],
}


def lines(spark):
    rows = [(name, i + 1, line) for name, content in FILES.items() for i, line in enumerate(content)]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def test_types_follow_all_values(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    got = {(r.table_name, r.column_name): (r.column_type, r.filled, r.zero_filled) for r in import_undeclared(wh, lines(spark)).collect()}
    assert got == {
        ("some", "id"): ("bigint", 3, 1), ("some", "code"): ("string", 2, 2), ("some", "amount"): ("decimal", 2, 2),
        ("some", "day"): ("date", 2, 0), ("some", "name"): ("string", 2, 2), ("some", "empty"): ("string", 0, 4), ("some", "big"): ("string", 2, 2),
        ("ft_balance_f", "a"): ("string", 1, 0), ("ft_balance_f", "b"): ("string", 1, 0),
        ("bare", "only"): ("string", 0, 0), ("bare", "header"): ("string", 0, 0),
    }
    (folder,) = (tmp_path / "imported" / "some" / "data").iterdir()
    rows = {(r.id, r.code, r.amount, r.day, r.name, r.empty) for r in spark.read.parquet(str(folder)).collect()}
    assert rows == {
        (1, "008", Decimal(1), dt.date(2018, 2, 1), "x", "0"), (0, "10", Decimal("2.5"), dt.date(2018, 2, 3), "0", "0"),
        (7, "0", Decimal(0), None, "y", "0"), (0, "0", Decimal(0), None, "0", "0"),
    }


def test_declarations_are_stored_and_a_second_run_changes_nothing(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    day = dt.date(2018, 1, 1)
    rows = [(1, day, None, "008", "ALL"), (1, day, None, "008", "ALL"), (2, None, None, "0360", "AUD"), (None, day, None, "051", "ARMD"), (3, day, day, None, None)]
    given = spark.createDataFrame(rows, replace(CURRENCIES, not_null=[]).schema)
    first = fill_declared(wh, CURRENCIES, given)
    assert first == [
        ("currencies", "currency_rk", "bigint", True, None, 1, 1), ("currencies", "data_actual_date", "date", True, None, 2, 1),
        ("currencies", "data_actual_end_date", "date", False, None, None, 0), ("currencies", "currency_code", "string", False, 3, None, 1),
        ("currencies", "code_iso_char", "string", False, 3, None, 1),
    ]
    table = VersionedTable(spark, f"{wh.root}/declared/currencies", CURRENCIES.schema)
    refused = VersionedTable(spark, f"{wh.root}/declared/currencies_refused", given.withColumn("broken", F.array(F.lit(""))).schema)
    before = [sorted(map(str, t.read().collect())) for t in (table, refused)]
    assert list(map(len, before)) == [2, 2]
    assert fill_declared(wh, CURRENCIES, given) == first
    assert [sorted(map(str, t.read().collect())) for t in (table, refused)] == before
    assert stored_schema(table)["currency_code"].metadata == {"not_null": False, "max_length": 3}
