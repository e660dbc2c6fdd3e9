"""Reading and loading folders of CSV files. All files are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from compare import data_dir
from ledgerline.plans.loads import load_delivery, load_folder, seed_detail_layer
from ledgerline.plans.warehouse import Warehouse
from ledgerline.sources.delivery_folder import read_lines
from ledgerline.sources.tables import LedgerTables

POSTINGS = """OPER_DATE;CREDIT_ACCOUNT_RK;DEBET_ACCOUNT_RK;CREDIT_AMOUNT;DEBET_AMOUNT
27.06.2018;1;2;100.50;100.5
31.06.2018;1;2;1;1
28.06.2018;3;4;5;
"""
MORE_POSTINGS = """OPER_DATE;CREDIT_ACCOUNT_RK;DEBET_ACCOUNT_RK;CREDIT_AMOUNT;DEBET_AMOUNT
27.06.2018;1;2;100.5;100.50
29.06.2018;1;2;7;7"""
CURRENCIES = "CURRENCY_RK;DATA_ACTUAL_DATE;DATA_ACTUAL_END_DATE;CURRENCY_CODE;CODE_ISO_CHAR\r\n9001;2018-01-01;;008;é€\r\n9001;2018-01-01;;036;A\r\n"


def write(folder, files):
    for name, content in files.items():
        path = folder / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)


def test_lines_are_numbered_across_blocks_of_a_file(spark, tmp_path):
    """A file that several tasks read, and names that paths escape."""
    long = [f"{i};{'x' * (i % 97)}" for i in range(20_000)]
    write(tmp_path, {"a/long.csv": "\n".join(long).encode(), "b c+d%/é.1.csv": b"one\rstill one\r\n\n\nfour", "b c+d%/none.csv": b""})
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100000")
    try:
        lines = read_lines(spark, str(tmp_path))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert lines.rdd.getNumPartitions() > 5
    got = {(r.file_name, r.line_no): r.line for r in lines.collect()}
    wanted = {("a/long.csv", i + 1): x for i, x in enumerate(long)}
    wanted |= {("b c+d%/é.1.csv", i + 1): x for i, x in enumerate(["one\rstill one\r", "", "", "four"])}
    assert got == wanted


def test_a_folder_loads_like_its_lines(spark, tmp_path):
    write(tmp_path / "in", {
        "d/ft_posting_f.001.csv": POSTINGS.encode(), "d/ft_posting_f.002.csv": MORE_POSTINGS.encode(),
        "d/md_currency_d.csv": CURRENCIES.encode("windows-1252"),
    })
    warehouses = []
    for name in ("files", "lines"):
        wh = Warehouse(spark, str(tmp_path / name))
        seed_detail_layer(wh, LedgerTables(spark, data_dir()))
        warehouses.append(wh)
    encodings = {"md_currency_d": "windows-1252"}
    got = {r.file_name: (r.table_name, r.data_lines, r.loaded_rows, r.quarantined_rows) for r in load_folder(warehouses[0], str(tmp_path / "in"), encodings).collect()}
    assert got == {
        "d/ft_posting_f.001.csv": ("ft_posting_f", 3, 2, 1),
        "d/ft_posting_f.002.csv": ("ft_posting_f", 2, 1, 0),
        "d/md_currency_d.csv": ("md_currency_d", 2, 1, 0),
    }
    tables = {r.table_name: (r.loaded_rows, r.quarantined_rows) for r in load_delivery(spark, warehouses[1], read_lines(spark, str(tmp_path / "in"), encodings)).collect()}
    assert tables["postings"] == (3, 1) and tables["currencies"] == (1, 0) and tables["accounts"] == (0, 0)
    assert warehouses[0].audit_rows().count() == 2


def test_characters_of_an_encoding_arrive(spark, tmp_path):
    write(tmp_path, {"md_currency_d.csv": CURRENCIES.encode("windows-1252"), "ft_balance_f.csv": "é€".encode()})
    lines = read_lines(spark, str(tmp_path), {"md_currency_d": "windows-1252"})
    assert lines.where(F.col("line").contains("é€")).count() == 2


def test_unknown_extracts_are_refused(spark, tmp_path):
    write(tmp_path / "in", {"other.csv": b"A;B\n1;2"})
    with pytest.raises(ValueError, match="unknown extracts"):
        load_folder(Warehouse(spark, str(tmp_path / "wh")), str(tmp_path / "in"), {})
