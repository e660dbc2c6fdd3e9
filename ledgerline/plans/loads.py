"""Loading a delivery of CSV extracts into the detail tables.

Postings are reloaded (the table becomes exactly the delivered postings); the five
keyed tables are upserted.  Bad lines go to the quarantine table, one partition per
extract, so rerunning a delivery replaces rather than repeats them.  Each load
appends an audit row with its batch row count.
"""

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.upsert import last_line_wins, merge
from ledgerline.plans.warehouse import Warehouse
from ledgerline.schemas import BY_EXTRACT, DETAIL_TABLES, LEDGER_ACCOUNTS, TableSpec
from ledgerline.sources.delivery_folder import read_lines
from ledgerline.sources.extracts import delivered_extracts, extract_of, parse_extract
from ledgerline.session import checkpoint_root
from ledgerline.sources.tables import LedgerTables

LINE_ORDER = ["file_name", "line_no"]
FILE_COUNTS = ["data_lines", "loaded_rows", "quarantined_rows"]


def seed_detail_layer(wh: Warehouse, tables: LedgerTables, specs=DETAIL_TABLES) -> None:
    """Give an empty warehouse the current detail tables of a folder: each table's
    first version is the folder's own Parquet data, adopted without a copy."""
    for spec in specs:
        table = wh.detail(spec)
        if not table.exists():
            table.adopt(f"{tables.folder.rstrip('/')}/{spec.name}.parquet", note="initial version")


def batch_rows(parsed: DataFrame, spec: TableSpec) -> DataFrame:
    """Good lines of a parsed extract reduced to the rows a load writes: the first of equal
    postings, or for keyed tables the winning line per key.  Each has its file_name and
    line_no."""
    good = parsed.where(F.col("reason").isNull())
    if not spec.key:
        first = good.groupBy(*spec.column_names).agg(F.min(F.struct(*LINE_ORDER)).alias("_first"))
        return first.select(*spec.column_names, "_first.*")
    flags = [f"_has_{c}" for c in spec.column_names]
    return last_line_wins(good.select(*spec.column_names, *flags, *LINE_ORDER), spec.key, spec.column_names, LINE_ORDER)


def delivered_rows(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """The rows that a load of one extract would write, without loading them."""
    checkpoint_root(lines.sparkSession)
    return batch_rows(parse_extract(lines, spec).checkpoint(), spec)


def merged_table(target: DataFrame, batch: DataFrame, spec: TableSpec) -> DataFrame:
    """The table after the load: the batch itself for a reload, else the upsert."""
    if not spec.key:
        return batch
    return merge(target, batch, spec.key, spec.column_names, partial=spec is LEDGER_ACCOUNTS)


def file_counts(parsed: DataFrame, batch: DataFrame) -> DataFrame:
    """Per file of an extract: data_lines, loaded_rows that the load keeps, quarantined_rows."""
    read = parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("data_lines"), F.count("reason").alias("quarantined_rows")
    )
    kept = batch.groupBy("file_name").agg(F.count(F.lit(1)).alias("kept"))
    return read.join(kept, "file_name", "left").select(
        "file_name", "data_lines", F.coalesce("kept", F.lit(0)).alias("loaded_rows"), "quarantined_rows"
    )


def load_extract(wh: Warehouse, lines: DataFrame, extract: str) -> DataFrame:
    """Load one extract of a delivery; returns the counts of its files."""
    if extract not in BY_EXTRACT:
        raise ValueError(f"unknown extract {extract!r}")
    spec = BY_EXTRACT[extract]
    start = dt.datetime.now()
    # Parsed once and checkpointed: the quarantine, the batch and their counts all
    # read the same materialised lines.
    checkpoint_root(wh.spark)
    parsed = parse_extract(lines, spec).checkpoint()
    bad = parsed.where(F.col("reason").isNotNull()).select(
        F.lit(extract).alias("extract"), "file_name", "line_no", "reason"
    )
    wh.quarantine.replace_parts(bad, [extract], note=f"quarantine {extract}")
    table = wh.detail(spec)
    batch = batch_rows(parsed, spec)
    staged = table.stage(merged_table(table.read(), batch, spec))
    files = file_counts(parsed, batch).checkpoint()
    loaded, quarantined = _totals(files)
    table.commit_staged(staged, note=f"load {extract}")
    wh.audit(start, extract, f"{loaded} rows loaded into {spec.name}, {quarantined} lines quarantined")
    return files


def _totals(files: DataFrame) -> tuple[int, int]:
    """Loaded rows and quarantined lines of all files."""
    return tuple(files.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in ("loaded_rows", "quarantined_rows")]).first())


def load_extracts(wh: Warehouse, lines: DataFrame, parallel: int = 6) -> dict[str, DataFrame]:
    """Load every extract present in a delivery; extracts absent from it leave their
    tables unchanged.  Returns the counts of each extract's files."""
    present = delivered_extracts(lines)
    unknown = [e for e in present if e not in BY_EXTRACT]
    if unknown:
        raise ValueError(f"unknown extracts in delivery: {unknown}")
    todo = [s.extract for s in DETAIL_TABLES if s.extract in present]
    # The loads touch different tables, so they run as concurrent Spark jobs from
    # driver threads; shared tables (quarantine, audit log) commit under a lock.
    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(todo)))) as pool:
        return dict(zip(todo, pool.map(lambda e: load_extract(wh, lines, e), todo)))


def load_delivery(spark: SparkSession, wh: Warehouse, lines: DataFrame) -> DataFrame:
    """Load a delivery; one row per table with its counts, zeros if not delivered."""
    found = {extract: _totals(files) for extract, files in load_extracts(wh, lines).items()}
    rows = [(s.name, *found.get(s.extract, (0, 0))) for s in DETAIL_TABLES]
    return spark.createDataFrame(rows, "table_name string, loaded_rows long, quarantined_rows long")


def load_folder(wh: Warehouse, folder: str, encodings: dict[str, str]) -> DataFrame:
    """Load the CSV files of a folder as one delivery; one row per file with its counts,
    in which only the file that a row was kept from has it."""
    lines = read_lines(wh.spark, folder, encodings)
    loaded = load_extracts(wh, lines)
    counts = reduce(DataFrame.unionByName, loaded.values()) if loaded else None
    files = lines.where("line_no = 1").select("file_name", extract_of(F.col("file_name")).alias("table_name"))
    if counts is None:
        return files.select("*", *[F.lit(0).cast("long").alias(c) for c in FILE_COUNTS])
    return files.join(counts, "file_name", "left").select(
        "file_name", "table_name", *[F.coalesce(c, F.lit(0)).alias(c) for c in FILE_COUNTS]
    )
