"""Tables made from files without a declaration, and tables that carry theirs.

The declarations of a table - types, NOT NULL columns, text limits, primary key - are kept
as column metadata in the files' own schema, so whoever reads the table finds them.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DecimalType, LongType, StringType, StructField, StructType

from ledgerline.functions.dates import parse_date_text
from ledgerline.plans import half_year as hy
from ledgerline.plans.store import ALL, VersionedTable
from ledgerline.plans.warehouse import Warehouse
from ledgerline.schemas import DETAIL_TABLES, TableSpec, load_length_limits
from ledgerline.sizing import broadcast_if_small
from ledgerline.sources.extracts import headers, split_lines

WHOLE = r"^-?(0|[1-9][0-9]{0,17})"
INFERRED = {"bigint": LongType(), "decimal": DecimalType(28, 10), "date": DateType(), "string": StringType()}


# -- files without a declared table ---------------------------------------------------
def undeclared_rows(lines: DataFrame) -> DataFrame:
    """Data lines as extract and ``cells``, a map from lower-cased header names to values;
    of repeated names the first counts. Lines unlike their header are left out."""
    split = split_lines(lines)
    data = split.where("line_no > 1").join(broadcast_if_small(headers(split)), "file_name")
    names = F.array_distinct("header")
    values = F.transform(names, lambda c: F.nullif(F.element_at("fields", F.array_position("header", c).cast("int")), F.lit("")))
    return data.where(F.size("fields") == F.size("header")).select("extract", F.map_from_arrays(names, values).alias("cells"))


def infer_columns(lines: DataFrame, rows: DataFrame) -> DataFrame:
    """Per extract and column: the narrowest type that fits all its values, how many there
    are (filled), and how many fields are empty. One aggregation over all values."""
    value = F.col("value")
    stats = rows.select("extract", F.explode("cells").alias("column_name", "value")).where(value.isNotNull()).groupBy("extract", "column_name").agg(
        F.count(F.lit(1)).alias("filled"), F.bool_and(value.rlike(WHOLE + r"\z")).alias("bigint"),
        F.bool_and(value.rlike(WHOLE + r"(\.[0-9]{1,10})?\z")).alias("decimal"), F.bool_and(parse_date_text(value).isNotNull()).alias("date"),
    )
    split = split_lines(lines.where("line_no = 1"))
    columns = headers(split).join(split.select("file_name", "extract"), "file_name").select("extract", F.explode("header").alias("column_name")).distinct()
    counts = rows.groupBy("extract").agg(F.count(F.lit(1)).alias("rows"))
    kind = F.coalesce(*[F.when(F.col(k), F.lit(k)) for k in ("bigint", "decimal", "date")], F.lit("string"))
    filled = F.coalesce("filled", F.lit(0))
    return columns.join(stats, ["extract", "column_name"], "left").join(counts, "extract", "left").select(
        "extract", "column_name", kind.alias("column_type"), filled.alias("filled"), (F.coalesce("rows", F.lit(0)) - filled).alias("empty")
    )


def _typed(name: str, kind: str) -> F.Column:
    """A column's values in its type; empty numbers are 0 and empty texts '0'."""
    value = F.try_element_at("cells", F.lit(name))
    if kind == "date":
        return parse_date_text(value).alias(name)
    return F.coalesce(value.cast(INFERRED[kind]), F.lit("0").cast(INFERRED[kind])).alias(name)


def import_undeclared(wh: Warehouse, lines: DataFrame) -> DataFrame:
    """Make one table per extract, under its name, with inferred types; describe them."""
    rows = undeclared_rows(lines)
    found = infer_columns(lines, rows).orderBy("extract", "column_name").collect()
    for extract in sorted({c.extract for c in found}):
        start = dt.datetime.now()
        columns = [(c.column_name, c.column_type) for c in found if c.extract == extract]
        schema = StructType([StructField(name, INFERRED[kind]) for name, kind in columns])
        table = VersionedTable(wh.spark, f"{wh.root}/imported/{extract}", schema)
        table.overwrite(rows.where(F.col("extract") == extract).select(*[_typed(*c) for c in columns]), note="import")
        wh.audit(start, extract, f"Imported with {len(columns)} inferred columns")
    described = [(c.extract, c.column_name, c.column_type, c.filled, 0 if c.column_type == "date" else c.empty) for c in found]
    return wh.spark.createDataFrame(described, "table_name string, column_name string, column_type string, filled long, zero_filled long")


def import_undeclared_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Import the delivered files as if nothing were known of their tables."""
    return import_undeclared(hy.warehouse(spark, "import"), hy.tables(spark, folder).extract_lines())


# -- tables that carry their declarations -----------------------------------------------
def declared_schema(spec: TableSpec, types: dict[str, DataType]) -> StructType:
    limits = load_length_limits(spec)
    fields = []
    for name in spec.column_names:
        said = {"not_null": name in spec.not_null}
        if name in limits:
            said["max_length"] = limits[name]
        if name in spec.key:
            said["key_position"] = spec.key.index(name) + 1
        fields.append(StructField(name, types[name], True, said))
    return StructType(fields)


def stored_schema(table: VersionedTable) -> StructType:
    """The schema that a table's own files declare."""
    return table.spark.read.parquet(*[f"{table.path}/{f}" for f in table.parts()[ALL]]).schema


def fill_declared(wh: Warehouse, spec: TableSpec, rows: DataFrame) -> list[tuple]:
    """Create a table with its declarations if it is absent, then make the distinct ``rows``
    that keep to them its content; the others go to a table of refused rows, with the columns
    they break. Returns each column's declaration as stored, and how many rows break it."""
    start = dt.datetime.now()
    schema = declared_schema(spec, {f.name: f.dataType for f in rows.schema.fields})
    table = VersionedTable(wh.spark, f"{wh.root}/declared/{spec.name}", schema)
    if not table.exists():
        table.overwrite(wh.spark.createDataFrame([], schema), note="created")
    stored = stored_schema(table)
    breaks = []
    for f in stored.fields:
        broken = F.col(f.name).isNull() if f.metadata["not_null"] else F.lit(False)
        if "max_length" in f.metadata:
            broken = broken | F.coalesce(F.char_length(f.name) > f.metadata["max_length"], F.lit(False))
        breaks.append(F.when(broken, F.lit(f.name)))
    checked = rows.select(*stored.names).dropDuplicates().withColumn("broken", F.array_compact(F.array(*breaks)))
    refused = VersionedTable(wh.spark, f"{wh.root}/declared/{spec.name}_refused", checked.schema)
    refused.overwrite(checked.where(F.size("broken") > 0), note="refused")
    good = checked.where(F.size("broken") == 0)
    table.overwrite(good.select(*[F.col(f.name).alias(f.name, metadata=f.metadata) for f in stored.fields]), note="filled")
    counts = {r[0]: r[1] for r in refused.read().select(F.explode("broken").alias("c")).groupBy("c").count().collect()}
    wh.audit(start, spec.name, f"Filled; {refused.read().count()} rows refused")
    return [
        (spec.name, f.name, f.dataType.simpleString(), f.metadata["not_null"], f.metadata.get("max_length"), f.metadata.get("key_position"), counts.get(f.name, 0))
        for f in stored_schema(table).fields
    ]


def constrained_load(spark: SparkSession, folder: str) -> DataFrame:
    """Fill the six detail tables with their declarations in storage, refusing bad rows."""
    wh, t = hy.warehouse(spark, "declared"), hy.tables(spark, folder)
    found = [column for spec in DETAIL_TABLES for column in fill_declared(wh, spec, t.table(spec.name))]
    return spark.createDataFrame(
        found, "table_name string, column_name string, data_type string, not_null boolean, max_length int, key_position int, refused long"
    )
