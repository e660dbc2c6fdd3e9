"""CSV files: reading delivered extracts, exporting tables, zero-filling an export.

Writes use a header, ',' between fields, an empty field for null, RFC 4180 quoting
(a field holding the delimiter or a quote is quoted, quotes doubled) and no
trimming.  Every value is written as text first: decimals as plain digits (no
exponent, no float rounding), dates as yyyy-MM-dd.  Reads take every field as text
and cast it by column name, since an explicit schema would bind by position.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, StringType, StructType

from ledgerline.functions.dates import parse_date_text
from ledgerline.schemas import TableSpec

WRITE_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def as_text(df: DataFrame) -> DataFrame:
    """Every column as text: plain decimal digits, ISO dates."""
    return df.select(*[F.col(f.name).cast("string").alias(f.name) for f in df.schema.fields])


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    as_text(df).write.mode(mode).options(**WRITE_OPTIONS).csv(path)


def read_csv_text(spark: SparkSession, path: str, sep: str = ",", encoding: str = "UTF-8") -> DataFrame:
    """A headed CSV folder with every field as text; empty fields are null."""
    return (
        spark.read.option("header", "true").option("sep", sep).option("quote", '"')
        .option("escape", '"').option("encoding", encoding)
        .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
        .option("inferSchema", "false").csv(path)
    )


def cast_by_name(text: DataFrame, schema: StructType) -> DataFrame:
    """Bind text columns to a schema by name (case-insensitive) and cast them."""
    by_lower = {c.lower(): c for c in text.columns}
    cols = []
    for f in schema.fields:
        src = by_lower.get(f.name.lower())
        if src is None:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif isinstance(f.dataType, DateType):
            cols.append(parse_date_text(F.col(f"`{src}`")).alias(f.name))
        else:
            cols.append(F.col(f"`{src}`").cast(f.dataType).alias(f.name))
    return text.select(*cols)


def read_csv_typed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return cast_by_name(read_csv_text(spark, path), schema)


def read_extract_csv(spark: SparkSession, path: str, spec: TableSpec, encoding: str = "UTF-8") -> DataFrame:
    """An extract file in its own dialect and encoding, bound to the table by
    lower-cased header names; codes stay text (leading zeros kept)."""
    if encoding.upper().replace("_", "-") not in ("UTF-8", "UTF8"):
        # Spark accepts single-byte Java charsets such as windows-1252 only with this
        # setting on.
        spark.conf.set("spark.sql.legacy.javaCharsets", "true")
    text = read_csv_text(spark, path, sep=spec.delimiter, encoding=encoding)
    text = text.toDF(*[c.strip("\r").lower() for c in text.columns])
    stripped = text.select(*[F.regexp_replace(F.col(f"`{c}`"), r"\r\z", "").alias(c) for c in text.columns])
    return cast_by_name(stripped, spec.schema)


def zero_fill(text: DataFrame, schema: StructType) -> DataFrame:
    """Empty number fields become 0 and empty text fields '0'; dates stay empty."""
    by_lower = {c.lower(): c for c in text.columns}
    out = []
    for f in schema.fields:
        c = F.col(f"`{by_lower[f.name.lower()]}`")
        if isinstance(f.dataType, (DecimalType, StringType)) or f.dataType.typeName() in ("integer", "long"):
            out.append(F.coalesce(c, F.lit("0")).alias(f.name))
        else:
            out.append(c.alias(f.name))
    return text.select(*out)
