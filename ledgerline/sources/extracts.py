"""Delivered CSV extracts, held as text lines (file_name, line_no, line).

A delivery is a set of CSV files; line 1 of each file is its header.  The extract a
file feeds is its base name up to the first dot.  Lines are split on the extract's
delimiter (',' for balances, ';' otherwise) after a trailing carriage return is
removed; values are not trimmed and an empty field is null.  Header names bind to
table columns case-insensitively, so a file may carry a subset of the columns in
any order.

Every data line is validated with built-in expressions - field count, strict dates,
integer and decimal syntax, NOT NULL columns, text length limits - and either
parsed into the table's types or sent to quarantine with the first reason found.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, IntegerType, LongType, StringType

from ledgerline.functions.dates import parse_date_text
from ledgerline.schemas import BY_EXTRACT, TableSpec, load_length_limits
from ledgerline.sizing import broadcast_if_small

def extract_of(file_name: Column) -> Column:
    """The extract a file feeds: its base name up to the first dot."""
    return F.regexp_extract(F.element_at(F.split(file_name, "/"), -1), r"^([^.]*)", 1)


def split_lines(lines: DataFrame) -> DataFrame:
    """Lines with their extract, split into fields on the extract's delimiter."""
    text = F.regexp_replace("line", r"\r\z", "")
    ext = extract_of(F.col("file_name"))
    fields = F.when(ext == "ft_balance_f", F.split(text, ",", -1)).otherwise(F.split(text, ";", -1))
    return lines.select("file_name", "line_no", ext.alias("extract"), text.alias("text"), fields.alias("fields"))


def headers(split: DataFrame) -> DataFrame:
    """One row per file: its lower-cased header names."""
    return split.where(F.col("line_no") == 1).select(
        "file_name", F.transform("fields", lambda c: F.lower(c)).alias("header")
    )


def _decimal_pattern(t: DecimalType) -> str:
    whole = t.precision - t.scale
    return rf"^-?[0-9]{{1,{whole}}}(\.[0-9]{{0,{t.scale}}})?\z"


def _column_checks(spec: TableSpec, col: str) -> list[tuple[Column, str]]:
    """(failing condition, reason) pairs for one column, over its text value
    ``_v_<col>``, presence flag ``_has_<col>`` and parsed value ``<col>``."""
    dtype = spec.type_of(col)
    value, typed, present = F.col(f"_v_{col}"), F.col(col), F.col(f"_has_{col}")
    filled = value.isNotNull()
    checks: list[tuple[Column, str]] = []
    if col in spec.not_null:
        checks.append((~present | ~filled, f"{col} is empty"))
    if isinstance(dtype, DateType):
        checks.append((filled & typed.isNull(), f"{col} is not a valid date"))
    elif isinstance(dtype, (IntegerType, LongType)):
        syntax = value.rlike(r"^-?[0-9]+\z")
        checks.append((filled & ~syntax, f"{col} is not an integer"))
        checks.append((filled & syntax & typed.isNull(), f"{col} is out of range"))
    elif isinstance(dtype, DecimalType):
        checks.append((filled & ~value.rlike(_decimal_pattern(dtype)), f"{col} is not a decimal of scale {dtype.scale}"))
    elif isinstance(dtype, StringType):
        limit = load_length_limits(spec).get(col)
        if limit is not None:
            checks.append((filled & (F.char_length(value) > F.lit(limit)), f"{col} is longer than {limit}"))
    return checks


def parse_extract(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """All data lines of one extract: file_name, line_no, ``reason`` (null for a good
    line), the table's columns parsed to their types, and ``_has_<col>`` flags telling
    whether the file's header carries the column.

    Three narrow projections - text values, typed values, reasons - keep every
    expression small enough for whole-stage code generation.
    """
    split = split_lines(lines.where(extract_of(F.col("file_name")) == spec.extract))
    head = broadcast_if_small(headers(split))
    data = split.where(F.col("line_no") > 1).join(head, "file_name", "left")
    names = spec.column_names
    texts = []
    for c in names:
        pos = F.coalesce(F.array_position(F.col("header"), F.lit(c)), F.lit(0)).cast("int")
        raw = F.when(pos > 0, F.try_element_at(F.col("fields"), F.greatest(pos, F.lit(1))))
        texts += [F.nullif(raw, F.lit("")).alias(f"_v_{c}"), (pos > 0).alias(f"_has_{c}")]
    stage1 = data.select(
        "file_name", "line_no",
        (F.size("fields") != F.size(F.coalesce(F.col("header"), F.array()))).alias("_bad_count"),
        *texts,
    )
    typed = []
    for c in names:
        dtype, v = spec.type_of(c), F.col(f"_v_{c}")
        if isinstance(dtype, DateType):
            t = parse_date_text(v)
        elif isinstance(dtype, StringType):
            t = v
        else:
            t = v.try_cast(dtype)
        typed.append(t.cast(dtype).alias(c))
    stage2 = stage1.select("*", *typed)
    reasons = [(F.col("_bad_count"), "field count differs from the header")]
    for c in names:
        reasons += _column_checks(spec, c)
    reason = F.coalesce(*[F.when(cond, F.lit(why)) for cond, why in reasons])
    return stage2.select(
        "file_name", "line_no", reason.alias("reason"), *names, *[f"_has_{c}" for c in names]
    )


def bad_lines(lines: DataFrame, extracts=None) -> DataFrame:
    """Bad data lines of every known extract: (file_name, line_no, reason)."""
    frames = []
    for name, spec in BY_EXTRACT.items():
        if extracts is not None and name not in extracts:
            continue
        frames.append(parse_extract(lines, spec).where(F.col("reason").isNotNull()).select(
            "file_name", "line_no", "reason"
        ))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def delivered_extracts(lines: DataFrame) -> list[str]:
    """Names of the extracts present in a delivery (one small aggregate)."""
    return sorted(r[0] for r in split_lines(lines).select("extract").distinct().collect())


def posting_dates(lines: DataFrame) -> DataFrame:
    """The date text (first field) of every posting data line and its parsed date."""
    split = split_lines(lines).where((F.col("extract") == "ft_posting_f") & (F.col("line_no") > 1))
    text = F.element_at(F.split(F.col("text"), ";", -1), 1)
    return split.select("file_name", "line_no", text.alias("date_text"), parse_date_text(text).alias("oper_date"))
