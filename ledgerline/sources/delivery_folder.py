"""Reading a folder of delivered CSV files as numbered lines (file_name, line_no, line).

Spark cuts large files into blocks that different tasks read, so no task knows how many
lines come before its own. Lines are numbered inside their block as they are read; the
line counts of a file's earlier blocks are added afterwards. A file is never read by one
task alone, however large it is.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.session import checkpoint_root
from ledgerline.sizing import broadcast_if_small
from ledgerline.sources.extracts import extract_of


def _path_inside(spark: SparkSession, folder: str) -> F.Column:
    """The path of the file a row was read from, relative to ``folder``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    root = path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toUri().getPath()
    # Paths come escaped, with or without the name of their file system.
    plain = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    local = F.regexp_replace(plain, r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")
    return F.substring(local, F.lit(len(root.rstrip("/")) + 2), F.length(local))


def read_lines(spark: SparkSession, folder: str, encodings: dict[str, str] | None = None) -> DataFrame:
    """Every line of every file below ``folder``, numbered from 1 within its file.

    Only a line feed ends a line; a carriage return before it stays. ``encodings`` names
    the charset of an extract's files where it isn't UTF-8. The lines are read once and
    checkpointed, so their numbers hold even if executors come and go.
    """
    encodings = encodings or {}
    if encodings:
        # Spark decodes charsets such as windows-1252 only with this setting on.
        spark.conf.set("spark.sql.legacy.javaCharsets", "true")
    checkpoint_root(spark)
    read = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(folder)
    placed = read.select(
        _path_inside(spark, folder).alias("file_name"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"), F.col("value").alias("line"),
    ).checkpoint()
    # A block's lines are read one after another, so their places have no gaps.
    blocks = placed.groupBy("file_name", "block").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("lines"))
    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("lines").over(earlier), F.lit(0)) - F.col("first") + 1
    known = broadcast_if_small(blocks.select("file_name", "block", shift.alias("shift")))
    line = F.col("line")
    for extract, charset in encodings.items():
        line = F.when(extract_of(F.col("file_name")) == extract, F.decode(F.col("line").cast("binary"), charset)).otherwise(line)
    numbered = placed.join(known, ["file_name", "block"])
    return numbered.select("file_name", (F.col("place") + F.col("shift")).alias("line_no"), line.alias("line"))
