"""Rebuilding a versioned dimension so that no key has two versions on one day."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def repaired_versions(rows: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """One row per key and longest unbroken run of days with equal attributes in force.

    A version covers the days from ``start`` to ``end``, both inclusive; one that ends before it
    starts covers none. Of the versions covering a day, the latest start is in force (for equal
    starts the greatest other values), so an earlier version resumes where a later one ends
    first. Covered days stay covered, gaps stay gaps, and a repaired table is left as it is.
    """
    other = [c for c in rows.columns if c not in (key, start, end)]
    versions = rows.where(F.col(start) <= F.col(end)).dropDuplicates()
    # Between two neighbouring starts or ends of a key, the versions in force don't change.
    days = versions.select(F.col(key).alias("_key"), F.explode(F.array(start, F.date_add(end, 1))).alias("_from")).distinct()
    later = F.lead("_from").over(Window.partitionBy("_key").orderBy("_from"))
    pieces = days.select("_key", "_from", F.date_sub(later, 1).alias("_to")).where(F.col("_to").isNotNull())
    covers = (F.col(key).eqNullSafe(F.col("_key"))) & (F.col(start) <= F.col("_from")) & (F.col(end) >= F.col("_to"))
    in_force = pieces.join(versions, covers).groupBy("_key", "_from", "_to").agg(
        F.max(F.struct(start, *other)).alias("_row")
    ).select("_key", "_from", "_to", F.struct(*[f"_row.{c}" for c in other]).alias("_row"))
    before = Window.partitionBy("_key").orderBy("_from")
    same = F.lag("_row").over(before).eqNullSafe(F.col("_row")) & (F.lag("_to").over(before) == F.date_sub("_from", 1))
    marked = in_force.withColumn("_new", F.when(F.coalesce(same, F.lit(False)), 0).otherwise(1))
    runs = marked.withColumn("_run", F.sum("_new").over(before)).groupBy("_key", "_run").agg(
        F.min("_from").alias("_from"), F.max("_to").alias("_to"), F.first("_row").alias("_row")
    )
    own = {key: "_key", start: "_from", end: "_to"}
    return runs.select(*[F.col(own.get(c, f"_row.{c}")).alias(c) for c in rows.columns])
