"""Keyed upserts of a delivered batch into a detail table.

Within a batch a line equal in all parsed values to an earlier line is dropped, and
then the last remaining line per key wins (so values X, Y, X leave Y).  Both steps
are aggregations - first occurrence per distinct row, then the latest of those per
key - whose partial steps run before the shuffle.  The merge keeps target rows of
keys absent from the batch and takes the winning row for every batch key.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def last_line_wins(batch: DataFrame, key: list[str], values: list[str], order: list[str]) -> DataFrame:
    """One row per key: the last (by ``order``) of the batch's distinct rows, each
    distinct row placed at its first occurrence.  The place comes along."""
    extra = [c for c in batch.columns if c not in values and c not in order]
    firsts = batch.groupBy(*values).agg(
        F.min(F.struct(*order)).alias("_first"),
        *[F.min_by(c, F.struct(*order)).alias(c) for c in extra],
    )
    carried = [*values, *extra, "_first"]
    winners = firsts.groupBy(*key).agg(F.max_by(F.struct(*carried), "_first").alias("_row"))
    return winners.select("_row.*").select(*values, *extra, "_first.*")


def merge(target: DataFrame, winners: DataFrame, key: list[str], columns: list[str],
          partial: bool = False) -> DataFrame:
    """Target rows of keys not in the batch plus the winning batch rows.

    With ``partial`` the batch rows carry ``_has_<col>`` flags and replace only the
    columns their file supplied; other columns keep the target's values (null for a
    new key).  Otherwise a winning row replaces every column, nulls included.
    """
    t = target.select(*columns).dropDuplicates()
    if not partial:
        kept = t.join(winners.select(*key), key, "left_anti")
        return kept.unionByName(winners.select(*columns))
    w = winners.select(*key, *[F.col(c).alias(f"_w_{c}") for c in columns if c not in key],
                       *[F.col(f"_has_{c}") for c in columns if c not in key],
                       F.lit(True).alias("_in_batch"))
    joined = t.join(w, key, "full")
    out = []
    for c in columns:
        if c in key:
            out.append(F.col(c))
        else:
            take = F.coalesce(F.col("_in_batch"), F.lit(False)) & F.coalesce(F.col(f"_has_{c}"), F.lit(False))
            out.append(F.when(take, F.col(f"_w_{c}")).otherwise(F.col(c)).alias(c))
    return joined.select(*out)
