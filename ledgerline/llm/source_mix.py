"""Mixing sources to target weights by weighted fair queueing.

Every source gets a share of the word budget by its weight. Its documents queue in a
shuffled but repeatable order, each with a virtual finish time: the source's words up
to and including it, divided by the source's target. All sources reach time 1 when the
budget is used up, so the mix is what finishes by then, in order of that time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.saved import saved

WORD_BREAK = r"[\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of runs without ASCII white space; 0 for null."""
    return F.coalesce(F.size(F.array_remove(F.split(text, WORD_BREAK), "")).cast("long"), F.lit(0).cast("long"))


def source_targets(
    sized: DataFrame, weights: Sequence[float], budget_share: float, most_repeats: int
) -> DataFrame:
    """Per source: source_size, documents and target.

    Sources in code point order, null last, take the weights in turn. Where a share
    exceeds ``most_repeats`` times the source, the excess goes to the others by weight.
    With sources ordered by their cap for each unit of weight, the capped ones come first,
    so one running sum finds the common level of all others.
    """
    per_source = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights)
    weighed = per_source.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1).cast("double"))
    cap = most_repeats * F.col("source_size")
    fill = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    return (
        weighed.withColumn("budget", F.sum("source_size").over(everything) * budget_share)
        .withColumn("capped", F.coalesce(F.sum(cap).over(before), F.lit(0)))
        .withColumn("open", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
        .withColumn("level", (F.col("budget") - F.col("capped")) / F.col("open"))
        # The level is right at the first source that stays under its cap, and falls after it.
        .withColumn("level", F.max(F.when(F.col("level") * F.col("weight") <= cap, F.col("level"))).over(everything))
        .withColumn("target", F.least(cap.cast("double"), F.coalesce(F.col("level") * F.col("weight"), cap)))
        .select("source", "source_size", "documents", "target")
    )


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5.0, 2.0, 1.0),
    budget_share: float = 1.5,
    most_repeats: int = 2,
    seed: int = 17,
    slice_rows: int = 4000,
) -> DataFrame:
    """Per document: doc_id, source, size, source_size, target, copies, taken, finish.

    ``taken`` is size times ``copies``, the number of times the mix holds the document;
    ``finish`` is its first virtual finish time. Whole documents are taken, so a source
    ends within half a document of its target. Null and empty texts have size 0 and are
    never taken, and have no finish if their whole source is empty. Repeated rows queue one after the other. Reruns give the same mix.

    A source's running sum is taken over slices of about ``slice_rows`` documents, cut
    by the shuffling hash, and the words of the earlier slices are added: the largest
    source is spread over as many tasks as its size asks for.
    """
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    sized = saved(sized.withColumn("turn", F.xxhash64("doc_id", F.lit(seed))), "mix-sizes")
    targets = source_targets(sized, weights, budget_share, most_repeats)
    slices = F.ceil(F.col("documents") / slice_rows)
    place = F.shiftrightunsigned("turn", 33) / F.lit(float(1 << 31))
    queue = sized.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
    queue = queue.withColumn("slice", F.floor(place * slices))

    earlier = Window.partitionBy("_source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = queue.groupBy("_source", "slice").agg(F.sum("size").alias("words"))
    offsets = offsets.select(
        F.col("_source").alias("_of"),
        F.col("slice").alias("_slice"),
        F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("earlier"),
    )
    queue = queue.join(offsets, F.col("_source").eqNullSafe(F.col("_of")) & (F.col("slice") == F.col("_slice")))
    inside = Window.partitionBy("_of", "_slice").orderBy("turn", "doc_id", "size")
    end = F.col("earlier") + F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0))
    # A copy is taken if at least half of it lies within the target.
    middle = F.col("end") - F.col("size") / 2
    copies = sum(
        ((F.col("size") > 0) & (middle + k * F.col("source_size") <= F.col("target"))).cast("long")
        for k in range(most_repeats)
    )
    return queue.withColumn("end", end).select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        (copies * F.col("size")).alias("taken"),
        F.try_divide("end", "target").alias("finish"),
    )


def mixed_documents(docs: DataFrame, **options: object) -> DataFrame:
    """The documents of the mix, each as often as it is taken, in the order in which
    their copies finish; takes the options of :func:`mix_sources`."""
    mix = mix_sources(docs, **options).where("copies > 0").select(
        F.col("doc_id").alias("_id"), "finish", (F.col("source_size") / F.col("target")).alias("_lap"), "copies"
    )
    copy = F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    turns = mix.select("_id", "finish", "_lap", copy.alias("copy"))
    turns = turns.select("_id", "copy", (F.col("finish") + F.col("copy") * F.col("_lap")).alias("finish"))
    # Only the documents' own columns are left, whatever they are called.
    out = docs.alias("docs").join(turns.alias("turns"), F.col("docs.doc_id").eqNullSafe(F.col("turns._id")))
    return out.orderBy("turns.finish", "docs.doc_id").select("docs.*")
