"""Finding benchmark passages in training documents.

Benchmark items are cut into windows of 13 words (a shorter item is one window). Their
hashes are broadcast and every window of every document is looked up; a hit counts
only if the words themselves agree. All of it is DataFrame work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.saved import saved

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def plain_words(text: Column) -> Column:
    """Words without punctuation, A-Z lower-cased and other letters unchanged."""
    lowered = F.when(text.rlike(r"[^\x00-\x7F]"), F.translate(text, UPPER, LOWER)).otherwise(F.lower(text))
    words = F.array_remove(F.split(lowered, SEPARATORS), "")
    return F.coalesce(words, F.array().cast("array<string>"))


def item_windows(benchmark: DataFrame, width: int) -> DataFrame:
    """Distinct windows of the items: length, gram (its words) and the items with it."""
    items = benchmark.select("item_id", plain_words(F.col("text")).alias("words")).where(F.size("words") > 0)
    length = F.least(F.size("words"), F.lit(width))
    starts = F.sequence(F.lit(1), F.size("words") - length + 1)
    each = items.select("item_id", "words", length.alias("length"), F.explode(starts).alias("at"))
    gram = F.concat_ws(" ", F.slice("words", F.col("at"), F.col("length")))
    each = each.select("item_id", "length", gram.alias("gram"))
    return each.groupBy("length", "gram").agg(F.collect_set("item_id").alias("items"))


def _hits(words: DataFrame, windows: DataFrame, length: int) -> DataFrame:
    """Occurrences in the documents of one block of windows, all of ``length`` words."""
    coded = lambda w: F.xxhash64(w)
    key = F.xxhash64(*[F.transform(F.split("gram", " "), coded)[k] for k in range(length)])
    known = F.broadcast(windows.select(key.alias("key"), "gram", "items"))
    runs = words.where(F.size("words") >= length).select(
        "doc_id", "words", F.transform("words", coded).alias("codes")
    )
    runs = runs.select("doc_id", "words", "codes", F.explode(F.sequence(F.lit(0), F.size("words") - length)).alias("at"))
    found = F.xxhash64(*[F.col("codes")[F.col("at") + k] for k in range(length)]) == F.col("key")
    same = F.concat_ws(" ", *[F.col("words")[F.col("at") + k] for k in range(length)]) == F.col("gram")
    return runs.join(known, found & same).select(
        "doc_id", F.struct(F.col("at").alias("start"), (F.col("at") + length).alias("end")).alias("span"), "items"
    )


def contamination(
    docs: DataFrame, benchmark: DataFrame, width: int = 13, percent: int = 5, block_windows: int = 500_000
) -> DataFrame:
    """Per document: doc_id, n_words, n_hit, items, spans and contaminated.

    ``spans`` are the ranges of words inside any occurrence of a benchmark window,
    ``items`` the sorted ids of the items concerned. A document is contaminated if
    ``percent`` of its words or more are hit. A text that is null or has no word has no
    hits, as has everything if the benchmark is empty. Repeated rows get one result each.

    A benchmark with more than ``block_windows`` windows is looked up in blocks of that
    size, one after the other, so a broadcast is never larger.
    """
    windows = saved(item_windows(benchmark, width), "benchmark-windows")
    words = docs.select("doc_id", plain_words(F.col("text")).alias("words"))
    hits = None
    for length, count in sorted(map(tuple, windows.groupBy("length").count().collect())):
        parts = -(-count // block_windows)
        for part in range(parts):
            block = windows.where((F.col("length") == length) & (F.pmod(F.hash("gram"), F.lit(parts)) == part))
            found = _hits(words, block, length)
            hits = found if hits is None else hits.union(found)
    counts = docs.select("doc_id", F.size(plain_words(F.col("text"))).cast("long").alias("n_words"))
    span = "array<struct<start:int,end:int>>"
    if hits is None:
        merged = counts.withColumns({"spans": F.array().cast(span), "items": F.array().cast("array<bigint>")})
    else:
        # Sorted by start, a span either extends the last merged one or begins a new one.
        last = lambda done: F.element_at(done, -1)
        joined = lambda done, s: F.concat(
            F.slice(done, 1, F.size(done) - 1),
            F.array(F.struct(last(done)["start"].alias("start"), F.greatest(last(done)["end"], s["end"]).alias("end"))),
        )
        merge = lambda done, s: F.when(
            (F.size(done) > 0) & (F.coalesce(F.try_element_at(done, F.lit(-1))["end"], F.lit(-1)) >= s["start"]),
            joined(done, s),
        ).otherwise(F.concat(done, F.array(s)))
        by_doc = hits.groupBy(F.col("doc_id").alias("_id")).agg(
            F.aggregate(F.array_sort(F.collect_set("span")), F.array().cast(span), merge).alias("spans"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
        )
        merged = counts.join(by_doc, counts["doc_id"].eqNullSafe(F.col("_id")), "left").withColumns(
            {c: F.coalesce(c, F.array().cast(t)) for c, t in (("spans", span), ("items", "array<bigint>"))}
        )
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return merged.select("doc_id", "n_words", n_hit.alias("n_hit"), "items", "spans").withColumn(
        "contaminated", (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= percent * F.col("n_words"))
    )
