"""Removing long passages that occur more than once, by the edges of a de Bruijn graph.

The edges of the graph are the runs of ``width`` words (k-mers) of all documents; an edge
that occurs twice marks a repeated passage. Neighbouring edges that share their smallest
inner word group form a path, and equal edges always fall into paths with equal keys. A
path has at most ``width`` - 4 edges, so a longer passage is a chain of paths, which are not
joined. A path whose occurrences all agree does not branch: it stays one row and is repeated
or not as a whole. Only where paths with one key differ are they taken apart
into edges. The coordinates of repeated paths and edges then give the words to remove.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.saved import saved
from ledgerline.llm.text_arrays import (
    BYTE_VALUES,
    Texts,
    blocks,
    covered,
    minimizer_runs,
    range_hashes,
    window_hashes,
)

KEY_WORDS = 5


def _paths(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id")
            for low, _, block in blocks(batch.column("text")):
                starts, ends, bounds = block.words()
                words = range_hashes(BYTE_VALUES[block.data], starts, ends)
                first, count, key = minimizer_runs(words, bounds, width, min(KEY_WORDS, width))
                path = range_hashes(words, first, first + count + width - 1)
                doc = np.searchsorted(bounds, first, "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(key.view(np.int64)),
                        pa.array(path.view(np.int64)),
                        ids.take(pa.array(doc + low)),
                        pa.array((first - bounds[doc]).astype(np.int32)),
                        pa.array(count.astype(np.int32)),
                    ],
                    ["key", "path", "doc_id", "start", "edges"],
                )

    return run


def _edges(width: int):
    """The edges of the listed paths of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = batch.column("paths").to_pylist()
            for low, high, block in blocks(batch.column("text")):
                starts, ends, bounds = block.words()
                edges = window_hashes(range_hashes(BYTE_VALUES[block.data], starts, ends), width).view(np.int64)
                listed = [(i, p) for i in range(low, high) for p in paths[i]]
                if not listed:
                    continue
                at = np.concatenate([np.arange(p["start"], p["start"] + p["edges"]) for _, p in listed])
                size = [p["edges"] for _, p in listed]
                row = np.repeat([i for i, _ in listed], size)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.repeat(np.array([p["key"] for _, p in listed], np.int64), size)),
                        pa.array(edges[bounds[row - low] + at]),
                        batch.column("doc_id").take(pa.array(row)),
                        pa.array(at.astype(np.int32)),
                    ],
                    ["key", "edge", "doc_id", "start"],
                )

    return run


def _without(text: bytes, gone: np.ndarray) -> str:
    """The text without the marked words and the white space after each of them."""
    data = np.frombuffer(text, np.uint8)
    starts = Texts(data, np.array([0, len(data)])).words()[0]
    return data[~covered(starts[gone], np.append(starts[1:], len(data))[gone], len(data))].tobytes().decode()


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text without the words in its spans."""
    for batch in batches:
        rows = []
        for text, span in zip(batch.column("text").to_pylist(), batch.column("spans"), strict=True):
            raw = (text or "").encode()
            words, left = raw.split(), None
            if span.is_valid and len(span.values):
                gone = covered(*(span.values.field(k).to_numpy() for k in (0, 1)), len(words))
                left = [w for w, g in zip(words, gone.tolist(), strict=True) if not g]
                text = _without(raw, gone)
            rest = words if left is None else left
            rows.append((len(words), len(words) - len(rest), hashlib.sha256(b" ".join(rest)).hexdigest(), text))
        sizes, removed, digests, kept = zip(*rows, strict=True) if rows else [()] * 4
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array(sizes, pa.int64()),
                pa.array(removed, pa.int64()),
                pa.array(digests, pa.string()),
                pa.array(kept, pa.string()),
            ],
            ["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"],
        )


def repeated_spans(docs: DataFrame, width: int) -> DataFrame:
    """doc_id and spans: the word ranges covered by runs of ``width`` words that also
    start somewhere else, in the same document or another."""
    plain = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL")
    schema = "key bigint, path bigint, doc_id bigint, start int, edges int"
    paths = saved(plain.mapInArrow(_paths(width), schema), "paths")
    keys = paths.groupBy("key").agg(
        F.count(F.lit(1)).alias("n"), (F.min("path") != F.max("path")).alias("branches")
    ).where("n > 1").select("key", "branches")
    # Written first, so that the join reads both sides anew and can split a hot key.
    keys = saved(keys, "repeated-keys")
    repeated = saved(paths.join(keys, "key"), "repeated-paths")
    span = lambda start, end: F.struct(start.cast("int").alias("start"), end.cast("int").alias("end"))
    whole = span(F.col("start"), F.col("start") + F.col("edges") + (width - 1)).alias("span")

    # Of each distinct path at a branching key, one occurrence stands for all.
    place = F.struct("doc_id", "start", "edges")
    distinct = repeated.where("branches").groupBy("key", "path").agg(
        F.count(F.lit(1)).alias("n"), F.min(place).alias("place")
    )
    distinct = saved(distinct, "distinct-paths")
    copied = repeated.where("branches").join(distinct.where("n > 1").select("key", "path"), ["key", "path"])
    listed = distinct.groupBy(F.col("place.doc_id").alias("doc_id")).agg(
        F.collect_list(F.struct("key", "place.start", "place.edges")).alias("paths")
    )
    edges = plain.join(listed, "doc_id").select("doc_id", "text", "paths")
    edges = saved(edges.mapInArrow(_edges(width), "key bigint, edge bigint, doc_id bigint, start int"), "edges")
    shared = edges.groupBy("key", "edge").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key", "edge")
    shared = saved(shared, "repeated-edges")
    single = edges.join(shared, ["key", "edge"]).select("doc_id", span(F.col("start"), F.col("start") + width).alias("span"))

    spans = repeated.where("NOT branches").select("doc_id", whole).union(copied.select("doc_id", whole)).union(single)
    return spans.groupBy("doc_id").agg(F.collect_list("span").alias("spans"))


def without_repeated_passages(docs: DataFrame, width: int = 50) -> DataFrame:
    """Per document: doc_id, n_words, n_removed, kept_sha256 and kept_text.

    A word is removed if it lies in a run of ``width`` words that also starts anywhere
    else; this is judged on the texts as given, so every copy of a passage goes.
    ``kept_text`` is the rest with its white space, the digest is that of its words with
    single spaces between them. Null and empty texts have no words and stay. Rows without a
    doc_id keep everything; doc_id is expected to be unique.
    """
    spans = repeated_spans(docs, width).withColumnRenamed("doc_id", "_id")
    schema = "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string, kept_text string"
    plain = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return plain.join(spans, plain["doc_id"] == spans["_id"], "left").select("doc_id", "text", "spans").mapInArrow(_cut, schema)
