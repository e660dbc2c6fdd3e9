"""Removing byte strings that an earlier document has too, with suffix arrays.

Every ``width``-byte string of a text has a key, its inner byte group with the smallest
hash, and neighbouring strings with one key form a segment. Segments whose key occurs in
one document only cannot repeat; a bit table of the shared keys holds back most of them
before they are shuffled, a join the rest. Equal segments are merged. What
is left under a key are segments that overlap in part. A suffix array brings their equal
strings side by side, and adjacent common prefixes tell where ``width`` bytes agree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.saved import saved
from ledgerline.llm.text_arrays import BYTE_VALUES, blocks, covered, minimizer_runs, mix, range_hashes

KEY_BYTES = 20
SORTED_BYTES = 1 << 20  # bytes of segments sorted together
FILTER_BITS = 28  # 32 MB on every executor, for some 30 million shared keys
HASH_BITS = 40  # of a key, by which documents are compared
PART_BITS = 26  # of those, inside a part of the keys
HELD_KEYS = 4_000_000
CROWDED = 5000  # distinct segments of a key, beyond which its strings are matched one by one


def _prefix_words(text: np.ndarray, width: int) -> list[np.ndarray]:
    """The first ``width`` bytes of every suffix as big-endian numbers of 8 bytes."""
    padded = np.concatenate([text, np.zeros(width + 8, np.uint8)]).astype(np.uint64)
    word = np.zeros(len(text) + width, np.uint64)
    for k in range(8):
        word = (word << np.uint64(8)) | padded[k : k + len(word)]
    rest = width % 8
    words = [word[k : k + len(text)] for k in range(0, width - rest, 8)]
    return words + ([word[width - rest : width - rest + len(text)] >> np.uint64(64 - 8 * rest)] if rest else [])


def suffix_array(text: np.ndarray, width: int) -> np.ndarray:
    """The suffixes of ``text`` in order of their first ``width`` bytes.

    Two stages: suffixes smaller than the one that starts a byte later are sorted
    directly. A larger one follows from its successor's place: going through the buckets
    of first bytes upwards, each finished suffix puts its predecessor, if that is of the
    larger kind, at the next free place in front of its bucket.
    """
    n = len(text)
    if n == 0:
        return np.zeros(0, np.int64)
    # Equal bytes are of the kind of what follows them; the last suffix is larger than the empty one.
    step = np.flatnonzero(text[:-1] != text[1:])
    larger = np.ones(n, bool)
    if len(step):
        following = np.searchsorted(step, np.arange(step[-1] + 1))
        larger[: step[-1] + 1] = (text[:-1] > text[1:])[step[following]]
    small = np.flatnonzero(~larger)
    words = _prefix_words(text, width)
    small = small[np.lexsort([w[small] for w in reversed(words)])]
    cuts = np.searchsorted(text[small], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    waiting[text[-1]].append(np.array([n - 1]))
    done = []

    def finish(part: np.ndarray) -> None:
        done.append(part)
        before = part[part > 0] - 1
        before = before[larger[before]]
        before = before[np.argsort(text[before], kind="stable")]
        firsts, at = np.unique(text[before], return_index=True)
        for first, group in zip(firsts, np.split(before, at[1:]), strict=False):
            waiting[first].append(group)

    for first in range(256):
        while waiting[first]:  # runs of one byte lead back to the same bucket
            parts, waiting[first] = waiting[first], []
            finish(np.concatenate(parts))
        if cuts[first] < cuts[first + 1]:
            finish(small[cuts[first] : cuts[first + 1]])
    return np.concatenate(done)


def earliest_owners(segments: list[bytes], owners: np.ndarray, width: int) -> list[np.ndarray]:
    """For each ``width``-byte string of every segment, the smallest owner of a segment
    that has the same string."""
    text = np.frombuffer(b"".join(segments), np.uint8)
    sizes = np.array([len(s) for s in segments])
    ends = np.repeat(np.cumsum(sizes), sizes)
    whole = np.arange(len(text)) + width <= ends
    order = suffix_array(text, width)
    order = order[whole[order]]
    equal = np.ones(max(len(order) - 1, 0), bool)  # the common prefix with the next reaches ``width``
    for word in _prefix_words(text, width):
        equal &= word[order[1:]] == word[order[:-1]]
    starts = np.flatnonzero(np.append(True, ~equal))[: len(order)]
    least = np.full(len(text), np.iinfo(np.int64).max)
    if len(order):
        group = np.minimum.reduceat(np.repeat(owners, sizes)[order], starts)
        least[order] = np.repeat(group, np.diff(np.append(starts, len(order))))
    cuts = np.cumsum(sizes)
    return [least[c - s : c - width + 1] for s, c in zip(sizes, cuts, strict=True)]


def filter_place(key: np.ndarray) -> np.ndarray:
    return (mix(key) >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def _key_hashes(width: int):
    """The hashes of all keys, by part; twice those that several documents have."""

    def parts(held: list[np.ndarray]) -> pa.RecordBatch:
        hashes, count = np.unique(np.concatenate(held), return_counts=True)
        hashes = np.repeat(hashes, np.minimum(count, 2))
        found, cuts = np.unique(hashes >> PART_BITS, return_index=True)
        inner = pa.array((hashes & ((1 << PART_BITS) - 1)).astype(np.int32))
        lists = pa.ListArray.from_arrays(pa.array(np.append(cuts, len(hashes)).astype(np.int32)), inner)
        return pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32)), lists], ["part", "hashes"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for _, _, block in blocks(batch.column("text")):
                first, _, key = minimizer_runs(BYTE_VALUES[block.data], block.bounds, width, min(KEY_BYTES, width))
                doc = np.searchsorted(block.bounds, first, "right") - 1
                hashes = (mix(key) >> np.uint64(64 - HASH_BITS)).astype(np.int64)
                held.append(np.unique((doc << HASH_BITS) + hashes) & ((1 << HASH_BITS) - 1))
                size += len(held[-1])
                if size > HELD_KEYS:
                    yield parts(held)
                    held, size = [], 0
        if size:
            yield parts(held)

    return run


def _shared_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The part of the filter that belongs to each part of the keys: a bit is set where a hash
    came up more than once. Rows come in order of their parts."""
    part, held = None, []
    rest = HASH_BITS - FILTER_BITS

    def packed() -> pa.RecordBatch:
        hashes = np.sort(np.concatenate(held))
        bits = np.zeros(1 << (PART_BITS - rest), bool)
        bits[hashes[1:][hashes[1:] == hashes[:-1]] >> rest] = True
        return pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([np.packbits(bits).tobytes()], pa.binary())], ["part", "bits"])

    for batch in batches:
        for number, hashes in zip(batch.column("part").to_pylist(), batch.column("hashes"), strict=True):
            if number != part and held:
                yield packed()
                held = []
            part = number
            held.append(hashes.values.to_numpy())
    if held:
        yield packed()


def shared_key_filter(texts: DataFrame, width: int) -> np.ndarray:
    """A table of 2**FILTER_BITS bits, set where the keys fall that two or more documents have.

    Its size is fixed. Unlike keys can fall on one bit, which lets needless segments through;
    none that is shared is ever held back.
    """
    hashes = texts.select("text").mapInArrow(_key_hashes(width), "part int, hashes array<int>")
    found = hashes.repartition("part").sortWithinPartitions("part").mapInArrow(_shared_places, "part int, bits binary")
    table = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
    for row in found.toLocalIterator():
        start = row.part * len(row.bits)
        table[start : start + len(row.bits)] = np.frombuffer(row.bits, np.uint8)
    return table


def _segments(width: int, shared_keys: Broadcast):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared_keys.value
        for batch in batches:
            for low, _, block in blocks(batch.column("text")):
                values = BYTE_VALUES[block.data]
                first, count, key = minimizer_runs(values, block.bounds, width, min(KEY_BYTES, width))
                place = filter_place(key)
                likely = (table[place >> 3] >> (7 - (place & 7)).astype(np.uint8)) & 1 > 0
                first, count, key = first[likely], count[likely], key[likely]
                path = range_hashes(values, first, first + count + width - 1)
                doc = np.searchsorted(block.bounds, first, "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(key.view(np.int64)),
                        pa.array(path.view(np.int64)),
                        batch.column("doc_id").take(pa.array(doc + low)),
                        # Start and number of strings in one number.
                        pa.array((first - block.bounds[doc]) * 256 + count),
                    ],
                    ["key", "path", "doc_id", "place"],
                )

    return run


def _bytes_of(width: int):
    """The bytes of the listed segments of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text, listed in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "listed")), strict=True):
                raw = text.encode()
                for s in listed:
                    start, count = divmod(s["place"], 256)
                    rows.append((s["key"], s["path"], doc, s["crowded"], raw[start : start + count + width - 1]))
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(zip(*rows, strict=True) if rows else [()] * 5, kinds, strict=True)],
                ["key", "path", "doc_id", "crowded", "segment"],
            )

    return run


def _known_earlier(width: int):
    """Ranges of strings in each segment that a segment of an earlier document has too.
    Rows come in order of their keys; segments are sorted together, never parting a key."""

    def ranges(rows: list[tuple[int, int, int, bytes]]) -> pa.RecordBatch:
        owners = np.array([r[2] for r in rows], np.int64)
        out = []
        for (key, path, owner, _), least in zip(rows, earliest_owners([r[3] for r in rows], owners, width), strict=True):
            edge = np.flatnonzero(np.diff(np.concatenate([[0], (least < owner).astype(np.int8), [0]])))
            out += [(key, path, int(a), int(b) + width - 1) for a, b in zip(edge[::2], edge[1::2], strict=True)]
        kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32()]
        columns = zip(*out, strict=True) if out else [()] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["key", "path", "from", "to"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[int, int, int, bytes]] = []
        size = 0
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("key", "path", "doc_id", "segment")), strict=True):
                if size > SORTED_BYTES and row[0] != held[-1][0]:
                    yield ranges(held)
                    held, size = [], 0
                held.append(row)
                size += len(row[3])
        if held:
            yield ranges(held)

    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans"), strict=True):
            raw, runs = (text or "").encode(), 0
            left = raw
            if spans.is_valid and len(spans.values):
                gone = covered(*(spans.values.field(k).to_numpy() for k in (0, 1)), len(raw))
                runs = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                left = np.frombuffer(raw, np.uint8)[~gone].tobytes()
            rows.append((len(raw), len(raw) - len(left), runs, hashlib.sha256(left).hexdigest(), left))
        kinds = [pa.int64()] * 3 + [pa.string(), pa.binary()]
        columns = zip(*rows, strict=True) if rows else [()] * 5
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *[pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"],
        )


def shared_spans(docs: DataFrame, width: int) -> DataFrame:
    """doc_id and spans: byte ranges covered by strings that an earlier document has."""
    plain = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL AND text IS NOT NULL")
    shared_keys = docs.sparkSession.sparkContext.broadcast(shared_key_filter(plain, width))
    segments = plain.mapInArrow(_segments(width, shared_keys), "key bigint, path bigint, doc_id bigint, place bigint")
    keys = segments.groupBy("key").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), (F.min("path") != F.max("path")).alias("branches")
    )
    keys = saved(keys.where("first < last").select("key", "first", "branches"), "shared-keys")
    shared = saved(segments.join(keys, "key"), "shared-segments")
    span = lambda start, end: F.struct(start.cast("int").alias("start"), end.cast("int").alias("end")).alias("span")
    start = F.floor(F.col("place") / 256)
    whole = span(start, start + F.col("place") % 256 + (width - 1))
    spans = shared.where("NOT branches AND doc_id > first").select("doc_id", whole)

    mixed = shared.where("branches").drop("first", "branches")
    distinct = mixed.groupBy("key", "path").agg(F.min(F.struct("doc_id", "place")).alias("at"))
    distinct = saved(distinct, "distinct-segments")
    crowded = distinct.groupBy("key").agg((F.count(F.lit(1)) > CROWDED).alias("crowded"))
    listed = distinct.join(crowded, "key").groupBy(F.col("at.doc_id").alias("doc_id")).agg(
        F.collect_list(F.struct("key", "path", "at.place", "crowded")).alias("listed")
    )
    texts = plain.join(listed, "doc_id").select("doc_id", "text", "listed")
    texts = saved(texts.mapInArrow(_bytes_of(width), "key bigint, path bigint, doc_id bigint, crowded boolean, segment binary"), "segment-bytes")
    ranges = texts.where("NOT crowded").repartition("key").sortWithinPartitions("key")
    ranges = ranges.mapInArrow(_known_earlier(width), "key bigint, path bigint, `from` int, `to` int")

    # Segments of a crowded key are spread out string by string; equal strings are counted before they move.
    strings = texts.where("crowded").select(
        "key", "path", "doc_id", "segment", F.explode(F.sequence(F.lit(0), F.length("segment") - width)).alias("from")
    ).withColumn("string", F.expr(f"substring(segment, `from` + 1, {width})")).drop("segment")
    firsts = saved(strings.groupBy("string").agg(F.min("doc_id").alias("first")), "string-owners")
    known = strings.join(firsts, "string").where("first < doc_id")
    ranges = ranges.union(known.select("key", "path", "from", (F.col("from") + width).alias("to")))

    # A segment's first document loses what earlier documents have of it, later ones lose all of it.
    parts = ranges.groupBy("key", "path").agg(F.collect_list(F.struct("from", "to")).alias("parts"))
    owners = distinct.select("key", "path", F.col("at.doc_id").alias("owner")).join(parts, ["key", "path"], "left")
    owned = mixed.join(saved(owners, "segment-owners"), ["key", "path"])
    lost = F.when(F.col("doc_id") > F.col("owner"), F.array(whole)).otherwise(
        F.transform("parts", lambda p: span(start + p["from"], start + p["to"]))
    )
    spans = spans.union(owned.select("doc_id", F.explode(lost).alias("span")))
    return spans.groupBy("doc_id").agg(F.collect_list("span").alias("spans"))


def without_shared_bytes(docs: DataFrame, width: int = 50) -> DataFrame:
    """Per document: doc_id, n_bytes, n_removed, n_spans, kept_sha256 and kept (bytes).

    A byte is removed if it lies in a string of ``width`` bytes that also starts in a
    document with a smaller doc_id; overlaps count, and texts are judged as given. Null
    texts count as empty. Rows without a doc_id keep everything. Rows that repeat a doc_id
    count as one document, so they do not remove each other.
    """
    if not 1 <= width - min(KEY_BYTES, width) + 1 < 256:
        raise ValueError("width must be between 1 and 274 bytes")
    spans = shared_spans(docs, width).withColumnRenamed("doc_id", "_id")
    schema = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept binary"
    plain = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return plain.join(spans, plain["doc_id"] == spans["_id"], "left").select("doc_id", "text", "spans").mapInArrow(_cut, schema)
