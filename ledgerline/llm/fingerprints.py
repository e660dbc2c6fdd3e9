"""Fingerprints of texts that add up: the sum of a wide vector per paragraph.

A paragraph's vector has 32-bit numbers of two kinds. The first are a cryptographic digest
of the paragraph, so two sums are equal only if the paragraphs are the same ones, in any
order. The others count its pieces of some bytes, each added to or taken from one place by
its hash, so their products tell how much two texts share. All are summed modulo 2**32: to
insert a paragraph into a text, add its vector to the text's fingerprint; to delete it,
subtract it. No other paragraph is read again.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.text_arrays import BYTE_VALUES, Texts, blocks, range_hashes, window_hashes

DIGEST = 8  # numbers that hold a paragraph's digest
PLACES = 256  # numbers that count pieces
PIECE = 6  # bytes
COLUMNS = (
    "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string,"
    " near_edited double, near_next double"
)


def _sums(block: Texts) -> np.ndarray:
    """The fingerprint of each text of a block."""
    breaks = np.flatnonzero(block.data == 10)
    # A text's first paragraph begins with it; texts without bytes have one empty paragraph.
    starts = np.concatenate([block.bounds[:-1], breaks + 1])
    text = np.concatenate([np.arange(len(block.bounds) - 1), np.searchsorted(block.bounds, breaks, "right") - 1])
    order = np.lexsort((starts, text))
    starts, text = starts[order], text[order]
    last = np.append(text[1:] != text[:-1], True)
    ends = np.where(last, block.bounds[text + 1], np.append(starts[1:], 0) - 1)
    first = np.flatnonzero(np.append(True, last[:-1]))
    raw = memoryview(block.data.tobytes())
    digests = b"".join(hashlib.blake2b(raw[a:b], digest_size=4 * DIGEST).digest() for a, b in zip(starts.tolist(), ends.tolist(), strict=True))
    total = np.zeros((len(first), DIGEST + PLACES), np.uint32)
    total[:, :DIGEST] = np.add.reduceat(np.frombuffer(digests, "<u4").reshape(-1, DIGEST), first, axis=0, dtype=np.uint32)
    values = BYTE_VALUES[block.data]
    short = (ends - starts < PIECE) & (ends > starts)
    # Windows that begin in the last bytes of a paragraph would reach into the next.
    inside = np.zeros(len(values) + 1, np.int32)
    long = ends - starts >= PIECE
    inside[starts[long]] += 1
    inside[ends[long] - PIECE + 1] -= 1
    at = np.flatnonzero(np.cumsum(inside[: max(0, len(values) - PIECE + 1)]))
    hashes = np.concatenate([window_hashes(values, PIECE)[at], range_hashes(values, starts[short], ends[short])])
    of = np.concatenate([np.searchsorted(block.bounds, at, "right") - 1, text[short]])
    place = of * PLACES + (hashes >> np.uint64(8) & np.uint64(PLACES - 1)).astype(np.int64)
    sign = (hashes & np.uint64(1)).astype(np.int64) * 2 - 1
    counts = np.bincount(place, weights=sign, minlength=len(first) * PLACES)
    total[:, DIGEST:] = counts.astype(np.int64).astype(np.uint32).reshape(-1, PLACES)
    return total


def fingerprints(texts: list[str]) -> np.ndarray:
    """One row per text; rows are added and subtracted as they are."""
    found = [_sums(block) for _, _, block in blocks(pa.array(texts, pa.large_string()))]
    return np.concatenate([np.zeros((0, DIGEST + PLACES), np.uint32), *found])


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """From 0 to 1, about the share of pieces that texts have in common, by row; equal
    fingerprints give 1."""
    x, y = (v[:, DIGEST:].astype(np.int32).astype(float) for v in (a, b))
    size = np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1))
    near = np.clip((x * y).sum(axis=1) / np.maximum(size, 1), 0, 1)
    return np.where((a == b).all(axis=1), 1.0, near)


def as_text(fingerprint: np.ndarray) -> str:
    return base64.b64encode(fingerprint.astype("<u4").tobytes()).decode()


def from_text(text: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(text), "<u4")


def _edited(texts: list[str], following: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Texts whose last quarter is replaced by the start of the following one, with the
    fingerprints before and after. Only paragraphs from the cut on are taken out and put in."""
    before = fingerprints(texts)
    edited, old, new = [], [], []
    for text, other in zip(texts, following, strict=True):
        cut = len(text) - len(text) // 4
        changed = text[:cut] + other[: len(text) - cut]
        start = text.rfind("\n", 0, cut) + 1
        edited.append(changed)
        old.append(text[start:])
        new.append(changed[start:])
    return edited, before, before - fingerprints(old) + fingerprints(new)


def _rows(doc_ids: list, texts: list[str], following: list[str], next_known: list[bool]) -> Iterator[pa.RecordBatch]:
    edited, before, after = _edited(texts, following)
    near_next = np.where(next_known, likeness(before, fingerprints(following)), 0.0)
    columns = [
        doc_ids, [len(t) for t in texts], [hashlib.sha256(t.encode()).hexdigest() for t in edited],
        [as_text(f) for f in before], [as_text(f) for f in after], likeness(before, after), near_next,
    ]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    names = [c.split()[0] for c in COLUMNS.split(",")]
    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)


def in_order(docs: DataFrame, parts: int) -> DataFrame:
    """The documents in partitions sorted by part, ahead, doc_id and text.

    A part is a range of ids, and ends with the first document of the next part, marked
    ``ahead``; the last part ends with the first document of all. So every document is
    followed by its successor. Rows without a doc_id come last, in any part.
    """
    shares = [i / parts for i in range(parts)]
    found = docs.agg(F.min("doc_id"), F.percentile_approx("doc_id", shares, 10 * parts)).first()
    # Percentiles are ids that exist, so each part begins with a document.
    starts = sorted({i for i in [found[0], *(found[1] or [])] if i is not None})
    known = F.split(F.lit(",".join(map(str, starts)) or "0"), ",").cast("array<bigint>")
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(len(starts).bit_length()))]) if starts else F.array(F.lit(1))
    # Binary search for the last start that is not above the id.
    part = F.aggregate(
        steps, F.lit(0), lambda at, step: F.when(F.coalesce(F.get(known, at + step) <= F.col("doc_id"), F.lit(False)), at + step).otherwise(at)
    )
    rows = docs.withColumn("part", F.when(F.col("doc_id").isNull(), F.pmod(F.xxhash64("text"), F.lit(parts)).cast("int")).otherwise(part))
    before = F.pmod(F.col("part") - 1, F.lit(max(1, len(starts))))
    places = F.when(F.get(known, F.col("part")) == F.col("doc_id"), F.array("part", before)).otherwise(F.array("part"))
    rows = rows.select("doc_id", "text", F.posexplode(places).alias("copy", "part")).withColumn("ahead", F.col("copy") > 0)
    last = F.col("doc_id").isNull()
    return rows.repartition(parts, "part").sortWithinPartitions("part", last, "ahead", "doc_id", "text")


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Every document's fingerprint, and that of the text it becomes when its last quarter
    is replaced by as many characters from the start of the next document.

    Documents follow each other by doc_id, rows with one doc_id by text; the first follows
    the last. A row without a doc_id has no next document: it only loses its end, and is
    like the next by 0. Null counts as an empty text; two empty texts are alike by 1. The
    result has doc_id, n_chars, edited_sha256, both fingerprints as text, and how much the
    document is like the edited text (near_edited) and the next document (near_next).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple] = []

        def finished(rows: list[tuple], after: list[tuple]) -> Iterator[pa.RecordBatch]:
            own = [(i, text, other[1] if i is not None else "", i is not None) for (i, text, ahead), other in zip(rows, after, strict=True) if not ahead]
            if own:
                yield from _rows(*map(list, zip(*own, strict=True)))

        for batch in batches:
            for low in range(0, batch.num_rows, 1000):
                piece = batch.slice(low, 1000)
                ids, texts, ahead = (piece.column(c).to_pylist() for c in ("doc_id", "text", "ahead"))
                rows = waiting + [(i, t or "", a) for i, t, a in zip(ids, texts, ahead, strict=True)]
                yield from finished(rows[:-1], rows[1:])
                waiting = rows[-1:]
        yield from finished(waiting, [(None, "", True)] * len(waiting))

    plain = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    parts = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return in_order(plain, parts).mapInArrow(run, COLUMNS)
