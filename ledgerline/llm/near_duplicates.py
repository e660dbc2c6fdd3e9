"""Groups of near-duplicate documents: SuperMinHash, banding, exact check, components.

A document is the set of its distinct word shingles. SuperMinHash signatures, cut into
bands, bring similar sets into common buckets. Likely pairs from the buckets are checked
on the full sets first and join most documents to components. Then every pair left between
two components of a bucket is compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.saved import saved
from ledgerline.llm.text_arrays import LOWER_VALUES, blocks, mix, range_hashes, window_hashes
from ledgerline.operators.graph import component_labels, tasks_for

SLOTS, BAND = 80, 4  # sets with similarity 0.8 share one of the 20 bands in 99.997% of cases

PARTNERS = (1, 6)  # checked for each document in each round of likely pairs

TILE, TILE_SHINGLES = 512, 4_000_000  # the most documents and shingles on a side of a tile, about
GROUP = 2_000  # rows of tiles compared in one call


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text: runs of ``width`` words with A-Z
    lower-cased, the whole text if it has fewer, nothing if it has none."""
    for _, _, block in blocks(texts):
        starts, ends, bounds = block.words()
        words = range_hashes(LOWER_VALUES[block.data], starts, ends)
        shingles = window_hashes(words, width)
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            if a == b:
                yield words[:0]
            elif b - a < width:
                yield range_hashes(words, np.array([a]), np.array([b]))
            else:
                yield np.unique(shingles[a : b - width + 1])


def super_minhash(elements: np.ndarray, slots: int = SLOTS, block: int = 50_000) -> np.ndarray:
    """The SuperMinHash signature of a set of 64-bit hashes.

    Every element deals the ranks 0, 1, 2... to the slots in an order of its own and adds
    a fraction to each; a slot keeps its smallest value. Ranks are dealt to all elements
    at once, and dealing stops when no later rank could lower any slot.
    """
    best = np.full(slots, np.inf)
    for low in range(0, len(elements), block):
        part = elements[low : low + block]
        row = np.arange(len(part))
        order = np.tile(np.arange(slots, dtype=np.uint16), (len(part), 1))
        for rank in range(slots):
            if best.max() < rank:
                break
            draw = mix(part + np.uint64(rank * 0xD1B54A32D192ED03 % (1 << 64)))
            pick = rank + (draw % np.uint64(slots - rank)).astype(np.int64)
            slot = order[row, pick]
            order[row, pick] = order[:, rank]
            fraction = (mix(draw) >> np.uint64(11)).astype(np.float64) / (1 << 53)
            np.minimum.at(best, slot, rank + fraction)
    return best


def _signatures(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ids, keys = [], [], []
            for found in shingle_sets(batch.column("text"), width):
                sizes.append(len(found))
                ids.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest())
                if len(found):
                    bands = super_minhash(found).view(np.uint64).reshape(-1, BAND)
                    keys.append(window_hashes(mix(bands).ravel(), BAND)[::BAND] + np.arange(len(bands), dtype=np.uint64))
            counts = [SLOTS // BAND * (n > 0) for n in sizes]
            flat = np.concatenate([np.zeros(0, np.uint64), *keys]).view(np.int64)
            lists = pa.ListArray.from_arrays(np.cumsum([0, *counts]).astype(np.int32), flat)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(ids, pa.binary()), lists],
                ["doc_id", "n_shingles", "set_id", "bands"],
            )

    return run


def _confirmed(width: int, similarity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(*(shingle_sets(batch.column(c), width) for c in ("text_a", "text_b")), strict=True):
                common = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(common > 0 and 100 * common >= similarity * (len(a) + len(b) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _linked(width: int, similarity: int):
    def run(table: pa.Table) -> pa.Table:
        sets = list(shingle_sets(table.column("text").combine_chunks(), width))
        sizes = np.array([len(x) for x in sets])
        tile, label, outside = (table.column(c).to_numpy() for c in ("tile", "label", "outside"))
        order = np.argsort(tile, kind="stable")
        links = []
        for rows in np.split(order, np.flatnonzero(np.diff(tile[order])) + 1):
            members = rows[~outside[rows]]
            if not len(members):
                continue
            shingles, owner = np.concatenate([sets[m] for m in members]), np.repeat(np.arange(len(members)), sizes[members])
            by_value = np.argsort(shingles)
            shingles, owner = shingles[by_value], owner[by_value]
            for row in rows[outside[rows]]:
                low, high = (np.searchsorted(shingles, sets[row], side) for side in ("left", "right"))
                runs = high - low
                at = np.arange(runs.sum()) + np.repeat(low - np.cumsum(runs) + runs, runs)
                common = np.bincount(owner[at], minlength=len(members))
                near = (common > 0) & (100 * common >= similarity * (sizes[row] + sizes[members] - common))
                links += [(label[row], other) for other in np.unique(label[members[near]]) if other != label[row]]
        a, b = zip(*set(links), strict=True) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return run


def _labelled(members: DataFrame, labels: DataFrame | None) -> DataFrame:
    """``members`` with the component of each document, itself if it has no link."""
    if labels is None:
        return members.withColumn("label", F.col("doc"))
    known = members.join(labels, members["doc"] == labels["node"], "left")
    return known.select(*members.columns, F.coalesce("label", "doc").alias("label"))


def _remaining_links(members: DataFrame, texts: DataFrame, width: int, similarity: int) -> DataFrame:
    """a, b: the components that any two similar documents of a common bucket link.

    Of two documents in different components, at least one is outside the largest
    component of their bucket. So those outside are compared with all members. A bucket is
    cut into tiles, each with a part of either side, so a large one is spread over tasks
    and costs few rows; pairs exist only inside a tile.
    """
    parts = members.groupBy("key", "label").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("size"))
    cuts = lambda n, size: F.ceil(F.greatest(n / TILE, size / TILE_SHINGLES)).cast("int")
    largest = F.max(F.struct("n", "size", "label"))
    whole = parts.groupBy("key").agg(F.sum("n").alias("n"), F.sum("size").alias("size"), largest.alias("top")).where("n > top.n")
    whole = saved(whole.select(
        "key",
        F.col("top.label").alias("top"),
        cuts(F.col("n"), F.col("size")).alias("across"),
        cuts(F.col("n") - F.col("top.n"), F.col("size") - F.col("top.size")).alias("down"),
    ), "open-buckets")
    tile = lambda row, column: F.xxhash64("key", row, column)
    own = lambda parts, salt: F.pmod(F.xxhash64("doc", F.lit(salt)), F.col(parts)).cast("int")
    each = lambda parts: F.sequence(F.lit(0), F.col(parts) - 1)
    sides = F.concat(
        F.transform(each("down"), lambda i: F.struct(tile(i, own("across", 1)).alias("tile"), F.lit(False).alias("outside"))),
        F.when(
            F.col("label") != F.col("top"),
            F.transform(each("across"), lambda i: F.struct(tile(own("down", 2), i).alias("tile"), F.lit(True).alias("outside"))),
        ).otherwise(F.array()),
    )
    rows = saved(members.join(whole, "key").select("doc", "label", F.inline(sides)), "tiles")
    groups = 1 + rows.count() // GROUP
    rows = rows.join(texts, rows["doc"] == texts["doc_id"]).select(
        F.pmod(F.xxhash64("tile"), F.lit(groups)).alias("group"), "tile", "label", "outside", "text"
    )
    return rows.groupBy("group").applyInArrow(_linked(width, similarity), "a bigint, b bigint").distinct()


def _merged(labels: DataFrame | None, links: DataFrame) -> DataFrame:
    """node, label: the components after ``links`` (a, b) joined those of ``labels``."""
    if labels is None:
        return component_labels(links.select(F.col("a").alias("src"), F.col("b").alias("dst")))
    for end in ("a", "b"):
        known = labels.select(F.col("node").alias(end), "label")
        links = links.join(known, end, "left").withColumn(end, F.coalesce("label", end)).drop("label")
    moved = component_labels(links.select(F.col("a").alias("src"), F.col("b").alias("dst")))
    # A label names itself, so only documents that had no link before are new here.
    nodes = labels.union(moved.select("node", F.col("node").alias("label"))).distinct()
    moved = moved.select(F.col("node").alias("label"), F.col("label").alias("now"))
    return nodes.join(moved, "label", "left").select("node", F.coalesce("now", "label").alias("label"))


def _candidates(members: DataFrame, turn: int, tasks: int) -> DataFrame:
    """Likely pairs of documents in different components that share buckets: doc, the smaller
    and the greater id (a, b) of it and its partner, and shared.

    In each bucket its most central document and two drawn by a hash are held against
    all others, so a bucket costs three pairs a member however large it is. Most central
    is who meets most documents in all its buckets: of many altered copies of a text, that
    is the one closest to it, which links to all that link to any. ``shared`` counts the
    buckets in which a pair was drawn.
    """
    leader, drawn = F.struct("doc", "label"), F.xxhash64("doc", "key", F.lit(turn))
    leaders = members.groupBy("key").agg(
        F.array_distinct(
            F.array(F.max_by(leader, F.struct("met", "doc")), F.min_by(leader, drawn), F.max_by(leader, drawn))
        ).alias("leaders"),
        (F.min("label") != F.max("label")).alias("open"),
    ).where("open").select("key", "leaders")
    leaders = saved(leaders.coalesce(tasks), "leaders")
    pairs = members.join(leaders, "key").select("doc", "label", F.explode("leaders").alias("leader"))
    pairs = pairs.where(F.col("label") != F.col("leader.label")).coalesce(tasks)
    return pairs.groupBy(
        "doc", F.least("doc", "leader.doc").alias("a"), F.greatest("doc", "leader.doc").alias("b")
    ).agg(F.count(F.lit(1)).alias("shared")).coalesce(tasks)


def near_duplicate_groups(docs: DataFrame, width: int = 5, similarity: int = 80) -> DataFrame:
    """Per document: doc_id, n_shingles, component_id and kept.

    Documents are linked if the sets of their ``width``-word shingles have a Jaccard
    similarity of ``similarity`` percent or more. ``component_id`` is the smallest doc_id
    reachable over links and ``kept`` marks that document. Texts without words, null ones
    included, and rows without a doc_id are linked with nothing. doc_id is expected to be
    unique; rows that repeat one are judged one by one.

    Equal sets are merged before anything else. Two rounds then check the partners with
    which a document shares most buckets, as many as ``PARTNERS`` says, and join most of
    what belongs together. At last all documents that share a bucket and are still in
    different components are compared, so no link between documents of a bucket is missed.
    """
    plain = docs.select("doc_id", "text")
    schema = "doc_id bigint, n_shingles bigint, set_id binary, bands array<bigint>"
    signed = saved(plain.withColumn("doc_id", F.col("doc_id").cast("long")).mapInArrow(_signatures(width), schema), "signatures")
    linkable = signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
    sets = linkable.groupBy("set_id").agg(
        F.min("doc_id").alias("first"), F.min_by("bands", "doc_id").alias("bands"), F.first("n_shingles").alias("size")
    )
    buckets = sets.select(F.explode("bands").alias("key"), F.col("first").alias("doc"), "size")
    shared = buckets.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    # Written first, so that the join reads both sides anew and can split a hot bucket.
    shared = saved(shared, "shared-buckets")
    members = saved(buckets.join(shared, "key"), "shared-members")
    met = saved(members.groupBy("doc").agg(F.sum("n").alias("met")), "met")
    members = saved(members.drop("n").join(met, "doc"), "buckets")
    texts = saved(plain.join(met.select(F.col("doc").alias("doc_id")), "doc_id"), "candidate-texts")

    labels = tested = None
    tasks = tasks_for(members.count())
    for turn, partners in enumerate(PARTNERS):
        known = saved(_labelled(members, labels).coalesce(tasks), "labelled")
        pairs = _candidates(known, turn, tasks)
        if tested is not None:
            pairs = pairs.join(tested, ["a", "b"], "left_anti").coalesce(tasks)
        likeliest = Window.partitionBy("doc").orderBy(F.desc("shared"), "a", "b")
        pairs = pairs.withColumn("rank", F.row_number().over(likeliest)).where(F.col("rank") <= partners)
        pairs = saved(pairs.select("a", "b").distinct().coalesce(tasks), "candidates")
        if pairs.isEmpty():
            break
        both = pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a").join(
            texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b"
        )
        new = saved(both.select("a", "b", "text_a", "text_b").mapInArrow(_confirmed(width, similarity), "a bigint, b bigint"), "links")
        tested = pairs if tested is None else tested.union(pairs)
        labels = saved(_merged(labels, new).coalesce(tasks), "labels")
    known = saved(_labelled(members, labels).coalesce(tasks), "labelled")
    last = saved(_remaining_links(known, texts, width, similarity), "last-links")
    if not last.isEmpty():
        labels = saved(_merged(labels, last).coalesce(tasks), "labels")

    firsts = sets.select("set_id", "first")
    if labels is not None:
        firsts = firsts.join(labels, firsts["first"] == labels["node"], "left").select(
            "set_id", F.coalesce("label", "first").alias("first")
        )
    found = signed.select("doc_id", "n_shingles", F.when(F.expr("n_shingles > 0 AND doc_id IS NOT NULL"), F.col("set_id")).alias("set_id"))
    return found.join(firsts, "set_id", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("first", "doc_id").alias("component_id"),
        F.coalesce("first", "doc_id").eqNullSafe(F.col("doc_id")).alias("kept"),
    )
