"""Which tokens of two tokenizers stand for the same bytes of a text.

Both tokenizers cut the same bytes. A sparse matrix per tokenizer says which bytes each
token covers; the product of one with the transposed other links the tokens that overlap.
Where both end a token at the same byte, a group of tokens ends; the product of the
token-group matrices links all tokens of a group. The matrices hold only the places of
their ones, row by row, and a product gathers the rows of the right matrix that each left
row names, a slice of rows at a time, so a very long text needs little more than itself.

How many documents link two tokens is counted over the whole corpus. Pairs found in many
documents are few, so their counts are broadcast; the others meet theirs in a join.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ledgerline.llm.fertility import SPLIT
from ledgerline.llm.saved import saved
from ledgerline.llm.text_arrays import blocks

SLICE = 1 << 19  # ones of the left matrix multiplied at once
BLOCK = 1 << 20  # bytes of short texts taken together
COMMON_PAIRS = 250_000  # most pairs whose counts are broadcast
LINKS = (
    "text_key bigint, a int, b int, times int, doc_id bigint, n_a bigint, n_b bigint, n_groups bigint,"
    " n_links bigint, groups_sha256 string"
)
SPACE_PIECE = "▁"
KNOWN_WORDS, KNOWN_LENGTH = 300_000, 40  # words whose pieces a task remembers, and their characters


@dataclass
class Ones:
    """The places of a sparse matrix's ones: those of row i are
    columns[starts[i]:starts[i + 1]], in ascending order."""

    starts: np.ndarray
    columns: np.ndarray

    def transposed(self, n_columns: int) -> Ones:
        rows = np.repeat(np.arange(len(self.starts) - 1, dtype=np.int32), np.diff(self.starts))
        counts = np.bincount(self.columns, minlength=n_columns)
        return Ones(np.concatenate([[0], np.cumsum(counts)]), rows[np.argsort(self.columns, kind="stable")])


def products(left: Ones, right: Ones) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows and columns of what is not zero in left x right, a slice of rows at a time."""
    low, n_rows = 0, len(left.starts) - 1
    while low < n_rows:
        high = max(low + 1, int(np.searchsorted(left.starts, left.starts[low] + SLICE, "right")) - 1)
        named = left.columns[left.starts[low] : left.starts[high]]
        sizes = right.starts[named + 1] - right.starts[named]
        rows = np.repeat(np.repeat(np.arange(low, high), np.diff(left.starts[low : high + 1])), sizes)
        # The gathered rows one after another: each begins where its place in ``right`` says.
        shift = right.starts[named] - np.concatenate([[0], np.cumsum(sizes)[:-1]])
        columns = right.columns[np.repeat(shift, sizes) + np.arange(len(rows))]
        key = rows * (int(columns.max(initial=0)) + 1) + columns
        if np.any(key[1:] < key[:-1]):
            order = np.argsort(key, kind="stable")
            rows, columns, key = rows[order], columns[order], key[order]
        first = np.flatnonzero(np.diff(key, prepend=-1))
        yield rows[first], columns[first]
        low = high


@lru_cache(maxsize=2)
def byte_tokenizer(path: str) -> tuple[tiktoken.Encoding, pa.Array]:
    """The tokenizer of a byte-level vocabulary file, and the bytes of each id. Its special
    tokens are left out, so their strings are ordinary text."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    value = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    content = json.loads(Path(path).read_text(encoding="utf-8"))
    special = {t["content"] for t in content.get("added_tokens", [])}
    ranks = {bytes(map(value.get, t)): i for t, i in content["model"]["vocab"].items() if t not in special}
    table = [b""] * (max(ranks.values()) + 1)
    for token, i in ranks.items():
        table[i] = token
    return tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}), pa.array(table, pa.binary())


@lru_cache(maxsize=2)
def piece_tokenizer(path: str) -> tuple[SentencePieceProcessor, pa.Array]:
    """The tokenizer of a piece model, and the bytes of each id."""
    model = SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    if any(SPACE_PIECE in p.lstrip(SPACE_PIECE) for p in pieces):
        raise ValueError("pieces that reach over a space are not supported")
    table = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace(SPACE_PIECE, " ").encode() for i, p in enumerate(pieces)]
    return model, pa.array(table, pa.binary())


@lru_cache(maxsize=2)
def _known_pieces(path: str) -> dict[str, list[int]]:
    """What has been encoded with a piece model so far."""
    return {}


def word_pieces(words: list[str], path: str) -> list[list[int]]:
    """The pieces of words that begin with a space; only new words are encoded."""
    model, known = piece_tokenizer(path)[0], _known_pieces(path)
    if len(known) > KNOWN_WORDS:
        known.clear()
    new = [w for w in words if w not in known]
    # The model puts a space before what it encodes.
    found = model.encode([w[1:] for w in new], num_threads=1)
    lone = [model.piece_to_id(SPACE_PIECE)]
    fresh = dict(zip(new, [x or lone for x in found], strict=True))
    known.update({w: x for w, x in fresh.items() if len(w) <= KNOWN_LENGTH})
    return [fresh.get(w) or known[w] for w in words]


def _lists(ids: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), ids)


def byte_tokens(texts: pa.Array, path: str) -> pa.ListArray:
    encoding, _ = byte_tokenizer(path)
    ids = [encoding.encode_to_numpy(t, disallowed_special=()) for t in texts.to_pylist()]
    return _lists(pa.array(np.concatenate([*ids, np.zeros(0, np.uint32)]).astype(np.int32)), np.array([len(x) for x in ids], np.int64))


def piece_tokens(texts: pa.Array, path: str) -> pa.ListArray:
    """Tokens of texts that begin with a space. No piece reaches over a space that follows
    something else, so each different word with the spaces before it is encoded once."""
    _, _, block = next(blocks(texts, texts.nbytes + 1))
    space = block.data == 32
    begins = space.copy()
    begins[1:] &= ~space[:-1]
    begins[block.bounds[:-1]] = True
    at = np.flatnonzero(begins)
    offsets = pa.py_buffer(np.append(at, len(block.data)).astype(np.int64))
    words = pa.Array.from_buffers(pa.large_string(), len(at), [None, offsets, pa.py_buffer(block.data)]).dictionary_encode()
    found = word_pieces(words.dictionary.to_pylist(), path)
    sizes = np.array([len(x) for x in found], np.int64)
    known = _lists(pa.array(np.fromiter(chain.from_iterable(found), np.int32, int(sizes.sum()))), sizes)
    tokens = known.take(words.indices)
    ends = np.concatenate([[0], np.cumsum(sizes[words.indices.to_numpy()])])
    return pa.ListArray.from_arrays(pa.array(ends[np.searchsorted(at, block.bounds)], pa.int32()), tokens.flatten())


def _whole(tokens: pa.ListArray, table: pa.Array, texts: pa.Array) -> pa.Array:
    """Whether the joined bytes of a text's tokens are the text's."""
    joined = pc.binary_join(pa.ListArray.from_arrays(tokens.offsets, table.take(tokens.values)), b"")
    return pc.equal(joined, texts.cast(pa.binary()))


class Alignment:
    """The tokens of a block of texts, their groups and their links."""

    def __init__(self, a: pa.ListArray, b: pa.ListArray, a_table: pa.Array, b_table: pa.Array):
        self.ids = [x.flatten().to_numpy() for x in (a, b)]
        self.bounds = [np.concatenate([[0], np.cumsum(pc.list_value_length(x).to_numpy())]) for x in (a, b)]
        sizes = [pc.binary_length(t).to_numpy() for t in (a_table, b_table)]
        self.ends = [np.cumsum(size[ids], dtype=np.int64) for size, ids in zip(sizes, self.ids, strict=True)]
        self.cuts = np.intersect1d(*self.ends, assume_unique=True)
        self.groups = [np.searchsorted(self.cuts, ends) for ends in self.ends]

    def overlaps(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Places of tokens that share bytes."""
        size = int(self.ends[0][-1]) if len(self.ends[0]) else 0
        covers = [Ones(np.concatenate([[0], ends]), np.arange(size, dtype=np.int32)) for ends in self.ends]
        return products(covers[0], covers[1].transposed(size))

    def group_links(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Places of tokens that share a group."""
        a, b = (Ones(np.arange(len(g) + 1), g) for g in self.groups)
        return products(a, b.transposed(len(self.cuts)))

    def group_texts(self) -> list[str]:
        """Per text its groups, like ``1,2|3;4|5``: the first tokenizer's ids, then the other's."""
        sides = []
        for ids, groups in zip(self.ids, self.groups, strict=True):
            sizes = np.bincount(groups, minlength=len(self.cuts))
            sides.append(pc.binary_join(_lists(pa.array(ids).cast(pa.string()), sizes), ","))
        both = pc.binary_join_element_wise(*sides, "|")
        return pc.binary_join(_lists(both, self.n_groups()), ";").to_pylist()

    def n_groups(self) -> np.ndarray:
        last = np.concatenate([[0], self.ends[0]])[self.bounds[0]]
        return np.diff(np.searchsorted(self.cuts, last, "right"))


def _records(doc_ids: pa.Array, texts: pa.Array, files: tuple[str, str], shared: str, key: int) -> Iterator[pa.RecordBatch]:
    """A row per text, then a row per text and pair of linked ids."""
    tables = byte_tokenizer(files[0])[1], piece_tokenizer(files[1])[1]
    spaced = pc.binary_join_element_wise("", texts, " ")
    tokens = byte_tokens(spaced, files[0]), piece_tokens(spaced, files[1])
    good = pc.and_(pc.greater(pc.binary_length(texts), 0), pc.and_(*[_whole(t, b, spaced) for t, b in zip(tokens, tables, strict=True)]))
    rows = np.flatnonzero(good.to_numpy(zero_copy_only=False))
    found = Alignment(*[t.take(pa.array(rows)) for t in tokens], *tables)
    n_links, pairs = np.zeros(len(texts), np.int64), [np.zeros(0, np.int64)]
    width = len(tables[1])
    for a, b in found.overlaps() if shared == "bytes" else found.group_links():
        row = rows[np.searchsorted(found.bounds[0], a, "right") - 1]
        n_links += np.bincount(row, minlength=len(texts))
        pairs.append((row * len(tables[0]) + found.ids[0][a]) * width + found.ids[1][b])
    pair, times = np.unique(np.concatenate(pairs), return_counts=True)
    names = [c.split()[0] for c in LINKS.split(",")]

    def spread(values: np.ndarray) -> pa.Array:
        out = np.zeros(len(texts), np.int64)
        out[rows] = values
        return pa.array(out)

    hashes = [""] * len(texts)
    for row, text in zip(rows, found.group_texts(), strict=True):
        hashes[row] = hashlib.sha256(text.encode()).hexdigest()
    counts = [spread(np.diff(found.bounds[0])), spread(np.diff(found.bounds[1])), spread(found.n_groups()), pa.array(n_links)]
    keys = np.arange(key, key + len(texts))
    none = pa.nulls(len(texts), pa.int32())
    yield pa.RecordBatch.from_arrays([pa.array(keys), none, none, none, doc_ids, *counts, pa.array(hashes, pa.string())], names)
    row, ids = np.divmod(pair, len(tables[0]) * width)
    linked = [pa.array(keys[row]), *[pa.array(x.astype(np.int32)) for x in (ids // width, ids % width, times)]]
    empty = [pa.nulls(len(pair), kind) for kind in [pa.int64()] * 5 + [pa.string()]]
    yield pa.RecordBatch.from_arrays([*linked, *empty], names)


def linked_tokens(docs: DataFrame, byte_vocabulary: str, piece_model: str, shared: str = "bytes") -> DataFrame:
    """Tokens of two tokenizers that stand for the same part of a text.

    ``byte_vocabulary`` is the JSON file of a byte-level tokenizer (a), ``piece_model`` that
    of a piece tokenizer with byte fallback (b). Tokens are linked if they share bytes or,
    with ``shared="groups"``, if no end that both tokenizers have lies between them.

    The result has one row per text, with doc_id, its numbers of tokens, groups and links and
    the hash of its groups, and one row per text and pair of linked ids (a, b), with how often
    it links them. ``text_key`` tells which text; rows of texts have no a and b. Null and empty
    texts, and texts that a tokenizer alters, have no tokens; repeated rows stay apart.
    """
    files = (byte_vocabulary, piece_model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = TaskContext.get().partitionId() << 36
        for batch in batches:
            texts = pc.fill_null(batch.column("text"), "")
            for low, high, _ in blocks(texts, BLOCK):
                yield from _records(batch.column("doc_id").slice(low, high - low), texts.slice(low, high - low), files, shared, key)
                key += high - low

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, LINKS)


def align_tokenizers(docs: DataFrame, byte_vocabulary: str, piece_model: str) -> DataFrame:
    """How well each document's tokens of two tokenizers match, by the links of all documents.

    A pair of ids counts the documents that link it. Per row of ``docs``: doc_id, n_a, n_b,
    n_groups, n_links, groups_sha256, n_best (links to an id that a's id is linked with in
    most documents, ties included) and count_sum (the counts of all links). Texts without
    tokens have zeros and an empty hash.
    """
    found = saved(linked_tokens(docs, byte_vocabulary, piece_model), "token-links")
    links = found.where("a IS NOT NULL").select("text_key", "a", "b", "times")
    pairs = saved(links.groupBy("a", "b").agg(F.count(F.lit(1)).alias("documents")), "token-pairs")
    best = pairs.groupBy(F.col("a").alias("best_a")).agg(F.max("documents").alias("most"))
    counts = pairs.join(best, F.col("a") == F.col("best_a")).select("a", "b", "documents", (F.col("documents") == F.col("most")).alias("best"))
    # At most COMMON_PAIRS pairs can be in so many documents.
    total = pairs.agg(F.coalesce(F.sum("documents"), F.lit(0))).first()[0]
    common = F.col("documents") * COMMON_PAIRS >= total
    known = links.join(F.broadcast(counts.where(common)), ["a", "b"], "left")
    sums = [F.sum(F.col("times") * F.col("best").cast("long")).alias("n_best"), F.sum(F.col("times") * F.col("documents")).alias("count_sum")]
    rare = known.where("documents IS NULL").select("text_key", "a", "b", "times").join(counts.where(~common), ["a", "b"])
    parts = known.where("documents IS NOT NULL").groupBy("text_key").agg(*sums).union(rare.groupBy("text_key").agg(*sums))
    scores = parts.groupBy(F.col("text_key").alias("scored")).agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    texts = found.where("a IS NULL").drop("a", "b", "times")
    return texts.join(scores, F.col("text_key") == F.col("scored"), "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256",
    )
