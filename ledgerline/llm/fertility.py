"""Quality rules from how public tokenizers split a text.

To each vocabulary, clean prose of a language has a typical number of characters per token, few tokens that
hold only part of a character, and a token entropy that grows steadily with length. The
bands of what is typical are medians and median deviations over the distinct texts of a
language and size class; texts far outside a band are rejected. Near copies are told by
sketches of their runs of five words, and count as one text.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator, Sequence
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.saved import saved
from ledgerline.llm.text_arrays import BYTE_VALUES, SPACE, blocks, covered, inner_windows, mix, range_hashes, window_hashes

VOCABULARIES = ("byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken")
# How the vocabularies' texts were split before its merges were learned.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
BANDS, BAND_BINS = 8, 4  # numbers in a sketch, and least hashes behind each
FEW = 20  # distinct texts that a band needs at least, if the language has them
MEASURES = ["chars_per_token", "byte_share", "entropy"]
COLUMNS = (
    "doc_id bigint, lang string, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint,"
    " n_repeat_words bigint, sketch array<bigint>, n_tokens bigint"
)


def measure_names(vocabulary: int) -> list[str]:
    """The measures' columns for a vocabulary by its number: chars_per_token, chars_per_token_2."""
    return [f"{m}_{vocabulary + 1}" if vocabulary else m for m in MEASURES]


@lru_cache(maxsize=2)
def tokenizer(path: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The tokenizer of a rank file, and which of its tokens hold part of a character."""
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, Path(path).read_bytes().splitlines())}
    partial = np.zeros(max(ranks.values()) + 1, bool)
    for token, rank in ranks.items():
        partial[rank] = token.decode("utf-8", "replace").count("�") > 0
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}), partial


def token_measures(text: str, path: str) -> tuple[int, float, float, float]:
    """Tokens, characters per token, share of partial characters, entropy in bits."""
    encoding, partial = tokenizer(path)
    tokens = np.array(encoding.encode_ordinary(text), np.int32)
    if not len(tokens):
        return 0, 0.0, 0.0, 0.0
    ordered = np.sort(tokens)
    share = np.diff(np.append(np.flatnonzero(np.diff(ordered, prepend=-1)), len(tokens))) / len(tokens)
    return len(tokens), len(text) / len(tokens), float(partial[tokens].mean()), float(-(share * np.log2(share)).sum())


def sketches(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """BANDS numbers for each text of a block. Runs of five words are dealt to bins by their
    hash, and a number stands for the least hashes of some bins, so two texts have it in common
    only if most of their runs are the same."""
    runs, texts = window_hashes(words, 5), np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    inner = np.flatnonzero(inner_windows(bounds, 5)[: len(runs)])
    short = np.flatnonzero((np.diff(bounds) < 5)[texts])  # these are told by their words
    hashes = mix(np.concatenate([runs[inner], words[short]]))
    bins = BANDS * BAND_BINS
    least = np.full((len(bounds) - 1) * bins, np.iinfo(np.uint64).max, np.uint64)
    at = texts[np.concatenate([inner, short])] * bins + (hashes % np.uint64(bins)).astype(np.int64)
    np.minimum.at(least, at, hashes)
    found = np.arange(BANDS, dtype=np.uint64)
    for k in range(BAND_BINS):
        found = mix(found ^ least.reshape(-1, BANDS, BAND_BINS)[:, :, k])
    return found.view(np.int64)


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [x for x in text.split("\n") if x.strip(" \t\r\x0b\x0c")]
    return len(lines) - len(set(lines))


def measures(docs: DataFrame, vocabularies: Sequence[str]) -> DataFrame:
    """Per document the counts of words, symbols and repeats, the first vocabulary's number of
    tokens, and the token measures of each vocabulary."""
    kinds = [f"{name} double" for k in range(len(vocabularies)) for name in measure_names(k)]
    schema = ", ".join([COLUMNS, *kinds])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for low, high, block in blocks(batch.column("text")):
                starts, ends, bounds = block.words()
                hashes = range_hashes(BYTE_VALUES[block.data], starts, ends)
                runs, known = window_hashes(hashes, 5), sketches(hashes, bounds).tolist()
                total = lambda mask: np.diff(np.concatenate([[0], np.cumsum(mask)])[block.bounds])
                chars = total(~SPACE[block.data] & (block.data & 0xC0 != 0x80))
                symbols = total(SYMBOLS[block.data])
                for i, text in enumerate(batch.column("text").slice(low, high - low).to_pylist()):
                    text = text or ""
                    words, again = int(bounds[i + 1] - bounds[i]), 0
                    if words > 5:
                        found, which, count = np.unique(runs[bounds[i] : bounds[i + 1] - 4], return_inverse=True, return_counts=True)
                        if len(found) < words - 4:
                            at = np.flatnonzero(count[which] > 1)
                            again = int(covered(at, at + 5, words).sum())
                    (n_tokens, *first), *others = (token_measures(text, v) for v in vocabularies)
                    counts = (words, int(chars[i]), int(symbols[i]), repeated_lines(text), again, known[i], n_tokens)
                    rows.append((*counts, *first, *(m for found in others for m in found[1:])))
            kinds = [pa.int64()] * 5 + [pa.list_(pa.int64()), pa.int64()] + [pa.float64()] * (len(MEASURES) * len(vocabularies))
            columns = list(zip(*rows, strict=True)) or [()] * len(kinds)
            arrays = [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("lang"), *arrays], [c.split()[0] for c in schema.split(",")]
            )

    plain = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("lang").cast("string").alias("lang"), "text")
    return plain.mapInArrow(run, schema)


def _same_class(a: DataFrame, b: DataFrame):
    return a["lang"].eqNullSafe(b["lang"]) & (a["size_class"] == b["size_class"])


def _distinct_texts(found: DataFrame, names: list[str]) -> DataFrame:
    """lang, size_class and the measures of one text of each group of near copies: texts whose
    most common number in their sketches is the same. Equal texts are merged before anything is joined."""
    same = ["lang", "size_class", "sketch"]
    texts = found.where("n_words > 0").groupBy(*same).agg(F.min(F.struct("doc_id", *names)).alias("first"), F.count(F.lit(1)).alias("copies"))
    texts = saved(texts, "sketched-texts").select("*", F.explode("sketch").alias("number"))
    common = texts.groupBy("number").agg(F.sum("copies").alias("times"))
    # Most numbers belong to one text only; without a row here they count once.
    known = texts.join(common.where("times > 1"), "number", "left")
    group = F.max(F.struct(F.coalesce("times", F.lit(1)), "number")).alias("group")
    grouped = known.groupBy(*same).agg(group, F.min("first").alias("first"))
    first = grouped.groupBy("lang", "size_class", "group").agg(F.min("first").alias("first"))
    return first.select("lang", "size_class", *[f"first.{c}" for c in names])


def _bands(texts: DataFrame, names: list[str]) -> DataFrame:
    """Per lang and size_class the median (_mid) and median deviation (_dev) of each measure.

    A class with fewer than ``FEW`` texts takes in the nearest classes of its language until
    it has as many. No deviation is smaller than the usual one of the language.
    """
    classes = texts.groupBy("lang", "size_class").agg(F.count(F.lit(1)).alias("n"))
    near = classes.select(F.col("lang").alias("near_lang"), F.col("size_class").alias("near_class"), F.col("n").alias("near_n"))
    pools = classes.join(near, F.col("lang").eqNullSafe(F.col("near_lang")))
    closer = Window.partitionBy("lang", "size_class").orderBy(F.abs(F.col("near_class") - F.col("size_class")))
    closer = closer.rangeBetween(Window.unboundedPreceding, -1)
    pools = pools.withColumn("before", F.coalesce(F.sum("near_n").over(closer), F.lit(0))).where(F.col("before") < FEW)
    pools = pools.select("lang", "size_class", "near_lang", "near_class")
    values = texts.select(F.col("lang").alias("of_lang"), F.col("size_class").alias("of_class"), *names)
    pooled = values.join(pools, F.col("of_lang").eqNullSafe(F.col("near_lang")) & (F.col("of_class") == F.col("near_class")))
    pooled = saved(pooled.select("lang", "size_class", (F.col("of_class") == F.col("size_class")).alias("own"), *names), "pooled-texts")
    median = lambda c: F.percentile_approx(c, 0.5, 1000)
    middle = saved(pooled.groupBy("lang", "size_class").agg(*[median(c).alias(f"{c}_mid") for c in names]), "medians")
    known = pooled.join(middle, _same_class(pooled, middle)).drop(middle["lang"], middle["size_class"])
    away = {c: F.abs(F.col(c) - F.col(f"{c}_mid")) for c in names}
    spread = known.groupBy("lang", "size_class").agg(*[median(away[c]).alias(f"{c}_dev") for c in names])
    usual = known.where("own").groupBy(F.col("lang").alias("usual_lang")).agg(*[median(away[c]).alias(f"{c}_usual") for c in names])
    bands = middle.join(spread, _same_class(middle, spread)).drop(spread["lang"], spread["size_class"])
    return bands.join(usual, F.col("lang").eqNullSafe(F.col("usual_lang"))).select(
        "lang", "size_class", *[f"{c}_mid" for c in names],
        *[F.greatest(f"{c}_dev", f"{c}_usual").alias(f"{c}_dev") for c in names],
    )


def judge_fertility(docs: DataFrame, vocabularies: Sequence[str] | None = None, width: float = 10.0, entropy_width: float = 4.0) -> DataFrame:
    """Every document with its measures, base_failed and kept.

    ``vocabularies`` are rank files, by default two in the folder TOKENIZER_DIR. A text
    fails the base rules with fewer than 10 words, or with over 20% of its words in
    repeated runs of five. Beyond that it is kept if, to every vocabulary, its characters per token and its share
    of partial characters are within ``width`` median deviations of the median of its
    language and size class, and its entropy is at most ``entropy_width`` of them below.
    Near copies count once in these medians, and classes with few texts borrow from the
    nearest ones. Null and empty texts fail; documents without a language form a group of
    their own; a repeated row is judged like the first.
    """
    paths = vocabularies or [os.path.join(os.environ["TOKENIZER_DIR"], v) for v in VOCABULARIES]
    names = [name for k in range(len(paths)) for name in measure_names(k)]
    found = saved(measures(docs, paths), "fertility")
    found = found.withColumn("size_class", F.floor(F.log2(F.greatest("n_tokens", F.lit(1))) * 2))
    bands = saved(_bands(saved(_distinct_texts(found, names), "distinct-texts"), names), "bands")
    judged = found.join(bands, _same_class(found, bands), "left").drop(bands["lang"], bands["size_class"])
    # A whole language can have almost no spread; the floors are what tokenizers vary by anyway.
    off = lambda c, floor: (F.col(c) - F.col(f"{c}_mid")) / F.greatest(F.col(f"{c}_dev"), F.lit(floor))
    typical = F.lit(True)
    for k in range(len(paths)):
        chars, partial, entropy = measure_names(k)
        typical &= (F.abs(off(chars, 0.02)) <= width) & (off(partial, 0.005) <= width) & (off(entropy, 0.04) >= -entropy_width)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return judged.withColumn("base_failed", failed).withColumn("kept", ~failed & F.coalesce(typical, F.lit(False)))
