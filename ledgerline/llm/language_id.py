"""Language identification with a small byte-level convolutional network.

Texts are cut into windows of fixed length. Filters over two, three and four neighbouring
bytes run along each window, the strongest response of each filter is kept, and a softmax
layer turns these into language probabilities, which are averaged over the whole text.
The network is trained in numpy on a bounded sample of labelled windows; when it is
applied, its filters are folded into tables that are indexed by pairs of bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.text_arrays import blocks

WINDOW = 128
WIDTHS = (2, 3, 4)
FILTERS = 10
EMBEDDING = 8
UNKNOWN = "und"
STEP = 256  # windows looked at together, few enough to stay in the processor's cache


@dataclass
class LanguageModel:
    """languages, and per filter width the response table of each byte pair."""

    languages: list[str]
    tables: list[list[np.ndarray]]  # per width: one table of pairs, or two
    bias: np.ndarray
    weights: np.ndarray
    offset: np.ndarray

    def pooled(self, windows: np.ndarray) -> np.ndarray:
        pairs = windows[:, :-1].astype(np.uint16) * 256 + windows[:, 1:]
        out = []
        for width, tables in zip(WIDTHS, self.tables, strict=True):
            hits = tables[0][pairs[:, : WINDOW - width + 1]]
            if len(tables) > 1:
                hits += tables[1][pairs[:, width - 2 :]]
            out.append(hits.max(axis=1))
        return np.maximum(np.concatenate(out, axis=1) + self.bias, 0)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        parts = [self.pooled(windows[i : i + STEP]) for i in range(0, len(windows), STEP)]
        return _softmax(np.concatenate(parts) @ self.weights + self.offset)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def cut_windows(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Windows of all texts, the last of each filled up with zeros, and each text's
    bounds among them."""
    lengths = np.diff(bounds)
    ends = np.concatenate([[0], np.cumsum(-(-lengths // WINDOW))])
    windows = np.zeros(int(ends[-1]) * WINDOW, np.uint8)
    windows[np.arange(len(data)) + np.repeat(ends[:-1] * WINDOW - bounds[:-1], lengths)] = data
    return windows.reshape(-1, WINDOW), ends


def train(windows: np.ndarray, labels: list[str], steps: int = 1200, batch: int = 64, seed: int = 5) -> LanguageModel:
    """Fit the network with Adam on windows (rows of WINDOW bytes) and their languages. The
    steps do not depend on how many windows there are, so few are seen more often."""
    random = np.random.default_rng(seed)
    languages = sorted(set(labels))
    target = np.array([languages.index(x) for x in labels])
    f32 = lambda *shape: random.normal(0, 1, shape).astype(np.float32)
    params = [f32(256, EMBEDDING) * 0.5]
    params += [f32(w * EMBEDDING, FILTERS) * (w * EMBEDDING) ** -0.5 for w in WIDTHS]
    features = FILTERS * len(WIDTHS)
    params += [np.zeros(features, np.float32), f32(features, len(languages)) * 0.1, np.zeros(len(languages), np.float32)]
    first, second = ([np.zeros_like(p) for p in params] for _ in range(2))
    turns = -(-steps * batch // len(windows))
    order = np.concatenate([random.permutation(len(windows)) for _ in range(turns)])
    for step in range(1, steps + 1):
        rows = order[(step - 1) * batch : step * batch]
        grads = _gradients(params, windows[rows], target[rows])
        for p, g, m, v in zip(params, grads, first, second, strict=True):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            p -= 0.004 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    embedding, *filters = params[: 1 + len(WIDTHS)]
    tables = []
    for width, weights in zip(WIDTHS, filters, strict=True):
        one = [embedding @ weights[k * EMBEDDING : (k + 1) * EMBEDDING] for k in range(width)]
        pair = lambda a, b: (a[:, None] + b[None]).reshape(-1, FILTERS)
        zero = np.zeros_like(one[0])
        tables.append([pair(one[0], one[1])] + ([pair(one[2], one[3])] if width == 4 else [pair(zero, one[2])] if width == 3 else []))
    return LanguageModel(languages, tables, *params[-3:])


def _gradients(params: list[np.ndarray], windows: np.ndarray, target: np.ndarray) -> list[np.ndarray]:
    embedding, *filters = params[: 1 + len(WIDTHS)]
    bias, weights, offset = params[-3:]
    n = len(windows)
    inputs, places, pooled = [], [], []
    for width, kernel in zip(WIDTHS, filters, strict=True):
        spans = np.lib.stride_tricks.sliding_window_view(windows, width, axis=1)
        hits = embedding[spans].reshape(n, spans.shape[1], -1) @ kernel
        place = hits.argmax(axis=1)
        places.append(place)
        inputs.append(spans)
        pooled.append(np.take_along_axis(hits, place[:, None], axis=1)[:, 0])
    raw = np.concatenate(pooled, axis=1) + bias
    hidden = np.maximum(raw, 0)
    error = _softmax(hidden @ weights + offset)
    error[np.arange(n), target] -= 1
    error /= n
    back = (error @ weights.T) * (raw > 0)
    embedding_grad = np.zeros_like(embedding)
    filter_grads = []
    for k, (spans, place, kernel) in enumerate(zip(inputs, places, filters, strict=True)):
        part = back[:, k * FILTERS : (k + 1) * FILTERS]
        chosen = spans[np.arange(n)[:, None], place]  # the bytes under each filter's maximum
        seen = embedding[chosen].reshape(n, FILTERS, -1)
        filter_grads.append(np.einsum("nfe,nf->ef", seen, part))
        flow = np.einsum("nf,ef->nfe", part, kernel).reshape(n, FILTERS, -1, EMBEDDING)
        np.add.at(embedding_grad, chosen.ravel(), flow.reshape(-1, EMBEDDING))
    return [embedding_grad, *filter_grads, back.sum(axis=0), hidden.T @ error, error.sum(axis=0)]


def training_windows(labelled: DataFrame, per_language: int = 1000) -> tuple[np.ndarray, list[str]]:
    """One window each of at most ``per_language`` documents of every language.

    The documents with the smallest hash of their id are taken, and the window starts at a
    place that the same hash picks, so the sample does not depend on how rows are stored.
    Up to 1,000 rows a language, Spark cuts the ranking before it shuffles.
    """
    turn = F.xxhash64("doc_id", "lang")
    order = Window.partitionBy("lang").orderBy("turn", "doc_id")
    start = F.pmod("turn", F.greatest(F.length("text") - WINDOW, F.lit(1))).cast("int") + 1
    usable = labelled.where("lang IS NOT NULL AND length(text) > 0").select(
        "doc_id", "lang", turn.alias("turn"), F.col("text")
    ).withColumn("piece", F.col("text").substr(start, F.lit(WINDOW))).drop("text")
    rows = usable.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= per_language)
    rows = rows.orderBy("lang", "turn", "doc_id").select("lang", "piece").collect()
    windows = np.zeros((len(rows), WINDOW), np.uint8)
    for window, row in zip(windows, rows, strict=True):
        piece = np.frombuffer(row.piece.encode()[:WINDOW], np.uint8)
        window[: len(piece)] = piece
    return windows, [r.lang for r in rows]


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Per document: doc_id, lang_pred and score, the mean probability of that language.

    Every window of the text counts. A text that is null, empty or without a letter, and
    any text if there is no model, is ``und`` with score 0. Repeated rows get a row each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            texts = batch.column("text")
            names, scores = [], []
            for low, high, block in blocks(texts):
                if model is not None and len(block.data):
                    windows, bounds = cut_windows(block.data, block.bounds)
                    total = np.concatenate([[np.zeros(len(model.languages))], np.cumsum(model.probabilities(windows), axis=0, dtype=float)])
                    mean = (total[bounds[1:]] - total[bounds[:-1]]) / np.maximum(np.diff(bounds), 1)[:, None]
                for i in range(low, high):
                    if model is None or not any(map(str.isalpha, texts[i].as_py() or "")):
                        names.append(UNKNOWN)
                        scores.append(0.0)
                    else:
                        best = int(mean[i - low].argmax())
                        names.append(model.languages[best])
                        scores.append(min(1.0, float(mean[i - low, best])))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id bigint, lang_pred string, score double")


def fold(doc_id: Column, folds: int) -> Column:
    """A document's fold: the CRC-32 of its id as text, modulo ``folds``."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(folds))


def learn_languages(docs: DataFrame, per_language: int = 1000) -> LanguageModel | None:
    """A model of the languages that ``docs`` (doc_id, text, lang) are labelled with, or
    None if no document is."""
    windows, labels = training_windows(docs, per_language)
    return train(windows, labels) if labels else None
