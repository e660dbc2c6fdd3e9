"""Toxicity scores learned by weak supervision.

Many simple voters look at a text: word stems that a sample of labelled documents ties to
toxic texts, a short lexicon of insults, patterns such as masked swear words, and the
given label itself. A generative label model estimates how reliable each voter is and how
far voters merely repeat one another, and gives every sample document a probability of
being toxic. A linear classifier on hashed words and stems learns these probabilities and
scores all documents.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.text_arrays import LOWER_VALUES, Texts, blocks, mix, range_hashes

INSULTS = """
idiot moron stupid loser scum trash worthless pathetic disgusting clown dumb jerk imbecile
filth vermin retard bastard freak creep garbage
""".split()
# Masked swear words, threats and name-calling.
PATTERNS = (r"\b[a-z][*@#]{2,}[a-z]?\b", r"(?i)\b(kill|hate) (you|them|yourself)\b", r"(?i)\byou('re| are)? (an? )?(idiot|moron|loser)")
STEMS = (4, 5, 6)  # bytes
NOT_LETTERS = np.ones(256, bool)
NOT_LETTERS[65:91] = NOT_LETTERS[97:123] = NOT_LETTERS[128:] = False
FILTER_BITS = 20


def word_features(block: Texts) -> tuple[np.ndarray, np.ndarray]:
    """For every word of a block and each of its stems: the text's place and a hash."""
    starts, ends, bounds = block.words(NOT_LETTERS)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    values = LOWER_VALUES[block.data]
    found = [(text, range_hashes(values, starts, ends))]
    for size in STEMS:
        long = ends - starts > size
        found.append((text[long], ~range_hashes(values, starts[long], starts[long] + size)))
    return np.concatenate([t for t, _ in found]), np.concatenate([h for _, h in found])


def _word_hashes(words: list[str]) -> np.ndarray:
    data = np.frombuffer(" ".join(words).encode(), np.uint8)
    starts, ends, _ = Texts(data, np.array([0, len(data)])).words()
    return range_hashes(LOWER_VALUES[data], starts, ends)


@dataclass
class ToxicityModel:
    """Hashed features in order, their weights, and those of the lexicon and of no feature."""

    features: np.ndarray
    weights: np.ndarray
    lexicon: float
    bias: float

    def __post_init__(self) -> None:
        known = np.concatenate([self.features, _word_hashes(INSULTS)])
        self.filter = np.zeros(1 << FILTER_BITS, bool)
        self.filter[known & np.uint64((1 << FILTER_BITS) - 1)] = True

    def scores(self, block: Texts) -> np.ndarray:
        text, features = word_features(block)
        likely = self.filter[features & np.uint64((1 << FILTER_BITS) - 1)]
        text, features = text[likely], features[likely]
        insulting = np.zeros(len(block.bounds) - 1, bool)
        insulting[text[np.isin(features, _word_hashes(INSULTS))]] = True
        total = self.bias + self.lexicon * insulting
        if len(self.features):
            place = np.minimum(np.searchsorted(self.features, features), len(self.features) - 1)
            known = self.features[place] == features
            pairs = np.unique(text[known] * len(self.features) + place[known])  # a feature counts once a text
            total += np.bincount(pairs // len(self.features), self.weights[pairs % len(self.features)], len(total))
        return 1 / (1 + np.exp(-total))


def _sample_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for low, high, block in blocks(batch.column("text")):
            text, features = word_features(block)
            order = np.argsort(text, kind="stable")
            cuts = np.searchsorted(text[order], np.arange(high - low + 1))
            rows += [np.unique(features[order[a:b]]).view(np.int64) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        votes = [[bool(re.search(p, t or "")) for p in PATTERNS] for t in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("toxic"), pa.array(rows, pa.list_(pa.int64())), pa.array(votes, pa.list_(pa.bool_()))],
            ["toxic", "features", "patterns"],
        )


def _distinct(rows: list[np.ndarray]) -> list[int]:
    """The rows that are no near copy of an earlier one, by eight minimum hashes: a much
    copied toxic document must not make all of its words look toxic."""
    seen: Counter[tuple[int, int]] = Counter()
    kept = []
    for i, row in enumerate(rows):
        marks = [(k, int(mix(row + np.uint64(k + 1)).min())) for k in range(8)] if len(row) else []
        if sum(m in seen for m in marks) < 4:
            kept.append(i)
            seen.update(marks)
    return kept


def label_posteriors(votes: np.ndarray, labels: np.ndarray, rounds: int = 15) -> np.ndarray:
    """Probability of the positive class for each row of binary ``votes``.

    Expectation maximisation over how often each voter fires in either class. The given
    labels are one more voter. Voters that fire together share their say in proportion
    to their correlation.
    """
    votes = np.column_stack([labels, votes]).astype(float)
    spread = votes.std(axis=0) > 0
    together = np.zeros((votes.shape[1],) * 2)
    if spread.any():
        together[np.ix_(spread, spread)] = np.abs(np.atleast_2d(np.corrcoef(votes[:, spread].T)))
    np.fill_diagonal(together, 0)
    together[together < 0.3] = 0
    say = 1 / (1 + together.sum(axis=0))
    say[0] = 1
    belief = np.where(labels > 0, 0.95, 0.05)
    for _ in range(rounds):
        odds = np.log((belief.sum() + 1) / ((1 - belief).sum() + 1))
        rates = [(votes.T @ b + 0.5) / (b.sum() + 1) for b in (belief, 1 - belief)]
        fires, silent = np.log(rates[0] / rates[1]), np.log((1 - rates[0]) / (1 - rates[1]))
        total = odds + votes @ (say * fires) + (1 - votes) @ (say * silent)
        belief = 1 / (1 + np.exp(-np.clip(total, -30, 30)))
    return belief


def learn_toxicity(labelled: DataFrame, docs: DataFrame, most: int = 12_000) -> ToxicityModel | None:
    """Learn from at most ``most`` of the rows (doc_id, toxic) in ``labelled`` and their
    texts: those with the smallest hash of their id. None if no row has a label."""
    turn = F.xxhash64("doc_id")
    chosen = labelled.where("toxic IS NOT NULL AND doc_id IS NOT NULL").orderBy(turn, "doc_id").limit(most)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id", F.col("toxic").cast("int").alias("toxic"))), "doc_id")
    found = texts.select("toxic", "text").mapInArrow(_sample_features, "toxic int, features array<bigint>, patterns array<boolean>").toArrow()
    rows = [np.asarray(x.values, np.int64).view(np.uint64) for x in found["features"]]
    if not rows:
        return None
    # The order in which executors answer must not matter.
    order = sorted(range(len(rows)), key=lambda i: (len(rows[i]), rows[i].tobytes()))
    order = [order[i] for i in _distinct([rows[i] for i in order])]
    rows = [rows[i] for i in order]
    labels = np.array([found["toxic"][i].as_py() for i in order]) > 0
    patterns = np.array([found["patterns"][i].as_py() for i in order])

    doc = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    features, column, count = np.unique(np.concatenate(rows), return_inverse=True, return_counts=True)
    toxic = np.bincount(column, labels[doc], len(features))
    base = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    share = np.clip(toxic / count, 1e-9, 1 - 1e-9)
    surprise = count * (share * np.log(share / base) + (1 - share) * np.log((1 - share) / (1 - base)))
    # Telling: more often toxic than chance would make any of so many features.
    telling = np.flatnonzero((share > 0.7) & (surprise > np.log(len(features) + 1) + 4.6))
    place = np.full(len(features), -1)
    place[telling] = np.arange(len(telling))
    use = place[column] >= 0
    doc, column = doc[use], place[column][use]
    insulting = np.array([np.isin(r, _word_hashes(INSULTS)).any() for r in rows])

    votes = np.zeros((len(rows), len(telling)), bool)
    votes[doc, column] = True
    target = label_posteriors(np.column_stack([votes, patterns, insulting]), labels)
    inputs = np.column_stack([votes, insulting, np.ones(len(rows))]).astype(np.float32)
    weights = np.zeros(inputs.shape[1])
    decay = np.append(np.full(inputs.shape[1] - 1, 0.02), 0) / len(rows)
    for _ in range(25):  # Newton steps
        score = 1 / (1 + np.exp(-(inputs @ weights)))
        slope = inputs.T @ (score - target) + decay * len(rows) * weights
        curve = (inputs * (score * (1 - score) + 1e-4)[:, None]).T @ inputs + np.diag(decay * len(rows) + 1e-3)
        weights -= np.clip(np.linalg.solve(curve, slope), -2, 2)
    return ToxicityModel(features[telling], weights[:-2], float(weights[-2]), float(weights[-1]))


def score_toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """Per document: doc_id and score, the probability that it is toxic.

    Every word of the text counts, once per text. Null and empty texts score like a text
    without any telling word; without a model every score is 0. Repeated rows score alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros(0)]
            for low, high, block in blocks(batch.column("text")):
                found.append(shared.value.scores(block) if shared.value else np.zeros(high - low))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.concatenate(found))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id bigint, score double")
