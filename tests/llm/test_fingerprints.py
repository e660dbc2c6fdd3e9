"""Fingerprints that add up, and texts with exchanged endings."""

import hashlib

import numpy as np
import pytest

from ledgerline.llm.fingerprints import as_text, fingerprint_documents, fingerprints, from_text, likeness

random = np.random.default_rng(8)
LEXICON = ["".join(random.choice(list("abcdefghijklmnopéß"), 6)) for _ in range(20_000)]


def prose(lines, seed):
    chosen = np.random.default_rng(seed)
    return "\n".join(" ".join(chosen.choice(LEXICON, 12)) for _ in range(lines))


def test_sums_tell_equal_paragraphs_in_any_order():
    text = prose(6, 1)
    lines = text.split("\n")
    whole, mixed, changed, empty, breaks = fingerprints([text, "\n".join(lines[::-1]), text + "!", "", "\n\n"])
    assert (whole == mixed).all() and not (whole == changed).all() and not (empty == breaks).all()
    assert (fingerprints(lines).sum(axis=0, dtype=np.uint32) == whole).all()
    shorter = fingerprints(["\n".join(lines[:2] + lines[3:])])[0]
    assert (whole - fingerprints([lines[2]])[0] == shorter).all()
    assert (from_text(as_text(whole)) == whole).all()
    assert (fingerprints([text, "", text])[2] == whole).all()


def test_likeness_follows_what_texts_share():
    text = prose(40, 2)
    half = "\n".join(text.split("\n")[:20] + prose(20, 3).split("\n"))
    same, near, far = likeness(fingerprints([text] * 3), fingerprints([text, half, prose(40, 4)]))
    assert same == 1 and 0.35 < near < 0.75 and far < 0.3


@pytest.mark.parametrize("n", [0, 1, 2, 90])
def test_documents_are_edited_with_their_successor(spark, n):
    texts = [None if i % 11 == 5 else "" if i % 11 == 6 else prose(i % 7 + 1, i)[: i * 9] for i in range(n)]
    rows = [(i * 7 - 30, t, "x", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, part string, ahead int").repartition(5)
    got = {r.doc_id: r for r in fingerprint_documents(docs).collect()}
    assert len(got) == n
    for k, (i, text, *_) in enumerate(rows):
        text, following = text or "", texts[(k + 1) % n] or ""
        cut = len(text) - len(text) // 4
        edited = text[:cut] + following[: len(text) - cut]
        own, after, other = fingerprints([text, edited, following])
        row = got[i]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert (row.fingerprint, row.edited_fingerprint) == (as_text(own), as_text(after))
        assert row.near_next == pytest.approx(likeness(own[None], other[None])[0])
        assert row.near_edited == pytest.approx(likeness(own[None], after[None])[0])


def test_repeated_and_missing_ids(spark):
    rows = [(1, "b" * 8), (1, "a" * 8), (1, "a" * 8), (2, "c" * 8), (None, "d" * 8)]
    got = fingerprint_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    ends = ["aaaaaaaa", "aaaaaabb", "bbbbbbcc", "ccccccaa", "dddddd"]
    assert sorted(r.edited_sha256 for r in got) == sorted(hashlib.sha256(e.encode()).hexdigest() for e in ends)
    assert [r.near_next for r in got if r.doc_id is None] == [0]
