"""Tokens of two tokenizers against a plain version that compares all of them."""

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ledgerline.llm import token_alignment
from ledgerline.llm.token_alignment import Ones, align_tokenizers, byte_tokenizer, linked_tokens, products

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
# Made up for the tests: spaces at the ends, other scripts, strings of special tokens, and
# a character that the piece tokenizer uses for a space.
TEXTS = [
    "The quick brown fox, jumping over 12,345 lazy dogs.", "x ", "  two  spaces   ", "Größenwahn; éventuellement\n\n\ttab", "中文字 и кириллица",
    "<|endoftext|> <s> </s> <0x0A>", "a▁b", "", None, " ", "The quick brown fox, again.", "😀😀 ½ ①", "word " * 3000,
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i if i != 4 else None, t, 1, "x") for i, t in enumerate([*TEXTS, TEXTS[0]])]
    return spark.createDataFrame(rows, "doc_id long, text string, a int, documents string")


def plain(texts):
    a_model, b_model = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    a_model.encode_special_tokens = True
    a_bytes, b_table = byte_tokenizer(FILES[0])[1].to_pylist(), token_alignment.piece_tokenizer(FILES[1])[1].to_pylist()
    found, documents = [], Counter()
    for text in texts:
        a, b = (a_model.encode(" " + text, add_special_tokens=False).ids, b_model.encode(text)) if text else ([], [])
        if any(b"".join(table[i] for i in ids) != (" " + (text or "")).encode() for table, ids in ((a_bytes, a), (b_table, b))):
            a, b = [], []
        spans = []
        for table, ids in ((a_bytes, a), (b_table, b)):
            ends = np.cumsum([len(table[i]) for i in ids]).tolist()
            spans.append(list(zip([0, *ends], ends, ids, strict=False)))
        cuts = sorted({s[1] for s in spans[0]} & {s[1] for s in spans[1]})
        links = []
        low = 0
        for start, end, i in spans[0]:
            while low < len(spans[1]) and spans[1][low][1] <= start:
                low += 1
            k = low
            while k < len(spans[1]) and spans[1][k][0] < end:
                links.append((i, spans[1][k][2]))
                k += 1
        names = [[",".join(str(s[2]) for s in side if before < s[1] <= cut) for side in spans] for before, cut in zip([0, *cuts], cuts, strict=False)] if len(cuts) < 500 else None
        groups = ";".join("|".join(n) for n in names) if names is not None else None
        found.append((len(a), len(b), len(cuts), links, groups))
        documents.update(set(links))
    most = defaultdict(int)
    for (i, _), n in documents.items():
        most[i] = max(most[i], n)
    for a, b, cuts, links, groups in found:
        best = sum(documents[x] == most[x[0]] for x in links)
        yield a, b, cuts, len(links), best, sum(documents[x] for x in links), None if groups is None else hashlib.sha256(groups.encode()).hexdigest() if a else ""


@pytest.mark.parametrize("common", [0.5, 250_000])
def test_links_and_groups_match_a_plain_version(docs, monkeypatch, common):
    monkeypatch.setattr(token_alignment, "COMMON_PAIRS", common)  # all counts joined, or most broadcast
    got = sorted(align_tokenizers(docs, *FILES).collect(), key=lambda r: (r.doc_id is None, r.doc_id))
    wanted = list(plain([*TEXTS, TEXTS[0]]))
    wanted = [*wanted[:4], *wanted[5:], wanted[4]]
    for row, want in zip(got, wanted, strict=True):
        assert (row.n_a, row.n_b, row.n_groups, row.n_links, row.n_best, row.count_sum) == want[:6], row.doc_id
        assert want[6] is None or row.groups_sha256 == want[6], row.doc_id
    assert align_tokenizers(docs.where("false"), *FILES).count() == 0


def test_group_links_hold_all_pairs_of_a_group(docs):
    one = docs.where("doc_id = 3")
    rows = linked_tokens(one, *FILES, shared="groups").collect()
    overlaps = {(r.a, r.b) for r in linked_tokens(one, *FILES).collect() if r.a is not None}
    assert overlaps <= {(r.a, r.b) for r in rows if r.a is not None}
    assert sum(r.times for r in rows if r.a is not None) == sum(r.n_links or 0 for r in rows)


def test_products_equal_dense_ones(monkeypatch):
    monkeypatch.setattr(token_alignment, "SLICE", 7)
    random = np.random.default_rng(3)
    left, right = random.random((20, 15)) < 0.3, random.random((15, 12)) < 0.3
    ones = [Ones(np.concatenate([[0], np.cumsum(m.sum(axis=1))]), np.nonzero(m)[1]) for m in (left, right)]
    found = np.zeros((20, 12), bool)
    for rows, columns in products(*ones):
        assert not found[rows, columns].any()
        found[rows, columns] = True
    assert (found == (left.astype(int) @ right.astype(int) > 0)).all()
    back = ones[1].transposed(12)
    assert (back.columns == np.nonzero(right.T)[1]).all()


def test_byte_tokenizer_equals_its_library_on_every_character():
    model = Tokenizer.from_file(FILES[0])
    model.encode_special_tokens = True
    encoding = byte_tokenizer(FILES[0])[0]
    known = [chr(c) for c in range(0x30000) if not 0xD800 <= c < 0xE000]
    texts = [f" a{c}b {c}1{c} {c}{c}." for c in known]
    off = [c for c, t, x in zip(known, texts, model.encode_batch(texts, add_special_tokens=False), strict=True) if encoding.encode_ordinary(t) != x.ids]
    assert not off, [hex(ord(c)) for c in off[:20]]
