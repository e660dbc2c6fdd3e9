"""Corpus operators against plain Python versions, on small texts made up for the tests."""

import hashlib
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import language_id, toxicity
from ledgerline.llm.decontaminate import contamination
from ledgerline.llm.fertility import judge_fertility
from ledgerline.llm.near_duplicates import near_duplicate_groups, super_minhash
from ledgerline.llm.repeated_passages import without_repeated_passages
from ledgerline.llm.shared_bytes import suffix_array, without_shared_bytes
from ledgerline.llm.source_mix import mix_sources
from ledgerline.llm.tool_calls import link_tool_calls
from ledgerline.llm.url_filter import judge_urls, labelled_urls

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
random = np.random.default_rng(11)
LEXICON = ["".join(random.choice(list("abcdeßé"), 5)) for _ in range(400)]


def prose(n, seed):
    return " ".join(np.random.default_rng(seed).choice(LEXICON, n))


PASSAGE = prose(70, 100)
TEXTS = [
    prose(120, 1),
    prose(120, 1),  # an exact copy
    prose(60, 1)[:-3] + "x " + prose(60, 2),
    prose(40, 3) + "\n" + PASSAGE + "\t" + prose(9, 4),
    PASSAGE + " " + prose(30, 5),
    "ab " * 90,  # repeats within one text
    "ab",
    "",
    None,
    "  \n\t ",
    "  ... !!",
    prose(3000, 6) + " " + PASSAGE,
]
ROWS = [(i * 3, text, "en", None if i % 4 == 3 else f"s{i % 4}", 5) for i, text in enumerate(TEXTS)]


@pytest.fixture(scope="module")
def docs(spark):
    """Texts with nulls, ties, repeats and an additional column named like internal ones."""
    rows = [(*row, "x") for row in ROWS]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, key string")


@pytest.fixture(scope="module")
def none(docs):
    return docs.where("false")


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_near_duplicates_match_all_pairs(docs, none):
    sets = {}
    for i, text, *_ in ROWS:
        words = WORD.findall((text or "").encode().lower())
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if len(sets[a] & sets[b]) * 100 >= 80 * len(sets[a] | sets[b]) > 0:
                    group[a] = group[b] = min(group[a], group[b])
    got = by_id(near_duplicate_groups(docs))
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in got.items()} == {
        i: (len(s), group[i], group[i] == i) for i, s in sets.items()
    }
    assert near_duplicate_groups(none).count() == 0


def test_few_links_among_many_altered_copies_are_found(spark):
    """600 copies of a text (made up for the test), each with four words replaced, are too
    unlike to be linked, but for ten pairs whose replaced words stand at the same places."""
    places = np.random.default_rng(5).permutation(list(combinations(range(5, 195, 5), 4)))
    texts = []
    for i in range(600):
        replaced = set(places[i - i % 2 if i < 20 else i].tolist())
        texts.append(" ".join(f"x{i}" if k in replaced else f"w{k}" for k in range(200)))
    got = by_id(near_duplicate_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert {i: r.component_id for i, r in got.items()} == {i: i - i % 2 if i < 20 else i for i in range(600)}


def test_super_minhash_estimates_similarity():
    items = np.random.default_rng(1).integers(0, 1 << 63, 3000).astype(np.uint64)
    shared = np.mean([np.mean(super_minhash(items[k : k + 1000]) == super_minhash(items[k + 200 : k + 1200])) for k in range(0, 1500, 100)])
    assert abs(shared - 800 / 1200) < 0.05


def test_repeated_passages_match_plain_search(docs, none):
    width, seen, words = 35, {}, {i: WORD.findall((t or "").encode()) for i, t, *_ in ROWS}
    for w in words.values():
        for k in range(len(w) - width + 1):
            seen[tuple(w[k : k + width])] = seen.get(tuple(w[k : k + width]), 0) + 1
    got = by_id(without_repeated_passages(docs, width))
    for i, w in words.items():
        gone = {k + j for k in range(len(w) - width + 1) if seen[tuple(w[k : k + width])] > 1 for j in range(width)}
        rest = b" ".join(x for k, x in enumerate(w) if k not in gone)
        assert (got[i].n_words, got[i].n_removed, got[i].kept_sha256) == (len(w), len(gone), hashlib.sha256(rest).hexdigest())
        assert WORD.findall((got[i].kept_text or "").encode()) == rest.split()
    assert without_repeated_passages(none).count() == 0


def test_shared_bytes_match_plain_search(docs, none):
    width, first, raw = 50, {}, {i: (t or "").encode() for i, t, *_ in ROWS}
    for i, t in raw.items():
        for k in range(len(t) - width + 1):
            first.setdefault(t[k : k + width], i)
    got = by_id(without_shared_bytes(docs, width))
    for i, t in raw.items():
        gone = {k + j for k in range(len(t) - width + 1) if first[t[k : k + width]] < i for j in range(width)}
        rest = bytes(b for k, b in enumerate(t) if k not in gone)
        assert (got[i].n_bytes, got[i].n_removed, bytes(got[i].kept)) == (len(t), len(gone), rest)
        assert got[i].n_spans == sum(k - 1 not in gone for k in gone)
    assert without_shared_bytes(none).count() == 0


@pytest.mark.parametrize("letters", [1, 2, 5])
def test_suffix_array_sorts_prefixes(letters):
    text = np.random.default_rng(letters).integers(97, 97 + letters, 300).astype(np.uint8)
    order = suffix_array(text, 20)
    starts = [text.tobytes()[i : i + 20] for i in order]
    assert sorted(order) == list(range(300)) and starts == sorted(starts)


def test_contamination_finds_items_and_short_items(spark, docs, none):
    items = [(7, PASSAGE.upper().replace(" ", ", ")), (10, prose(20, 3)), (8, "ab"), (9, None), (None, "zz")]
    got = by_id(contamination(docs, spark.createDataFrame(items, "item_id long, text string")))
    # A-Z only are lowered: the passage's other letters no longer agree once in upper case.
    assert 10 in got[9].items and got[9].n_hit >= 20 and got[9].contaminated
    assert (got[18].n_hit, got[18]["items"], got[18].contaminated) == (1, [8], True)
    assert (got[15].n_hit, got[24].n_words, got[24].contaminated) == (90, 0, False)
    assert contamination(docs, none.select(F.col("doc_id").alias("item_id"), "text")).where("n_hit > 0").isEmpty()


def test_mix_meets_targets(spark, none):
    rows = [(i, "w " * (1 + i % 7), ["a", "b", None][0 if i % 3 else i % 2 + 1]) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = mix_sources(docs, slice_rows=100).collect()
    for source in ("a", "b", None):
        own = [r for r in mix if r.source == source]
        assert own[0].source_size == sum(r.size for r in own)
        assert abs(sum(r.taken for r in own) - own[0].target) <= 7
    assert all(r.taken <= 2 * r.size for r in mix)
    assert {(r.doc_id, r.taken) for r in mix} == {(r.doc_id, r.taken) for r in mix_sources(docs.repartition(5), slice_rows=100).collect()}
    assert mix_sources(none).count() == 0


def test_tool_calls_are_linked_ordered_and_checked(spark):
    call = lambda i, name, args: '{"tool_calls":[{"id":"%s","name":"%s","arguments":%s}]}' % (i, name, args)
    rows = [
        (1, 0, "assistant", call("b", "add", '{"y":2,"x":"$a"}')),  # uses a later call
        (1, 1, "assistant", call("a", "add", '{"x":1, "y":2}')),
        (1, 2, "tool", '{"tool_call_id":"a","content":"3"}'),
        (1, 3, "tool", '{"tool_call_id":"b","content":"5"}'),
        (1, 4, "assistant", call("c", "add", '{"x":"one","z":0}')),
        (1, 5, "assistant", call("d", "add", '{"x":"$d","y":1}')),
        (2, 0, "assistant", "no json"), (2, 1, None, None), (None, 2, "tool", "{}"),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    tools = spark.createDataFrame([("add", "x", "integer", True), ("add", "y", "integer", True)], "name string, parameter string, type string, required boolean")
    got = {r.id: r for r in link_tool_calls(turns, tools).collect()}
    assert (got["a"].level, got["b"].level, got["d"].level) == (0, 1, None)
    assert got["a"].valid and got["b"].valid
    assert got["a"].json == '{"arguments":{"x":1,"y":2},"id":"a","name":"add","result":"3"}'
    assert got["c"].errors == ["no result", "missing y", "unknown z", "wrong type x"]


def test_fertility_counts_and_verdicts(docs, none):
    got = by_id(judge_fertility(docs))
    assert got[15].base_failed and got[15].n_repeat_words == 90
    assert (got[24].n_words, got[24].kept, got[30].n_words, got[30].word_chars) == (0, False, 3, 6)
    assert not got[0].base_failed and got[0].kept
    assert judge_fertility(none).count() == 0


def test_copies_do_not_set_what_is_typical(spark):
    """Made-up texts of one size: 40 more or less varied ones and 60 copies of the most varied."""
    texts = [" ".join(np.random.default_rng(i).choice(LEXICON[: 250 + 3 * i], 150)) for i in range(40)]
    rows = [(i, text, "en") for i, text in enumerate(texts + [texts[36]] * 60)]
    got = by_id(judge_fertility(spark.createDataFrame(rows, "doc_id long, text string, lang string")))
    assert all(r.kept for r in got.values())


def test_a_text_alone_in_its_size_class_is_judged_by_its_neighbours(spark):
    """Made-up texts: 30 of 150 words, and one much longer that says few words in ever new order."""
    texts = [prose(150, i) for i in range(30)] + [" ".join(np.random.default_rng(1).choice(LEXICON[:12], 900))]
    rows = [(i, text, "en") for i, text in enumerate(texts)]
    got = by_id(judge_fertility(spark.createDataFrame(rows, "doc_id long, text string, lang string")))
    assert not got[30].base_failed
    assert [i for i, r in got.items() if not r.kept] == [30]


def test_languages_and_toxicity_are_learned(spark, docs, none):
    # Two invented languages with their own letters; one word marks toxic texts.
    letters = ["abcde", "vwxyz"]
    make = lambda i: " ".join(map("".join, np.random.default_rng(i).choice(list(letters[1 - i % 2]), (60, 7))))
    rows = [(i, make(i) + (" grimblest" if i % 5 == 0 else ""), "ab"[i % 2], int(i % 5 == 0)) for i in range(400)]
    known = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    held_out = language_id.fold(F.col("doc_id"), 4) == 2
    model = language_id.learn_languages(known.where(~held_out))
    found = language_id.identify_languages(known.where(held_out), model).collect()
    assert found and all(r.lang_pred == "ab"[r.doc_id % 2] for r in found)
    assert {r.lang_pred for r in language_id.identify_languages(docs.where("doc_id IN (21, 24, 30)"), model).collect()} == {"und"}
    judge = toxicity.learn_toxicity(known.where(~held_out), known)
    scores = toxicity.score_toxicity(known.where(held_out), judge).collect()
    assert all((r.score >= 0.7) == (r.doc_id % 5 == 0) for r in scores)
    assert language_id.learn_languages(none) is None and toxicity.score_toxicity(docs, None).where("score > 0").isEmpty()


def test_url_rules_and_classifier(spark):
    urls = ["http://WWW.Example.com/en/1?x", "https://a.net/es/", "http://casino-bets.shop.org/win", "http://library.city.org/maps", "no url", None]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, labelled_urls(spark)).collect()}
    assert got[0] == ("www.example.com", "/en/1", "www.example.com/en/", "allow")
    assert got[1] == ("a.net", "/es/", "net/es/", "block")
    assert (got[2][3], got[3][3], got[4][:3], got[5][:3]) == ("block", "allow", ("", "", None), ("", "", None))
