"""The corpus queries and pipeline stages on whole tables, against plain versions."""

import hashlib
import os
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerline.llm import queries
from ledgerline.llm.language_id import identify_languages, learn_languages
from ledgerline.llm.source_mix import mix_sources, mixed_documents
from ledgerline.llm.url_filter import judge_urls, labelled_urls

FOLDER = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
WORD, LETTERS = re.compile(r"[^\x20\x09-\x0D]+"), re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


@pytest.fixture(scope="module")
def texts(spark):
    return {r.doc_id: r for r in spark.read.parquet(f"{FOLDER}/documents.parquet").collect()}


def rows(spark, query):
    return {r[0]: r for r in query(spark, FOLDER).collect()}


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_contamination(spark, texts):
    items = {r.item_id: LETTERS.findall(lower(r.text)) for r in spark.read.parquet(f"{FOLDER}/benchmark.parquet").collect()}
    windows = {}
    for i, words in items.items():
        for k in range(max(1, len(words) - 12) if words else 0):
            windows.setdefault(tuple(words[k : k + 13]), set()).add(str(i))
    got = rows(spark, queries.benchmark_contamination)
    assert set(got) == set(texts)
    for i, r in texts.items():
        words, hit, found = LETTERS.findall(lower(r.text)), set(), set()
        for n in {len(w) for w in windows}:
            for k in range(len(words) - n + 1):
                if names := windows.get(tuple(words[k : k + n])):
                    hit.update(range(k, k + n))
                    found |= names
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        assert tuple(got[i][:6]) == (i, len(words), len(hit), len(found), digest, 20 * len(hit) >= len(words) > 0 < len(hit))


def test_quality_counts(spark, texts):
    got = rows(spark, queries.tokenizer_quality)
    for i, r in texts.items():
        text = r.text or ""
        words, again = WORD.findall(text), set()
        runs = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        for k, run in enumerate(runs):
            again.update(range(k, k + 5) if runs.count(run) > 1 else ())
        lines = [x for x in text.split("\n") if WORD.search(x)]
        counts = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again))
        failed = len(words) < 10 or 100 * len(again) > 20 * len(words)
        assert tuple(got[i][1:7]) == (*counts, failed) and not (failed and got[i].kept)


def test_url_rules(spark):
    rules = {("com", "/"): "allow", ("example.com", "/en/"): "block", ("www.example.com", "/en/"): "allow", ("net", "/es/"): "block", ("net", "/fr/"): "block"}
    got = rows(spark, queries.url_verdicts)
    for r in spark.read.parquet(f"{FOLDER}/pages.parquet").select("page_id", "url").collect():
        parts = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", r.url or "")
        host, path = (lower(parts[1]), parts[2]) if parts else ("", "")
        fits = [(len(h + p), h + p, v) for (h, p), v in rules.items() if ("." + host).endswith("." + h) and path.startswith(p)]
        row = got[r.page_id]
        assert (row.host, row.path, row.rule) == (host, path, max(fits)[1] if fits else None)
        assert row.verdict == max(fits)[2] if fits else row.verdict in ("allow", "block")


def test_unseen_host_names(spark):
    """Of names that the training table lacks (made up for the test), ordinary ones pass and
    most unwanted ones are told by their topics."""
    bad = "casinos-paradise mega-jackpots superpoker24 viagra4you pillstore xxxmovies hotcams instantloans adserver spammers betting-tips warezking"
    good = "stonebridge-rowing oldtownmuseum teachers-union riverside-bakery newsroom historians gardeners-almanac lighthouse ceramics quilting beekeepers zoology"
    seen = {r.url.split("/")[2] for r in labelled_urls(spark).collect()}
    names = [(n, "block") for n in bad.split()] + [(n, "allow") for n in good.split()]
    pages = spark.createDataFrame([(i, f"https://{n}.co.uk/en/7") for i, (n, _) in enumerate(names)], "page_id long, url string")
    got = {r.page_id: r.verdict for r in judge_urls(pages, labelled_urls(spark)).collect()}
    assert not any(f"www.{n}.org" in seen for n, _ in names)
    assert all(got[i] == "allow" for i, (_, kind) in enumerate(names) if kind == "allow")
    assert sum(got[i] == "block" for i, (_, kind) in enumerate(names) if kind == "block") > len(bad.split()) / 2


def test_mix_nears_its_targets(spark, texts):
    got = rows(spark, queries.source_mixture)
    taken, longest = {}, {}
    for i, r in texts.items():
        size = len(WORD.findall(r.text or ""))
        assert got[i].size == size and got[i].taken in (0, size, 2 * size)
        taken[r.source] = taken.get(r.source, 0) + got[i].taken
        longest[r.source] = max(longest.get(r.source, 0), size)
    targets = {texts[i].source: row.target for i, row in got.items()}
    assert all(abs(taken[s] - t) <= longest[s] / 2 + 1 for s, t in targets.items())
    assert rows(spark, queries.source_mixture) == got


def test_languages_of_held_out_documents(spark, texts):
    got = rows(spark, queries.document_languages)
    held = [i for i, r in texts.items() if zlib.crc32(str(i).encode()) % 4 == 2]
    assert {i for i, r in got.items() if r.held_out} == set(held)
    known = [i for i in held if texts[i].lang and got[i].lang_pred != "und"]
    assert np.mean([got[i].lang_pred == texts[i].lang for i in known]) >= 0.95


def test_numerals_are_no_letters(spark):
    docs = spark.createDataFrame([(1, "² ½ ①", "en"), (2, "the a the", "en"), (3, None, "en")], "doc_id long, text string, lang string")
    got = {r.doc_id: r.lang_pred for r in identify_languages(docs, learn_languages(docs)).collect()}
    assert got == {1: "und", 2: "en", 3: "und"}


def test_mixes_with_an_empty_source_and_clashing_names(spark):
    rows = [(1, "a b c", "x", 1), (2, "", "y", 2), (3, None, "y", 3), (4, "d", None, 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, finish int").withColumn("copies", F.lit(1))
    assert {r.doc_id: r.taken for r in mix_sources(docs).collect()}.keys() == {1, 2, 3, 4}
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns and {r.doc_id for r in mixed.collect()} <= {1, 4}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_stage_keeps_columns_and_clean_documents(spark, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    if not os.path.exists(path):
        pytest.skip(f"no folder {folder}")
    docs = spark.read.parquet(f"{path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        kept = stage(spark, docs, path)
        assert kept.columns == docs.columns, name
        assert kept.count() > docs.count() / 3, name
        assert stage(spark, docs.where("false"), path).count() == 0, name
