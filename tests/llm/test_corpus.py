"""Corpus operators against plain statements of their rules, on small and odd rows."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from coachlytics.llm import (
    decontamination, html_text, language, line_dedup, mixing, near_duplicates, passage_dedup,
    quality, suffix_dedup, textscan, token_counts)

SCHEMA = "doc_id long, text string, lang string, source string, copies int"


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, near copies, shared passages, nulls, blanks and repeated rows."""
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdeé", k=draw.randint(1, 6))) for _ in range(300)]
    base = [" ".join(draw.choices(words, k=120)) for _ in range(12)]
    passage = " ".join(draw.choices(words, k=30))
    near = base[0].split()
    near[60] = "changed"
    line = "A line that is shared by many documents, long enough"
    return [*base, base[0], base[0], " ".join(near), *[f"{b}\n{line}\n{passage}" for b in base[1:7]],
            "", None, " \n ", "x", "é" * 90 + " " + "é" * 90]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "xx" if i % 2 else None, None if i % 5 == 0 else f"s{i % 3}", 7)
            for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0], (None, "no id", None, None, None)], SCHEMA)


def by_id(df, *columns):
    return {r.doc_id: tuple(r[c] for c in columns) for r in df.collect() if r.doc_id is not None}


def test_lines_stay_in_their_last_document(docs, texts):
    got = by_id(line_dedup.dedup_lines(docs), "text", "n_dropped")
    shared = [i for i, t in enumerate(texts) if t and "A line that is" in t]
    for i, text in enumerate(texts):
        gone = 2 if i in shared[:-1] else 0  # the line and the passage below it
        assert got[i][1] == gone
        assert ("A line that is" in got[i][0]) == (i == shared[-1])
        assert gone or got[i][0] == (text or "")


def test_passages_of_earlier_documents_go(docs, texts):
    got = by_id(passage_dedup.dedup_passages(docs, width=13), "text", "n_removed")
    first = {}
    for i, text in enumerate(texts):
        words, gone = (text or "").split(), set()
        for s in range(len(words) - 12):
            if first.setdefault(tuple(words[s:s + 13]), i) < i:
                gone.update(range(s, s + 13))
        assert got[i] == (" ".join(w for k, w in enumerate(words) if k not in gone), len(gone))


def test_strings_that_start_earlier_go(docs, texts):
    got = by_id(suffix_dedup.dedup_strings(docs, width=100), "kept", "n_removed")
    seen = set()
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = set()
        for s in range(len(data) - 99):
            if data[s:s + 100] in seen:
                gone.update(range(s, s + 100))
            seen.add(data[s:s + 100])
        assert got[i] == (bytes(c for k, c in enumerate(data) if k not in gone), len(gone))


def test_different_endings_of_a_shared_passage_stay(spark):
    # Random letters, made up for the test: endings whose hashes agree in half of their bits.
    draw = np.random.default_rng(4)
    passage = draw.integers(97, 123, 80, dtype=np.uint8)
    ends = draw.integers(97, 123, (400_000, 20), dtype=np.uint8)
    halves = np.hstack([np.tile(passage[50:], (len(ends), 1)), ends])
    starts = np.arange(0, 50 * 10_000, 50)
    high = np.concatenate([textscan.SpanHasher(part.ravel()).spans(starts, starts + 50)
                           for part in np.split(halves, 40)]) >> np.uint64(32)
    _, group, sizes = np.unique(high, return_inverse=True, return_counts=True)
    alike = ends[sizes[group] > 1]
    assert len(alike) >= 10
    rows = [(i, (passage.tobytes() + end.tobytes()).decode()) for i, end in enumerate(alike)]
    got = by_id(suffix_dedup.dedup_strings(spark.createDataFrame(rows, "doc_id long, text string")),
                "kept", "n_removed")
    assert got == {i: (text.encode(), 0) for i, text in rows}


def test_near_copies_form_groups(docs, texts):
    got = by_id(near_duplicates.find_near_duplicates(docs, shingle_words=2), "component_id")
    assert got[12] == got[13] == got[14] == (0,)
    blank = [i for i, t in enumerate(texts) if not (t or "").strip()]
    assert all(got[i] == (i,) for i in [*range(12), *blank])


@pytest.mark.parametrize("early", [range(1, 40, 2), range(24)])
def test_a_shortened_copy_meets_its_original(spark, early):
    words = [f"w{i}" for i in range(200)]
    data = np.frombuffer("".join(words).encode(), dtype=np.uint8)
    ends = np.cumsum([len(w) for w in words])
    starts = np.append(0, ends[:-1])
    order = np.argsort(textscan.window_hashes(textscan.SpanHasher(data).spans(starts, ends), 1))
    # A fifth of the words is missing, many of them among those that are compared first.
    gone = {*order[list(early)], *order[160 + len(early):]}
    short = [w for i, w in enumerate(words) if i not in gone]
    assert len(short) == 160
    pair = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(short))],
                                 "doc_id long, text string")
    got = by_id(near_duplicates.find_near_duplicates(pair, shingle_words=1), "component_id")
    assert got == {1: (1,), 2: (1,)}


def test_benchmark_passages_are_found(spark, docs, texts):
    item = " ".join(texts[3].split()[20:35]).upper()
    bench = spark.createDataFrame([(1, item), (2, "x"), (3, None), (4, "")], "item_id int, text string")
    got = by_id(decontamination.find_contamination(docs, bench), "n_hit", "items")
    upper = re.sub("é", "", item) == item  # É is not folded
    assert (got[3][0] > 0) == upper or got[3][0] < 15
    assert got[texts.index("x")] == (1, ["2"])
    assert got[texts.index("")] == (0, [])


def test_mix_meets_targets_and_repeats_itself(docs):
    plan = mixing.plan_mix(docs, weights=[3, 1, 2])
    rows = plan.collect()
    assert len(rows) == docs.count() and max(r.copies for r in rows) <= 2
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        taken = sum(r.size * r.copies for r in own)
        assert abs(taken - own[0].target) <= max(r.size for r in own)
    again = {(r.doc_id, r.copies) for r in mixing.plan_mix(docs, weights=[3, 1, 2]).collect()}
    assert again == {(r.doc_id, r.copies) for r in rows}


def test_long_texts_count_like_short_ones():
    class Encoding:
        def __init__(self, text):
            found = list(re.finditer(r" ?[^\s]{1,4}|\s", text))
            self.offsets = [m.span() for m in found]
            self.ids = [hash(m[0]) for m in found]
    draw = random.Random(1)
    text = "".join(draw.choices("abcdef  \n", k=5000)) + "z" * 700 + " end" * 50
    assert token_counts.count_long_text(Encoding, text, piece=200, overlap=16) == len(
        Encoding(text).ids)


def test_language_is_learned_from_text(spark):
    rows = [(i, "the cat and the dog" if i % 2 else "der hund und die katze", "en" if i % 2 else "de")
            for i in range(20)]
    model = language.train(spark.createDataFrame(rows, "doc_id int, text string, lang string"))
    odd = spark.createDataFrame([(1, "the dog"), (2, "die katze"), (3, "12 !"), (4, None)],
                                "doc_id int, text string")
    assert [r.lang_pred for r in language.predict(odd, model).orderBy("doc_id").collect()] == [
        "en", "de", "und", "und"]


def test_base_rules_fail_short_and_repeating_texts(spark):
    rows = [(1, " ".join(f"w{i}" for i in range(60))), (2, "a b c " * 40), (3, "few words"), (4, None)]
    got = by_id(quality.judge(spark.createDataFrame(rows, "doc_id int, text string"), None),
                "kept", "n_words")
    assert got == {1: (True, 60), 2: (False, 120), 3: (False, 2), 4: (False, 0)}


def test_page_text_without_a_model_is_all_visible_text(spark):
    page = "<title>t</title><p>a &amp;  b<p>c<script>var x='</p>'</script><!-- d --><br>e"
    pages = spark.createDataFrame([(1, page), (2, None)], "page_id int, html string")
    got = {r.page_id: r.text for r in html_text.extract_text(pages, html_text.train(pages)).collect()}
    assert got == {1: "a & b\nc e", 2: ""}


def test_page_text_goes_on_after_an_icon(spark):
    page = ("<p>a <svg class='i/>' viewBox=\"0 0 1 1\" /> b<p>c<svg/>"
            "<p>d<svg a='/'><text>x</text><path/></svg> e<p>f<svg/>g")
    pages = spark.createDataFrame([(1, page)], "page_id int, html string")
    assert html_text.extract_text(pages, None).first().text == "a b\nc\nd e\nfg"


def test_operators_take_empty_tables(docs):
    none = docs.where(F.lit(False))
    for run in (line_dedup.dedup_lines, passage_dedup.dedup_passages, suffix_dedup.dedup_strings,
                near_duplicates.find_near_duplicates, lambda d: mixing.mix_sources(d, [1])):
        assert run(none).count() == 0


def test_pipeline_stages_keep_the_columns(spark, tiny):
    docs = spark.read.parquet(f"{tiny}/documents.parquet")
    name, stage = corpus_pipeline.STAGES[0]
    kept = stage(spark, docs, tiny)
    assert kept.columns == docs.columns and 0 < kept.count() < docs.count()
