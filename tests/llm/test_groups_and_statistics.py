"""Similarity groups, source divergence and whitening against brute force on made-up rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from coachlytics.llm import divergence, near_duplicates, parity_join, whitening


def _shingles(text: str | None, width: int) -> frozenset:
    words = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    if len(words) < width:
        return frozenset([tuple(words)] if words else [])
    return frozenset(zip(*[words[i:] for i in range(width)]))


def _components(texts: dict, width: int) -> dict:
    sets = {i: _shingles(t, width) for i, t in texts.items()}
    label = {i: i for i in texts}
    for i in sorted(texts):
        for j in sorted(texts):
            common = len(sets[i] & sets[j])
            if i < j and common and 100 * common >= 80 * len(sets[i] | sets[j]):
                low, high = sorted((label[i], label[j]))
                label = {k: low if v == high else v for k, v in label.items()}
    return label


@pytest.fixture(scope="module")
def family():
    """One text with many edited copies, 50 to 100 % alike, shortened copies, and short texts."""
    draw = random.Random(11)
    words = [f"w{i}" for i in range(150)]
    base = draw.choices(words, k=120)
    texts = [" ".join(base)]
    for i in range(150):
        copy = list(base)
        for _ in range(draw.randrange(12)):
            copy[draw.randrange(120)] = draw.choice(words)
        texts.append(" ".join(copy[draw.randrange(40) if i % 5 == 0 else 0:]))
    texts += [" ".join(draw.choices("abc", k=draw.randint(1, 9))) for _ in range(60)]
    texts += [None, "", " \n", texts[3], texts[3].upper(), "x" * 5000]
    draw.shuffle(texts)
    return dict(enumerate(texts))


@pytest.mark.parametrize("find", [near_duplicates.find_near_duplicates, parity_join.join_similar])
@pytest.mark.parametrize("width", [2, 5])
def test_groups_equal_a_comparison_of_all_pairs(spark, family, find, width):
    rows = [(i, t, "own", "own") for i, t in family.items()]
    docs = spark.createDataFrame([*rows, rows[0], (None, "no id", None, None)],
                                 "doc_id long, text string, component_id string, blocks string")
    found = find(docs, shingle_words=width, percent=80)
    assert found.count() == docs.count() and "blocks" in found.columns
    got = {r.doc_id: (r.component_id, r.n_shingles) for r in found.collect()}
    assert got.pop(None)[0] is None
    want = _components(family, width)
    assert got == {i: (want[i], len(_shingles(t, width))) for i, t in family.items()}
    assert find(docs.limit(0)).isEmpty()


def _audit(rows: list, min_docs: int, top: int) -> set:
    counts, found_in, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for lang, source, text in ([v or "" for v in row] for row in rows):
        terms = re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+",
                           re.sub("[A-Z]+", lambda m: m[0].lower(), text))
        counts[lang, source].update(terms)
        found_in[lang].update(set(terms))
        sources[lang].add(source)
    out = set()
    for lang, names in sources.items():
        kept = [t for t, n in found_in[lang].items() if n >= min_docs]

        def shares(count, kept=kept):
            total = sum(count[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (count[t] + 1) // total for t in kept}
        p = {s: shares(counts[lang, s]) for s in names}
        q = shares(sum((counts[lang, s] for s in names), Counter()))
        for s in names:
            pairs = [(sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept), o) for o in names - {s}]
            terms = [((p[s][t] - q[t]) ** 2 // q[t], t) for t in kept
                     if counts[lang, s][t] and p[s][t] > q[t]]
            for part, items, most in (("pair", pairs, len(pairs)), ("term", terms, top)):
                ranked = sorted(items, key=lambda i: (-i[0], i[1].encode()))[:most]
                out |= {(lang, s, part, item, value, rank + 1)
                        for rank, (value, item) in enumerate(ranked)}
    return out


def test_divergence_equals_term_by_term_sums(spark, monkeypatch):
    monkeypatch.setattr(divergence, "CELLS", 7)  # several blocks of the vocabulary per language
    draw = random.Random(2)
    words = ["the", "The", "été", "Ähre", "x9y", "a-b", "ß", "中文", *[f"t{chr(97 + i)}" for i in range(20)]]
    rows = [(draw.choice(["en", "fr", None]), draw.choice(["s1", "s2", "s3", "", None]),
             " ".join(draw.choices(words, k=draw.randint(0, 30)))) for _ in range(120)]
    rows += [("en", "mute", None), ("zz", "a", "once"), ("zz", "b", "only"), rows[0]]
    docs = spark.createDataFrame([(*r, 1) for r in rows],
                                 "lang string, source string, text string, terms int")
    got = [tuple(r) for r in divergence.audit_sources(docs, min_docs=3, top_terms=5).collect()]
    assert len(got) == len(set(got)) and set(got) == _audit(rows, 3, 5)
    assert divergence.audit_sources(docs.limit(0)).isEmpty()


def test_whitening_equals_an_exact_decomposition(spark):
    draw = np.random.default_rng(4)
    vectors = (draw.normal(size=(300, 6)) * [5, 3, 2, 1, 1, 0]).round(3).tolist()
    rows = [(i, v, 1) for i, v in enumerate([*vectors, vectors[0], vectors[1][:5]])]
    odd = [(900, None, 1), (901, [1.0, None], 1), (902, [math.nan] * 6, 1), (903, [math.inf] * 6, 1)]
    table = spark.createDataFrame([*rows, *odd], "vec_id int, embedding array<double>, deviation int")
    model = whitening.fit(table.repartition(40), components=4)

    points = np.floor(256 * np.array([[*v, *[0.0] * (6 - len(v))] for _, v, _ in rows]))
    fitted = np.unique(points, axis=0)
    values, axes = np.linalg.eigh(np.cov(fitted.T, bias=True))
    assert model.n == len(fitted) and model.identity_error < 1e-9
    assert np.allclose(model.variances, values[::-1][:4], rtol=1e-12)
    assert np.allclose(np.abs((model.axes * axes[:, ::-1][:, :4]).sum(axis=0)), 1, atol=1e-12)

    got = {r.vec_id: r for r in whitening.whiten(table, model).collect()}
    assert sorted(got) == [r[0] for r in rows]
    for i, point in enumerate(points):
        away = len(fitted) * point - fitted.sum(axis=0)
        assert got[i].deviation == int((away ** 2).sum())
        white = (point - fitted.mean(axis=0)) @ model.axes / np.sqrt(model.variances)
        assert np.allclose(got[i].whitened, white, atol=1e-9)


def test_whitening_without_variance_or_rows(spark):
    schema = "vec_id int, embedding array<float>"
    same = spark.createDataFrame([(1, [0.5, 1.0]), (2, [0.5, 1.0])], schema)
    assert [r.whitened for r in whitening.whiten(same, whitening.fit(same)).collect()] == [[], []]
    assert whitening.fit(same.limit(0)) is None
    assert whitening.whiten(same, None).isEmpty()
