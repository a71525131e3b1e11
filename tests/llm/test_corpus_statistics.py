"""Phrases, compared sources and near duplicates against brute-force versions. All texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from matchlake.llm import circulant_minhash, jobs
from matchlake.llm.circulant_minhash import near_duplicates, signature
from matchlake.llm.collocations import collocations
from matchlake.llm.source_divergence import source_divergence
from table_helpers import sf_dir

DOCS = "doc_id long, text string, lang string, source string, score double, words string, n long"


def table(spark, rows):
    """Documents with columns that clash with the operators' own names."""
    return spark.createDataFrame([(i, t, lang, source, 1.0, "x", 2) for i, t, lang, source in rows], DOCS).repartition(4)


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(8)
    stock = ["new york", "in the", "The", "of", "état", "x1", "big apple pie", "a", "b"]
    found = [(i, draw.choice([" ", "\t", "  "]).join(draw.choice(stock) + draw.choice(["", "", ".", ",", "\n"]) for _ in range(draw.randrange(60))),
              draw.choice(["en", "en", "de", None]), draw.choice(["s1", "s1", "s2", "s3", None])) for i in range(160)]
    return found + [(900, None, "en", "s1"), (901, "", None, None), (902, "12 !?", "xx", "alone"), (903, "new york " * 3000, "en", "s1"), found[3], found[3]]


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def plain_collocations(rows, least, covered, n_best):
    counts, total = defaultdict(Counter), Counter()
    for _, text, lang, _ in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts[lang].update(tuple(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    result = set()
    for lang, found in counts.items():
        frequent = {p: a for p, a in found.items() if a >= least and len(p) > 1}
        inside = {p[i : i + k] for p, a in frequent.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
                  if 100 * a >= covered * found[p[i : i + k]]}
        scored = []
        for p, a in frequent.items():
            if p not in inside:
                score, k = min((2_000_000 * a // (found[p[:k]] + found[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:n_best], 1):
            result.add((lang, rank, p.decode(), -a, left, right, total[lang], -score))
    return result


def test_collocations(spark, rows, monkeypatch):
    monkeypatch.setattr("matchlake.llm.collocations.RANGE_BYTES", 5000)
    got = {tuple(r) for r in collocations(table(spark, rows), least=8, covered=80, n_best=20).collect()}
    assert got == plain_collocations(rows, 8, 80, 20)
    assert len(got) > 10


def plain_divergence(rows, least, n_terms):
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in rows:
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower(text))
        counts[lang or "", source or ""].update(words)
        docs[lang or ""].update(set(words))
    result = set()
    for lang in {lang for lang, _ in counts}:
        kept = [t for t, n in docs[lang].items() if n >= least]

        def shares(own):
            total = sum(own[t] for t in kept)
            return {t: 1 + 10**9 * (own[t] + 5) // (total + 5 * len(kept)) for t in kept}

        groups = {s: own for (x, s), own in counts.items() if x == lang}
        whole = shares(sum(groups.values(), Counter()))
        for source, own in groups.items():
            p = shares(own)
            far = sorted((-sum(abs(p[t] - q) for t, q in shares(groups[s]).items()), s.encode()) for s in groups if s != source)
            more = sorted((whole[t] - p[t], t.encode()) for t in kept if own[t] and p[t] > whole[t])[:n_terms]
            result |= {(lang, source, part, item.decode(), -v, i) for part, found in (("pair", far), ("term", more)) for i, (v, item) in enumerate(found, 1)}
    return result


def test_source_divergence(spark, rows, monkeypatch):
    monkeypatch.setattr("matchlake.llm.source_divergence.SHARD_BYTES", 5000)
    got = {tuple(r) for r in source_divergence(table(spark, rows), least_docs=10, n_terms=3).collect()}
    assert got == plain_divergence(rows, 10, 3)


def near_rows():
    """A long chain of edits, copies of all sizes, and texts that share passages only."""
    draw = random.Random(3)
    words = [f"w{draw.randrange(500)}" for _ in range(150)]
    texts = []
    for k in range(60):
        words[draw.randrange(150)] = f"n{k}"
        texts.append(" ".join(words))
    texts += [" ".join([*words[:60], *(f"o{draw.randrange(99)}" for _ in range(90))]) for _ in range(5)]
    texts += [texts[0].upper(), "one two", "One  two", "one two three", None, "", " \n", texts[10]]
    rows = [(i * 3 + 5, t, "en", None) for i, t in enumerate(texts)]
    return [*rows, rows[7], (5, "one two", "en", None)]  # a repeated row, and an id with a second text


@pytest.mark.parametrize("block, percent", [(10**6, 85), (1500, 85), (1500, 95)])
def test_near_duplicates(spark, monkeypatch, block, percent):
    monkeypatch.setattr(circulant_minhash, "BLOCK_SHINGLES", block)
    rows = near_rows()
    sets = []
    for _, text, _, _ in rows:
        w = lower(text).split()
        sets.append(frozenset(tuple(w[i : i + 5]) for i in range(len(w) - 4)) or frozenset([tuple(w)] if w else []))
    group = list(range(len(rows)))
    for x in range(len(rows)):
        for y in range(x):
            if sets[x] and 100 * len(sets[x] & sets[y]) >= percent * len(sets[x] | sets[y]):
                group = [group[x] if g == group[y] else g for g in group]
    smallest = {g: min(rows[i][0] for i in range(len(rows)) if group[i] == g) for g in group}
    want = sorted((r[0], len(s), smallest[g], r[0] == smallest[g]) for r, s, g in zip(rows, sets, group, strict=True))
    assert sorted(map(tuple, near_duplicates(table(spark, rows), percent=percent).collect())) == want


def test_signatures_agree_as_often_as_sets_overlap():
    draw = np.random.default_rng(2)
    for overlap in (0.5, 0.85):
        agree = []
        for _ in range(40):
            tokens = draw.integers(0, 2**63, 400, dtype=np.uint64)
            both = int(400 * overlap)
            cut = both + (400 - both) // 2
            agree.append((signature(tokens[:cut]) == signature(np.append(tokens[:both], tokens[cut:]))).mean())
        assert np.mean(agree) == pytest.approx(overlap, abs=0.02)


def test_empty_tables(spark):
    empty = table(spark, [(1, "a", "en", "s")]).where("doc_id < 0")
    assert [f(empty).count() for f in (collocations, source_divergence, near_duplicates)] == [0, 0, 0]


@pytest.mark.parametrize("job, columns", [
    (jobs.common_phrases, "lang rank phrase a l r n score"), (jobs.compared_sources, "lang source part item value rank"),
    (jobs.near_copies, "doc_id n_shingles component_id kept")])
def test_jobs_read_stored_tables(spark, job, columns):
    result = job(spark, sf_dir("sf0.001"))
    assert result.columns == columns.split() and result.count() > 0
