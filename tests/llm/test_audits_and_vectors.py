"""Filter audit, source divergence and vector duplicates against brute-force versions. All texts and vectors are made up for the tests."""

import collections
import itertools
import re

import numpy as np
import pytest

from keystream.llm import divergence, filter_audit, vectors

WORD = re.compile("[^\x20\x09-\x0D]+")
LETTERS = re.compile("[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def test_filter_interactions_match_brute_force(spark):
    long_text = " ".join(f"w{i}" for i in range(250))
    texts = [None, "", long_text, long_text, "same " * 300, "SHOUT " * 20, "a|b", long_text + " $", "\ttab\x0bbed\r", "x" * 200_000, long_text]
    rows = [(i, t, [None, "s", "t"][i % 3], -5) for i, t in enumerate(texts)]
    labels = [(i, int(i % 2 == 0), int(i % 3 == 0)) for i in range(8)] + [(7, None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, mask long")
    marked = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")

    good, toxic = {i for i, q, _ in labels if q == 1}, {i for i, _, t in labels if t == 1}
    want, removed, seen = collections.defaultdict(lambda: [0] * 6), collections.Counter(), set()
    for i, text, source, _ in rows:
        text = text or ""
        w = WORD.findall(text)
        failed = {f for f, fails in zip("ABCDE", (
            len(w) < 200, 100 * len(set(w)) < 50 * len(w), 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            re.search("[#$%&*|]", text), text in seen)) if fails}
        seen.add(text)
        for order in itertools.permutations("ABCDE"):
            alive = True
            for k, f in enumerate(order):
                gone, alive_before = alive and f in failed, alive
                alive = alive and f not in failed
                adds = (alive, gone, f in failed and not alive_before, failed == {f}, gone and i in good, gone and i in toxic)
                cell = want[source or "", "".join(order), k + 1]
                cell[:] = [a + b for a, b in zip(cell, adds)]
                removed[source or "", f] += gone
    got = filter_audit.filter_interactions(docs, marked).collect()
    assert {(r.part, r.filter_order, r.step): [r[c] for c in filter_audit.COUNTS] for r in got} == want
    assert all(r.shapley == removed[r.part, r.filter_order[r.step - 1]] for r in got)
    assert filter_audit.filter_interactions(docs.where("false"), marked).count() == 0


def test_rows_equal_in_id_and_text_are_one_document_and_its_copies(spark):
    docs = spark.createDataFrame([(1, "x", "a"), (1, "x", "a"), (1, "x", "b"), (None, "x", "a")], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    cells = {(r.part, r["mask"]): r.n for r in filter_audit.failure_cells(docs, labels).collect()}
    assert cells == {("a", 1): 1, ("a", 17): 2, ("b", 17): 1}


@pytest.mark.parametrize("max_terms", [divergence.MAX_TERMS, 10])
def test_source_divergence_matches_brute_force(spark, monkeypatch, max_terms):
    monkeypatch.setattr(divergence, "group_counts", lambda docs, least, count=divergence.group_counts: count(docs, least, max_terms))
    monkeypatch.setattr(divergence, "BLOCK_TERMS", 7)
    rng = np.random.default_rng(8)
    rows = [("".join(f"{rng.choice(['Wort', 'é', 'Ém', 'x', 'yz', 'Q'])}{chr(97 + rng.integers(9))}{rng.choice([' ', '1', '-'])}" for _ in range(rng.integers(1, 40))),
             [None, "en", "e n"][i % 3], [None, "s", "t", "ü"][rng.integers(4)], "clash") for i in range(120)]
    rows += [(None, "xx", "s", None), ("", "xx", "t", None), ("a " * 50_000, "en", "s", None), ("rare", "yy", "only", None)]
    docs = spark.createDataFrame(rows, "text string, lang string, source string, terms string")
    groups, held = collections.defaultdict(collections.Counter), collections.defaultdict(collections.Counter)
    for text, lang, source, _ in rows:
        words = [w.translate(LOWER) for w in LETTERS.findall(text or "")]
        groups[lang or "", source or ""].update(words)
        held[lang or ""].update(set(words))
    want = set()
    for lang, frequent in held.items():
        kept = [t for t, n in frequent.items() if n >= 5]

        def shares(counts):
            return {t: 1 + 10 ** 9 * (counts[t] + 5) // (sum(counts[t] for t in kept) + 5 * len(kept)) for t in kept}

        own = {source: shares(c) for (of, source), c in groups.items() if of == lang}
        whole = shares(sum((c for (of, _), c in groups.items() if of == lang), collections.Counter()))
        for source, p in own.items():
            pairs = [(-sum(abs(p[t] - q[t]) for t in kept), other) for other, q in own.items() if other != source]
            terms = [(whole[t] - p[t], t) for t in kept if groups[lang, source][t] and p[t] > whole[t]]
            for part, found in (("pair", pairs), ("term", sorted(terms, key=lambda x: (x[0], x[1].encode()))[:3])):
                found.sort(key=lambda x: (x[0], x[1].encode()))
                want |= {(lang, source, part, item, -value, k + 1) for k, (value, item) in enumerate(found)}
    assert {tuple(r) for r in divergence.source_divergence(docs, 5, 3).collect()} == want
    assert divergence.source_divergence(docs.where("false")).count() == 0


def brute_links(rows, similarity):
    n = len(rows)
    usable = [v is not None and len(v) == 16 and None not in v and np.isfinite(v).all() and any(v) for _, v in rows]
    unit = np.stack([np.asarray(v, "f4").astype("f8") / np.linalg.norm(np.asarray(v, "f4").astype("f8")) if u else np.zeros(16) for (_, v), u in zip(rows, usable)])
    linked = (unit @ unit.T >= similarity) & ~np.eye(n, dtype=bool)
    group = np.arange(n)
    for _ in range(n):
        after = np.minimum(group, np.where(linked, group, n).min(1))
        if (after == group).all():
            break
        group = after
    first = {g: min(rows[i][0] for i in np.flatnonzero(group == g)) for g in set(group)}
    return sorted((vec_id, int(links), first[g]) for (vec_id, _), links, g in zip(rows, linked.sum(1), group))


def test_near_vectors_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK", 8)  # so that small buckets are dealt out in blocks too
    rng = np.random.default_rng(9)
    centres = rng.normal(size=(5, 16))
    # A tight group, groups wide enough that members link with some of the others only, and single vectors.
    found = [centres[0] + rng.normal(size=16) * 0.05 for _ in range(60)]
    found += [centres[k] + rng.normal(size=16) * 0.33 for k in range(1, 5) for _ in range(25)]
    found += list(rng.normal(size=(40, 16))) + [found[0], found[0] * 1e-30, found[0] * 1e30]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(found)]
    rows += [(1000, None), (1001, [0.0] * 16), (1002, [float("nan")] * 16), (1003, [1.0]), (1004, []), (1005, [None] + [1.0] * 15), (3, rows[5][1])]
    table = spark.createDataFrame([(i, v, 7) for i, v in rows], "vec_id long, embedding array<float>, id int")
    got = sorted(map(tuple, vectors.near_vectors(table, recall=1 - 1e-9).collect()))
    assert got == brute_links(rows, 0.9)
    assert vectors.near_vectors(table.where("false")).count() == 0
    assert [tuple(r) for r in vectors.near_vectors(table.where("vec_id = 1000")).collect()] == [(1000, 0, 1000)]


def test_estimates_are_unbiased_and_within_their_deviation():
    rng = np.random.default_rng(10)
    turn = vectors.rotation(32, 256)
    x, y = rng.normal(size=(2, 3000, 32))
    y = x + y * rng.uniform(0.1, 3, (3000, 1))
    x, y = x / np.linalg.norm(x, axis=1)[:, None], y / np.linalg.norm(y, axis=1)[:, None]
    import pandas as pd
    turned = x @ turn.T
    coarse = pd.Series([r.tobytes() for r in np.rint(x / np.abs(x).max(1)[:, None] * 127).astype("i1")])
    meant, aside, _ = vectors.estimates(pd.Series([b.tobytes() for b in np.packbits(turned > 0, 1)]), pd.Series(np.abs(turned).mean(1)), coarse, turn)
    error = (meant * y).sum(1) - (x * y).sum(1)
    assert abs(error.mean()) < 0.01
    assert (np.abs(error) <= vectors.DEVIATIONS * aside).mean() > 0.999


def test_term_counts_are_added_up_before_they_leave_a_task(spark):
    docs = spark.createDataFrame([("en", "s", "One two, ONE é1é")] * 30 + [("en", "t", "two rare")], "lang string, source string, text string").coalesce(1)
    counted = divergence.group_counts(docs, 30)
    assert {(r.source, r.term, r["count"]) for r in counted.collect()} == {("s", "one", 60), ("s", "two", 30), ("s", "é", 60), ("t", "two", 1)}
