"""Text operators against brute-force versions over small rows. All texts here are made up for the tests."""

import collections
import hashlib
import itertools
import os
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from keystream import session
from keystream.llm import chat, decontamination, language_model, licenses, near_duplicates, pieces, quality, token_counts, token_store, toxicity
from keystream.llm.components import connected_components

WORD = re.compile("[^\x20\x09-\x0D]+")
ODD = [(1, None, "a"), (2, "", "a"), (3, " \n\t ", None), (4, "one", "b"), (5, "one two one two one two one two one two one two", "b"),
       (6, "Ünï <|im_end|> # $ a\\|b\nÜnï <|im_end|> # $ a\\|b\n\nx", None), (7, "word " * 30000, "b"), (8, "one", "b"), (None, "no id", None)]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, "doc_id long, text string, source string").withColumn("n_words", F.lit("clash"))


def empty(df):
    return df.where("false")


def test_quality_measures_match_brute_force(spark, odd):
    got = {r.doc_id: r for r in quality.quality_rules(odd).collect()}
    assert len(got) == len(ODD)
    for doc_id, text, _ in ODD:
        w = WORD.findall(text or "")
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        windows = collections.Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4))
        covered = {k for i in range(len(w) - 4) if windows[tuple(w[i:i + 5])] > 1 for k in range(i, i + 5)}
        r = got[doc_id]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(covered))
    assert quality.quality_rules(empty(odd)).count() == 0


def test_shared_lines_deplete_documents_but_copies_do_not(spark):
    shared = "subscribe to our letter and read the terms of use before you go on reading this page"
    rows = [(i, f"{shared}\nown {chr(97 + i % 26)}{chr(97 + i // 26)}", "h") for i in range(60)]
    rows += [(100 + i, "a page that was copied often\nwith a second line of ten words or more in it", "h") for i in range(60)]
    kept = {r.doc_id for r in quality.quality_rules(spark.createDataFrame(rows, "doc_id long, text string, source string")).where("kept").collect()}
    assert kept == set(range(100, 160))


def test_lines_of_pages_with_several_shared_lines_are_boilerplate(spark):
    name = lambda i: "".join(chr(97 + int(d)) for d in f"{i:04}")
    page = lambda shared, own, i: "\n".join([f"menu {chr(97 + k)}" for k in range(shared)] + [f"own {chr(97 + k)} {name(i)}" for k in range(own)])
    rows = [(i, page(5, 1, i), "five") for i in range(21)] + [(i, page(10, 3, i), "ten") for i in range(100, 200)]
    rows += [(i, page(3, 2, i), "twenty") for i in range(200, 220)]
    # A group of copies must not hide the line that different pages share with it.
    rows += [(i, page(1, 1, min(i, 400)), "copies") for i in range(370, 700)]
    lines = quality.document_lines(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    found = collections.Counter(r.host for r in quality.boilerplate_lines(lines).collect())
    assert found == {"five": 5, "ten": 10, "copies": 1}


def test_licenses_are_found_across_breaks_and_edits(spark):
    long_notice = next(text for name, text in licenses.NOTICES if name == "MIT" and len(text) > 200)
    edited = long_notice.replace("free of charge", "at no cost").replace("\n", " ")
    rows = [(1, "Intro.\nReleased under\nthe MIT LICENSE."), (2, f"x {edited} y"), (3, "we released the results under pressure"), (4, None), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    notices = spark.createDataFrame(licenses.NOTICES, "license string, text string")
    assert sorted((r.doc_id, r.license) for r in licenses.find_licenses(docs, notices).collect()) == [(1, "MIT"), (2, "MIT")]
    assert licenses.find_licenses(empty(docs), notices).count() == 0


def test_versions_of_a_license_are_told_apart(spark):
    gpl = next(text for name, text in licenses.NOTICES if name == "GPL-3.0" and len(text) > 200)
    named = [(name, text) for name, text in licenses.NOTICES if "GPL" in name]
    texts = [*named, (None, gpl.replace("version 3", "version 1")), (None, "the GNU General Public License, version 2"),
             ("GPL-2.0", "words " * 9000 + "Licensed under the GNU General Public License, version 2 This work is licensed under the GNU General Public License, version 2")]
    docs = spark.createDataFrame([(i, text, "clash") for i, (_, text) in enumerate(texts)] * 2, "doc_id long, text string, license string")
    notices = spark.createDataFrame(licenses.NOTICES, "license string, text string")
    got = {(r.doc_id, r.license) for r in licenses.find_licenses(docs, notices).collect()}
    assert got == {(i, name) for i, (name, _) in enumerate(texts) if name}


def test_likelihoods_of_odd_and_repeated_rows(spark, odd):
    rows = odd.select("doc_id", "text").collect() + [(4, "one three")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("score", F.lit("clash"))
    tokens = lambda text: [*WORD.findall((text or "").lower()), "<end>"]
    counts = collections.Counter(t for i, text in rows if i != 8 for t in tokens(text))
    n, v = sum(counts.values()), len(counts)
    want = sorted((i or 0, len(tokens(t)), sum(counts[w] > 0 for w in tokens(t)), n,
                   round(sum(np.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in tokens(t)), 3)) for i, t in rows)
    got = language_model.score_documents(docs, F.col("doc_id") == 8).collect()
    assert sorted((int(r.doc_id or 0), r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 3)) for r in got) == want
    assert all(np.isfinite(r.score) and r.score < 0 for r in got)
    assert language_model.score_documents(empty(docs), F.lit(False)).count() == 0


def test_expected_counts_match_all_paths():
    rng = np.random.default_rng(3)
    start, move, emit = (x / x.sum(-1, keepdims=True) for x in (rng.random(2), rng.random((2, 2)), rng.random((3, 2))))
    parts, whole = [[0, 2, 1, 1], [1, 0]], np.array([True, False])
    starts, moves, emitted = np.zeros(2), np.zeros((2, 2)), np.zeros((3, 2))
    for part, first in zip(parts, whole):
        begin = start if first else start @ np.linalg.matrix_power(move, language_model.STRETCH)
        paths = {p: begin[p[0]] * np.prod([move[a, b] for a, b in zip(p, p[1:])]) * np.prod([emit[s, k] for s, k in zip(part, p)])
                 for p in itertools.product(range(2), repeat=len(part))}
        for path, weight in paths.items():
            weight /= sum(paths.values())
            starts[path[0]] += weight * first
            for a, b in zip(path, path[1:]):
                moves[a, b] += weight
            for s, k in zip(part, path):
                emitted[s, k] += weight
    got = language_model.expected_counts(np.array(sum(parts, [])), np.array([4, 2]), whole, start, move, emit)
    for mine, theirs in zip(got, (starts, moves, emitted)):
        assert np.allclose(mine, theirs, atol=1e-5)


def test_leaks_match_brute_force(spark):
    items = [(1, "A b c d e f g h i j k"), (2, "short item"), (3, None), (4, "..."), (5, "b c d e f g h i j k")]
    texts = ["x a B c, d e f g h i j k y", "a short. Item and short item", "b c d e f g h i j", None, "", "a b c d e f g h i j k " * 3]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    words = lambda t: re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
    got = {r.doc_id: r for r in decontamination.leaks(docs, bench).collect()}
    for i, text in enumerate(texts):
        w, hit, found = words(text), set(), set()
        for item, t in items:
            x = words(t)
            for k in range(max(len(x) - 9, 1) if x else 0):
                part = x[k:k + 10]
                for at in range(len(w) - len(part) + 1):
                    if w[at:at + len(part)] == part:
                        hit |= set(range(at, at + len(part)))
                        found.add(item)
        assert (got[i].n_words, got[i].n_hit, set(got[i]["items"])) == (len(w), len(hit), found)
    assert decontamination.remove_leaks(docs, bench).count() == 3


def test_events_fold_to_final_messages(spark):
    log = [("c", 0, 0, "delta", "user", "hi"), ("c", 1, 1, "delta", "assistant", "he"), ("c", 1, 2, "delta", None, "llo"),
           ("c", 1, 2, "delta", None, "llo"), ("c", 2, 3, "delta", "user", "more"), ("c", 1, 4, "regenerate", None, None),
           ("c", 1, 5, "delta", "assistant", "good <|im_end|> day")]
    events = spark.createDataFrame(log, "conv_id string, message int, seq long, kind string, role string, text string")
    rows = chat.parse(chat.render(chat.fold_events(events))).orderBy("message").collect()
    assert [(r.role, r.text, r.learned) for r in rows] == [("user", "hi", ""), ("assistant", "good <|im_end|> day", "good <|im_end|> day")]
    assert all(r.formatted.count("<|im_end|>") == 1 for r in rows)


def test_chat_digests_of_odd_turns(spark):
    rows = [(1, 0, "user", None), (1, 1, None, "a<\\|b<|x"), (1, 1, None, "a<\\|b<|x"), (1, 2, "assistant", "ends with <")]
    r = chat.conversation_digests(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).first()
    want = "".join(f"{role or ''}\n{text or ''}\n" for _, _, role, text in rows)
    assert (r.n_turns, r.turns_sha256) == (4, hashlib.sha256(want.encode()).hexdigest())
    assert r.loss_sha256 == hashlib.sha256(b"ends with <").hexdigest()


def test_pieces_match_the_library(spark, odd):
    import sentencepiece

    model = pieces.read_model(None)
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    for r in pieces.with_pieces(odd).collect():
        ids = library.encode(r.text or "")
        assert (list(r.piece_ids), r.piece_text) == (ids, library.decode(ids))


def test_codes_give_every_token(spark, odd):
    ids = np.random.default_rng(1).choice([0, 255, 256, 70_000, 2 ** 32 - 1], 3000).astype("u4")
    codes = token_store.Codes(token_store.pack(ids))
    assert (codes.all() == ids).all() and [codes[i] for i in range(len(ids))] == ids.tolist()


def test_written_tokens_keep_their_order(spark, odd, tmp_dir):
    token_store.write_tokens(odd, os.path.join(tmp_dir, "tokens"))
    rows = token_store.read_tokens(spark, os.path.join(tmp_dir, "tokens")).orderBy("start").collect()
    assert [r.doc_id for r in rows] == [None, 1, 2, 3, 4, 5, 6, 7, 8]
    assert [r.start for r in rows] == [0, *np.cumsum([r.n_tokens for r in rows])[:-1].tolist()]


def test_counts_are_those_of_greedy_matching():
    vocabulary = ["a", "b", "c", "ab", "abc", "bca", "cab", "abcab"]
    counter = token_counts.MatchCounter([[ord(c) for c in v] for v in vocabulary])
    rng = np.random.default_rng(2)
    for _ in range(500):
        word, at, n = "".join(rng.choice(list("abc"), 12)), 0, 0
        while at < len(word):
            at += max(len(v) for v in vocabulary if word.startswith(v, at))
            n += 1
        assert counter.count([ord(c) for c in word]) == n


def test_near_duplicates_match_brute_force(spark):
    rng = np.random.default_rng(3)
    base = [f"w{i}" for i in range(60)]
    texts = [None, "", "one", "ONE", "two words", "other text here"]
    for _ in range(30):
        copy = list(base)
        for k in rng.integers(0, 60, rng.integers(0, 3)):
            copy[k] = f"x{rng.integers(9)}"
        texts.append(" ".join(copy))
    sets = near_duplicates.shingle_sets(texts, 5)
    group = list(range(len(texts)))
    for _ in texts:
        for i, x in enumerate(sets):
            for j, y in enumerate(sets):
                shared = len(np.intersect1d(x, y))
                if len(x) and 100 * shared >= 80 * (len(x) + len(y) - shared):
                    group[i] = group[j] = min(group[i], group[j])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(docs).collect()} == dict(enumerate(group))


def test_near_duplicates_store_less_than_the_texts(spark, tmp_dir, monkeypatch):
    rng = np.random.default_rng(4)
    texts = [" ".join(f"w{k}" for k in rng.integers(0, 10 ** 6, 2000)) for _ in range(100)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    names = itertools.count()
    monkeypatch.setattr(session, "scratch_path", lambda spark, name: f"{tmp_dir}/{name}-{next(names)}")
    assert near_duplicates.near_duplicates(docs).where("doc_id = component_id").count() == 100
    stored = sum(os.path.getsize(os.path.join(folder, f)) for folder, _, files in os.walk(tmp_dir) for f in files)
    assert 0 < stored < sum(map(len, texts)) / 4


def test_pieces_of_many_documents_stay_in_order(spark):
    docs = spark.range(0, 2 * pieces.SLICE + 7, 1, 1).selectExpr("id doc_id", "if(id % 5 = 0, null, concat('row ', id)) text")
    rows = pieces.with_pieces(docs).collect()
    assert len(rows) == 2 * pieces.SLICE + 7 and all(r.piece_text == (r.text or "") for r in rows)


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(20)] + [(31, 30)], "a long, b long")
    assert {r.id: r.component for r in connected_components(links).collect()} == {**{i: 0 for i in range(21)}, 30: 30, 31: 30}


def test_toxicity_is_learnt_and_held_out(spark):
    rng = np.random.default_rng(4)
    rows = []
    for i in range(400):
        w = [f"word{rng.integers(50)}" for _ in range(40)]
        if i % 4 == 0:
            w[3], w[20] = f"vile{rng.integers(20)}", "nasty"
        rows.append((i, " ".join(w), int(i % 4 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scored = toxicity.score_toxicity(docs, docs.where("doc_id < 300")).where("doc_id >= 300").collect()
    assert all((r.score >= toxicity.THRESHOLD) == bool(r.toxic) for r in scored)


def test_toxicity_counts_phrases_and_every_word(spark):
    rng = np.random.default_rng(6)
    rows = []
    for i in range(600):
        toxic = i % 3 == 0
        # Half of the toxic texts hold ordinary words in an abusive order, half hold many that are only a little more usual there.
        w = [f"word{rng.integers(40)}" for _ in range(40)]
        if i % 2:
            for k in (5, 15, 25, 35):
                w[k:k + 2] = ["get", "lost"] if toxic else ["lost", "get"]
        else:
            w = [f"{'mild' if rng.random() < (0.7 if toxic else 0.3) else 'calm'}{rng.integers(9)}" for _ in range(80)]
        rows.append((i, " ".join(w), int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scored = toxicity.score_toxicity(docs, docs.where("doc_id < 400")).where("doc_id >= 400").collect()
    assert np.mean([(r.score >= 0.5) == bool(r.toxic) for r in scored]) > 0.9


def test_forward_recursion_is_exact():
    rng = np.random.default_rng(5)
    start, move, emit = rng.dirichlet([1, 1]), rng.dirichlet([1, 1], 2), rng.dirichlet([1] * 3, 2).T
    total = 0.0
    for seq in np.ndindex(3, 3, 3):
        begins, _, scale = language_model.forward(np.array(seq), np.array([3]), start, move, emit)
        p = start * emit[seq[0]]
        for s in seq[1:]:
            p = p @ move * emit[s]
        assert np.isclose(np.log(scale).sum(), np.log(p.sum()), atol=1e-5)
        total += p.sum()
    assert np.isclose(total, 1)


def test_written_ids_are_those_of_the_tokenizer(spark, odd, tmp_dir):
    from tokenizers import Tokenizer

    import zlib
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    token_store.write_tokens(odd, os.path.join(tmp_dir, "ids"))
    got = {r.doc_id: r.ids_crc32 for r in token_store.read_tokens(spark, os.path.join(tmp_dir, "ids")).collect()}
    for doc_id, text, _ in ODD:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [token_store.END_ID]
        assert got[doc_id] == zlib.crc32(np.array(ids, "<u4").tobytes())


def test_near_copies_link_across_a_large_group_and_repeated_ids(spark):
    rng = np.random.default_rng(12)
    base = [f"w{i}" for i in range(150)]
    texts = []
    for k in range(260):  # from equal texts to some that are too far from the first one, but near to others
        copy = list(base)
        for at in rng.integers(0, 150, k % 9):
            copy[at] = f"x{rng.integers(4)}"
        texts.append(" ".join(copy))
    rows = [(i, t) for i, t in enumerate(texts)] + [(5, "one more text of that id " * 3), (900, "one more text of that id " * 3), (901, "long " * 50_000)]
    sets = near_duplicates.shingle_sets([t for _, t in rows], 3)
    group = list(range(len(rows)))
    linked = [[j for j, y in enumerate(sets) if 100 * (n := len(np.intersect1d(x, y))) >= 90 * (len(x) + len(y) - n)] for x in sets]
    for _ in rows:
        after = [min(group[j] for j in js) for js in linked]
        if after == group:
            break
        group = after
    want = sorted((rows[i][0], len(sets[i]), min(rows[j][0] for j in range(len(rows)) if group[j] == group[i])) for i in range(len(rows)))
    docs = spark.createDataFrame([(i, t, -1) for i, t in rows], "doc_id long, text string, node long")
    assert sorted(map(tuple, near_duplicates.near_duplicates(docs, 3, 90).collect())) == want
    assert near_duplicates.near_duplicates(docs.where("false")).count() == 0


def test_one_toxic_row_is_enough_to_learn_from(spark):
    rows = [(i, f"calm word{i % 7} again" if i else "vile nasty vile", int(i == 0)) for i in range(40)] + [(50, None, None), (51, "", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int").withColumn("score", F.lit("clash"))
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, docs).collect()}
    assert len(scores) == len(rows) and scores[0] == max(scores.values()) > min(scores.values()) >= 0
    assert toxicity.score_toxicity(docs.where("false"), docs).count() == 0


def test_parts_encoded_together_have_the_ids_of_whole_texts(monkeypatch):
    """All texts are made up for the test, from characters that the tokenizer treats apart."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        words = token_store.WordIds(f.read())
    calls, ids = [], words.ids
    words.ids = lambda text: calls.append(text) or ids(text)
    assert len(words.encode([f"word{i}, again." for i in range(500)])) == 500 and len(calls) == 1
    signs = ["'", "s", "re", ".", ",", "a", "H", "̱", "́", "e", "=", "̸", "3", "٣", "İ", "̇", " ", "\n", "\t", "\xa0",
             "\x01", "<|endoftext|>", "<|", "|>", "_", "\xb2", "中", "ि", "\xdf", "Σ", "\x85", "\x1f", ""]
    rng = np.random.default_rng(8)
    texts = ["".join(rng.choice(signs, rng.integers(30))) for _ in range(3000)]
    monkeypatch.setattr(token_store, "MAX_CACHED", 2000)
    for at in range(0, len(texts), 300):
        for text, packed in zip(texts[at:at + 300], words.encode(texts[at:at + 300])):
            assert np.frombuffer(packed, "<u4").tolist() == words.tokenizer.encode(text, add_special_tokens=False).ids


def test_words_are_added_up_within_a_task(monkeypatch):
    batches = [pa.RecordBatch.from_pydict({"text": pa.array(texts, pa.string())}) for texts in (["One two\x0bONE", None], ["É é one", ""])]
    assert [b.to_pydict() for b in language_model.count_words(batches)] == [{"word": ["one", "two", "É", "é"], "c": [3, 1, 1, 1]}]
    monkeypatch.setattr(language_model, "MAX_COUNTED", 2)
    assert [b["c"].to_pylist() for b in language_model.count_words(batches)] == [[2, 1], [1, 1, 1], []]
