"""Near duplicates by shingles, spelling variants and periodic runs against brute force on invented texts."""

import collections
import itertools
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from regionrisk.llm import minhash, periodic, spelling
from regionrisk.llm.components import local_roots

SCHEMA = "doc_id long, text string, node string, `a.b` string, part string, Text_Hash string"
CAPITALS = {i: i + 32 for i in range(65, 91)}


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def table(spark, texts):
    rows = [(i, t, "clash", None, "clash", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, None, None, None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def near_copies():
    """Invented texts: a large group of near copies, small groups, copies in other case, short, empty and long texts."""
    rng = np.random.default_rng(5)
    vocabulary = ["".join(rng.choice(list("abcdeé"), 5)) for _ in range(4000)]
    new = lambda n: list(rng.choice(vocabulary, n))
    base, texts = new(150), [None, "", " \t\n", "one", "ONE", "two words", "Two  Words", "a b c", " ".join(new(30_000))]
    for _ in range(160):
        copy = list(base)
        for at in rng.integers(0, 150, rng.integers(0, 9)):
            copy[at] = rng.choice(vocabulary)
        texts.append(" ".join(copy))
    for n in rng.integers(5, 120, 60):
        one = new(n)
        texts += [" ".join(one), " ".join(one).upper(), " ".join([*one[: n - n // 12], "end"])]
    return texts


def shingle_set(text, size):
    words = [w.translate(CAPITALS) for w in words_of(text)]
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def test_similar_documents_form_the_groups_of_all_pairs(spark, near_copies):
    sets = [shingle_set(t, 3) for t in near_copies]
    smallest = list(range(len(sets)))
    for i, j in itertools.combinations(range(len(sets)), 2):
        a, b = sets[i], sets[j]
        if a and b and 100 * min(len(a), len(b)) >= 85 * max(len(a), len(b)) and 100 * len(a & b) >= 85 * len(a | b) and smallest[i] != smallest[j]:
            low, high = sorted((smallest[i], smallest[j]))
            smallest = [low if s == high else s for s in smallest]
    rows = minhash.near_duplicates(table(spark, near_copies), 85, 3).collect()
    assert {r.doc_id: r.component_id for r in rows} == {None: None, **dict(enumerate(smallest))}
    assert all(r.n_shingles == (len(sets[r.doc_id]) if r.doc_id is not None else 0) for r in rows)


def test_large_groups_are_compared_in_parts_without_losing_links(spark, near_copies):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(near_copies[9:160])], "node long, text string")
    texts = docs.select("node", F.lit(1).alias("root"), F.lit(148).cast("long").alias("n_shingles"), "text")
    groups = lambda links: {frozenset((r.a, r.b)) for r in links.collect()}

    def joined(pairs):
        root = dict(enumerate(range(151)))
        for a, b in map(tuple, pairs):
            low, high = sorted((root[a], root[b]))
            root = {k: low if v == high else v for k, v in root.items()}
        return root

    assert joined(groups(minhash.confirmed_links(texts, 85, 3, most=148 * 20))) == joined(groups(minhash.confirmed_links(texts, 85, 3)))


def test_pivots_connect_what_all_pairs_connect():
    rng = np.random.default_rng(8)
    centres = rng.integers(0, 1 << 63, (6, minhash.BITS, 2), np.uint64)
    bits = centres[rng.integers(0, 6, 900)]
    for _ in range(25):  # flip bits one after the other, up to about half the limit and well beyond
        bits ^= (rng.random(bits.shape) < rng.random(900)[:, None, None] * 0.5) * (np.uint64(1) << rng.integers(0, 64, bits.shape).astype(np.uint64))
    near = 20
    i, j = np.nonzero(minhash._different(bits[:, None], bits[None]) <= near)
    exact = local_roots(900, i, j)
    found = local_roots(900, *minhash._pivot_links(bits, near))
    assert (found[i] == found[j]).all() and len(set(exact)) >= len(set(found)) > 1


def test_estimates_follow_the_similarity():
    rng = np.random.default_rng(2)
    for shared in (0, 500, 850, 1000):
        both = rng.integers(0, 1 << 63, 2000 - shared, np.uint64)
        low = [np.frombuffer(minhash.signature(s)[1], np.uint64).reshape(minhash.BITS, -1) for s in (both[:1000], both[1000 - shared :])]
        similarity = shared / (2000 - shared)
        expected = minhash.MINIMA * 0.75 * (1 - similarity)
        assert abs(minhash._different(*low) - expected) < 25


def test_spelling_variants_match_brute_force(spark):
    rng = np.random.default_rng(4)
    stems = ["".join(rng.choice(list("abé"), n)) for n in rng.integers(7, 12, 60)]
    texts = [None, "", "1234 ...", "x" * 5000 + " " + "x" * 5000, "École-ÉCOLE naïveté"]
    for stem in stems:
        for _ in range(6):
            at, kind = rng.integers(0, len(stem)), rng.integers(0, 3)
            edited = stem[:at] + str(rng.choice(list("abé"))) * int(kind != 0) + stem[at + (kind != 1) :]
            texts.append(" ".join([edited] * int(rng.integers(1, 4)) + [stem.upper() if rng.random() < 0.2 else stem] * int(rng.integers(0, 30))))
    count = collections.Counter(w.translate(CAPITALS) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    count = {w: n for w, n in count.items() if len(w) >= 7 and n >= 2}

    def one_edit(a, b):
        a, b = sorted((a, b), key=len)
        return len(b) - len(a) <= 1 and a != b and any(a[:i] == b[:i] and a[i + (len(a) == len(b)) :] == b[i + 1 :] for i in range(len(b)))

    near = {w: [v for v in count if one_edit(w, v)] for w in count}
    best = {w: min(near[w], key=lambda v: (-count[v], v), default=w) for w in count}
    form = {w: v for w, v in best.items() if count[v] >= 10 * count[w]}
    rows = spelling.variants(table(spark, texts)).collect()
    assert len(rows) == len(count) and len(form) > 20
    for r in rows:
        root = r.word
        while root in form:
            root = form[root]
        assert tuple(r) == (r.word, form.get(r.word), root, count[r.word], len(near[r.word]), count.get(form.get(r.word)))


def test_crowded_halves_are_compared_in_parts(spark):
    words = spark.createDataFrame([(f"abcd{a}{b}{c}", i + 2) for i, (a, b, c) in enumerate(itertools.product("efghij", repeat=3))], "word string, n long")
    want = {r.word: (r.n_near, tuple(r.near)) for r in spelling.near_words(words).collect()}
    assert {n for n, _ in want.values()} == {15}
    assert {r.word: (r.n_near, tuple(r.near)) for r in spelling.near_words(words, most=20).collect()} == want


def brute_runs(words):
    found = set()
    for q in range(1, len(words) // 4 + 1):
        same = [words[i] == words[i + q] for i in range(len(words) - q)]
        at = 0
        for equal, stretch in itertools.groupby(same):
            n = len(list(stretch))
            part = words[at : at + n + q]
            if equal and len(part) >= max(6, 4 * q) and not any(part[p:] == part[:-p] for p in range(1, q)):
                found.add((at, len(part), q))
            at += n
    return sorted(found)


def test_periodic_runs_match_brute_force(spark):
    rng = np.random.default_rng(6)
    texts = [None, "", "one", "\n", "la " * 5, "la " * 6, "b " + "la di da " * 5000 + "la e", "é ü " * 4 + "é"]
    for _ in range(600):
        words = [str(w) for w in rng.integers(0, rng.integers(1, 5), rng.integers(0, 60))]
        at, q = rng.integers(0, len(words) + 1), rng.integers(1, 9)
        texts.append(" ".join(words[:at] + words[at : at + q] * int(rng.integers(1, 7)) + words[at + 1 :]))
    rows = periodic.collapsed(table(spark, texts)).collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        words = words_of(texts[r.doc_id]) if r.doc_id is not None else []
        found = brute_runs(words) if len(words) < 1000 else [(1, 15_001, 3)]
        again = {i for start, length, q in found for i in range(start + q, start + length)}
        assert [tuple(x) for x in r.runs] == found and r.n_words == len(words)
        assert r.collapsed == " ".join(w for i, w in enumerate(words) if i not in again)


def test_empty_tables_give_no_rows(spark):
    empty = table(spark, []).where("false")
    assert minhash.near_duplicates(empty).isEmpty() and spelling.variants(empty).isEmpty() and periodic.collapsed(empty).isEmpty()
