"""Corpus operators against brute force on small tables that the tests build."""

import collections
import itertools
import os
import re
import time
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from regionrisk.llm import line_dedup, packing, quality_rules, repeats, simhash, source_mix, top_k, toxicity, url_rules, warc

SCHEMA = "doc_id long, text string, source string, n_words string, _stats string, _key string, `a.b` string"


def prose(rng, n):
    return " ".join("".join(rng.choice(list("abcdeiorst"), rng.integers(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Invented texts: copies, near copies, shared passages, odd white space, empty and long ones."""
    rng = np.random.default_rng(3)
    base = [prose(rng, n) for n in (3, 40, 90, 200, 400)]
    passage = "\n".join(prose(rng, 12) for _ in range(9))
    out = [None, "", "  \t\n ", "one", "Ärger über ñ 中文 \U0001f600 it's  2 spaces", "ab" * 700, "one <|endoftext|>two<|endoftext|> three", "\n\n\n\n", prose(rng, 20_000)]
    out += base + base[2:] + [base[4].replace("a", "e", 1), base[4][50:], passage, base[1] + "\n" + passage, passage + "\n" + base[3] + "\n" + passage]
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, ["x", "y", None][i % 3], "clash", "clash", "clash", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [(None, "no id here", "x", None, None, None, None)], SCHEMA)


def test_packing_covers_every_token_without_gaps(docs, texts):
    folder = os.environ["TOKENIZER_DIR"]
    rows = packing.pack(docs, f"{folder}/byte_bpe_50k.tiktoken", 128).collect()
    model = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    ids = {i: model.encode(t or "", add_special_tokens=False).ids + [2] for i, t in enumerate([*texts, "no id here"])}
    used = collections.defaultdict(list)
    for r in rows:
        own = ids[len(texts) if r.doc_id is None else r.doc_id][r.start : r.start + r.length]
        assert len(own) == r.length and zlib.crc32(np.array(own, "<u4").tobytes()) == r.ids_crc32
        used[r.sequence_id].append((r.offset, r.length))
    for pieces in used.values():
        assert [a for a, _ in sorted(pieces)] == [0, *np.cumsum([n for _, n in sorted(pieces)])[:-1]] and sum(n for _, n in pieces) <= 128
    assert sum(r.length for r in rows) == sum(map(len, ids.values()))


def test_packed_documents_carry_their_tokens(spark):
    docs = spark.createDataFrame([(1, "one two three"), (2, "four " * 1500)], "doc_id long, text string").withColumn(corpus_pipeline.MOMENT, F.col("doc_id") / 2)
    model = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    ids = collections.defaultdict(list)
    for r in corpus_pipeline.pack_sequences(spark, docs, "").orderBy("doc_id", "piece").collect():
        ids[r.doc_id] += r.ids
    assert ids == {r.doc_id: model.encode(r.text, add_special_tokens=False).ids + [2] for r in docs.collect()}


def test_sequences_follow_the_training_order(spark):
    rng = np.random.default_rng(7)
    rows = [(i, "a" + " a" * int(n), f"s{i % 3}") for i, n in enumerate(rng.integers(20, 900, 1500))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    moments = collections.defaultdict(list)
    for r in mixed.collect():
        moments[r.doc_id].append(r[corpus_pipeline.MOMENT])
    found = corpus_pipeline.pack_sequences(spark, mixed, "").collect()
    sequences = collections.defaultdict(list)
    for r in found:
        sequences[r.sequence_id].append(r)
    assert sorted(sequences) == list(range(len(sequences))) and len(found) == sum(map(len, moments.values()))
    for pieces in sequences.values():
        ends = np.cumsum([r.length for r in sorted(pieces, key=lambda r: r.offset)])
        assert sorted(r.offset for r in pieces) == [0, *ends[:-1]] and ends[-1] <= 1024
    # Each copy of a document lies near its moment of training.
    places = collections.defaultdict(list)
    for r in found:
        places[r.doc_id].append(r.sequence_id / len(sequences))
    pairs = [pair for i in moments for pair in zip(sorted(moments[i]), sorted(places[i]), strict=True)]
    assert np.corrcoef(np.array(pairs).T)[0, 1] > 0.9
    assert len(sequences) <= 1.05 * sum(r.length for r in found) / 1024


def test_plans_stay_near_the_least_number_of_sequences():
    rng = np.random.default_rng(5)
    for _ in range(20):
        counts = {int(n): int(c) for n, c in zip(rng.integers(1, 101, 12), rng.integers(1, 40, 12), strict=True)}
        made = packing.plan(counts, 100)
        total = sum(n * c for n, c in counts.items())
        big = sum(c for n, c in counts.items() if n > 50)
        assert made.sequences <= 1.23 * max(-(-total // 100), big) + 1


def test_top_k_equals_full_search(spark):
    rng = np.random.default_rng(2)
    rows = [(i, [float(x) for x in rng.normal(size=6)]) for i in range(300)] + [(i, [0.5] * 6) for i in range(300, 420)]
    odd = [(500, None), (501, [1.0, None]), (502, [float("nan")] * 6), (503, [float("inf")] * 6)]
    vectors = top_k.whole_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>"))
    got = [tuple(r) for r in top_k.top_k(vectors.where("vec_id % 20 = 0"), vectors, k=7, tile=8).orderBy("query_id", "rank").collect()]
    v = {i: np.floor(64 * np.array(x, np.float32).astype(float)).astype(int) for i, x in rows}
    want = []
    for q in range(0, 420, 20):
        best = sorted((-int(v[q] @ v[i]), i) for i in v if i != q)[:7]
        want += [(q, k + 1, i, -s) for k, (s, i) in enumerate(best)]
    assert got == want
    assert top_k.top_k(vectors.where("vec_id < 0"), vectors).count() == 0


def test_top_k_of_few_large_and_uneven_vectors(spark):
    rows = [(1, [3.0, 1e5]), (2, [2.0**40, -1.0]), (3, [2.0**40, 1.0, 7.0]), (4, [1.0]), (4, [1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, v array<double>")
    got = [tuple(r) for r in top_k.top_k(vectors.where("vec_id IN (1, 4)"), vectors, k=5).orderBy("query_id", "rank").collect()]
    big = 2**40
    assert got == [(1, 1, 3, 3 * big + 100_000), (1, 2, 2, 3 * big - 100_000), (1, 3, 4, 3), (1, 4, 4, 3), (4, 1, 2, big), (4, 2, 3, big), (4, 3, 1, 3)]


def test_urls_are_judged_by_list_then_by_mined_rules(spark):
    urls = [f"http://Shop.example.com/sale/{i}" for i in range(30)] + [f"http://news.example.net/daily/{i}?x" for i in range(30)]
    urls += ["https://other.org/sale/7", "https://other.org/daily/7", None, "no scheme", "http://example.com", "http://notexample.com/sale/1"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = [("block", "example.com/sale/"), ("allow", "example.net/"), ("allow", "example.com/")]
    got = {r.page_id: r for r in url_rules.judge(pages, rules).collect()}
    assert len(got) == len(urls) and got[0].host == "shop.example.com" and got[0].rule == "example.com/sale/" and got[0].verdict == "block"
    assert (got[60].rule, got[60].verdict, got[61].verdict) == (None, "block", "allow")
    assert (got[62].host, got[63].path, got[64].path, got[64].rule, got[65].rule) == ("", "", "", None, None)
    assert url_rules.judge(pages.limit(0), rules).count() == 0


def test_mined_verdicts_equal_those_of_all_combinations(spark):
    rng = np.random.default_rng(11)
    paths = ["/".join(rng.choice(list("abcde"), rng.integers(1, 5), replace=False)) for _ in range(300)]
    urls = [f"http://{'good' if ('a' in p) == (rng.random() < 0.9) else 'bad'}/{p}" if i < 200 else f"http://open/{p}" for i, p in enumerate(paths)]
    tokens = [frozenset(["host:" + u.split("/")[2], *("path:" + t for t in p.split("/"))]) for u, p in zip(urls, paths, strict=True)]
    allowed = ["//good" in u for u in urls[:200]]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: r.verdict for r in url_rules.judge(pages, [("allow", "good/"), ("block", "bad/")], "none", 0.05, 0.7).collect()}
    for i in range(200, 300):
        best = {}
        for n in range(1, len(tokens[i]) + 1):
            for some in itertools.combinations(tokens[i], n):
                hits = [a for t, a in zip(tokens, allowed, strict=False) if t.issuperset(some)]
                for verdict, count in (("allow", sum(hits)), ("block", len(hits) - sum(hits))):
                    if count >= 0.05 * 200 and count >= 0.7 * len(hits):
                        best.setdefault((count / len(hits), count), set()).add(verdict)
        assert got[i] in (best[max(best)] if best else {"none"})


def test_long_shared_paths_do_not_slow_mining(spark):
    shared = "/".join(f"s{c}" for c in "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMN")
    # Of the second group each url lacks one segment, so that no two segments lie in the same urls.
    urls = [f"http://x.com/{shared}/{i}" for i in range(20)] + [f"http://y.net/{shared.replace(f'/s{c}', '')}" for c in "bcdefghijklmnopqrstu"]
    urls += [f"http://w.org/{shared}", "http://w.org/sa", "http://w.org/other"] + [f"http://x.com/{i}" for i in range(300)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    start = time.monotonic()
    got = {r.page_id: r.verdict for r in url_rules.judge(pages, [("allow", "com/"), ("block", "net/")]).collect()}
    assert len(got) == len(urls) and set(got.values()) == {"allow", "block"} and time.monotonic() - start < 60


def test_mix_meets_targets(spark):
    rows = [(i, "w " * (1 + i % 9), f"s{i % 4}" if i % 50 else None, None, None, None, None) for i in range(2000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = source_mix.mix(docs)
    found = mixed.join(docs.select("doc_id", "source"), "doc_id").groupBy("source").agg(
        F.sum(F.col("size") * F.col("copies")).alias("taken"), F.max("target").alias("target"), F.max("source_size").alias("whole")).collect()
    assert all(abs(r.taken - r.target) <= 9 and r.target <= 3 * r.whole for r in found)
    assert sum(r.target for r in found) == pytest.approx(sum(r.whole for r in found))
    ordered = source_mix.in_training_order(docs, mixed)
    assert ordered.columns == docs.columns and ordered.count() == mixed.agg(F.sum("copies")).first()[0]
    assert source_mix.mix(docs.limit(0)).count() == 0


def test_every_source_of_the_documents_comes_near_its_target(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    size, taken = collections.Counter(), collections.Counter()
    for r in source_mix.mix(docs).join(docs.select("doc_id", "source", "text"), "doc_id").collect():
        assert r.size == len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) and r.copies <= 3
        size[r.source] += r.size
        taken[r.source] += r.size * r.copies
    weight = dict(zip(sorted(size, key=lambda s: (s is None, s)), [5, 2, 1] * len(size)))
    target = {}
    while True:  # share what is left by weight, and fix the sources that this would fill
        free = [s for s in size if s not in target]
        unit = (sum(size.values()) - sum(target.values())) / sum(weight[s] for s in free)
        full = {s: 3 * size[s] for s in free if unit * weight[s] > 3 * size[s]}
        target |= full or {s: unit * weight[s] for s in free}
        if not full:
            break
    assert all(abs(taken[s] - target[s]) <= 0.02 * target[s] for s in size)


def test_text_statistics_equal_brute_force(docs, texts):
    for r in quality_rules.with_statistics(docs, "s").where("doc_id is not null").select("doc_id", "s.*").collect():
        text = texts[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = list(zip(words, words[1:], words[2:]))
        often = collections.Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r.n_words, r.word_chars, r.n_repeat_words, r.n_dup_lines) == (len(words), sum(map(len, words)), len(covered), len(lines) - len(set(lines)))


def test_windows_of_long_texts_are_told_apart(spark):
    # Made-up words: the hashes of the first two windows agree in their low 47 bits.
    words = ["n2881531", "b", "c", "p", "n18250150", "b", "c", "q", "x", "y", "z", "r", "x", "y", "z", *map(str, range(66_000))]
    docs = spark.createDataFrame([(1, " ".join(words))], "doc_id long, text string")
    assert quality_rules.with_statistics(docs, "s").first().s.n_repeat_words == 6


def test_learned_rules_drop_junk_and_keep_the_rest(spark):
    rng = np.random.default_rng(4)
    rows = [(i, prose(rng, 60) if i % 4 else prose(rng, 60).replace(" ", "## "), "x", None, None, None, None) for i in range(400)]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(0, 400, 2)] + [(1, None)], "doc_id long, quality int")
    kept = quality_rules.keep_good(docs, quality_rules.learn_rules(docs, labels))
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {i for i in range(400) if i % 4}
    assert quality_rules.learn_rules(docs, labels.where("quality = 1")) == []


@pytest.mark.parametrize("most", [1 << 15, 2])
def test_repeated_strings_are_removed_exactly(docs, texts, most):
    span = 100
    data = {i: (t or "").encode() for i, t in enumerate([*texts, "no id here"])}
    often = collections.Counter(b[i : i + span] for b in data.values() for i in range(len(b) - span + 1))
    for r in repeats.without_repeats(docs, span, most).collect():
        b = data[len(texts) if r.doc_id is None else r.doc_id]
        cover = np.zeros(len(b) + 1, int)
        for i in range(len(b) - span + 1):
            if often[b[i : i + span]] > 1:
                cover[i] += 1
                cover[i + span] -= 1
        gone = np.cumsum(cover)[:-1] > 0
        assert bytes(r.kept) == bytes(np.frombuffer(b, np.uint8)[~gone])
        assert sum(s.end - s.start for s in r.removed) == gone.sum()


def test_later_line_windows_are_removed(docs, texts):
    got = {r.doc_id: r for r in line_dedup.without_repeated_lines(docs).collect()}
    seen = set()
    for i, text in enumerate(texts):
        if text is None:
            assert got[i].text is None
            continue
        lines, gone = text.split("\n"), set()
        for at in range(max(len(lines) - 2, 1)):
            window = tuple(lines[at : at + 3])
            if "".join(window).strip():
                gone |= set(range(at, at + len(window))) if window in seen else set()
                seen.add(window)
        assert got[i].text == "\n".join(x for k, x in enumerate(lines) if k not in gone) and got[i].removed_lines == len(gone)


def test_copies_of_short_texts_are_removed(spark):
    texts = ["a b", "a b", "c\nd", "c\nd", "c", "a b\nc\nd", "", "", "c\nd\n"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.text, r.removed_lines) for r in line_dedup.without_repeated_lines(docs).collect()}
    assert got == {i: ("", {1: 1, 3: 2}[i]) if i in (1, 3) else (t, 0) for i, t in enumerate(texts)}


def test_near_duplicates_equal_all_pairs(spark):
    rng = np.random.default_rng(6)
    prints = np.unique(np.concatenate([rng.integers(0, 1 << 63, 300), (1 << 40) | (1 << rng.integers(0, 30, 200)) | (1 << rng.integers(0, 30, 200))]))
    table = spark.createDataFrame([(int(x),) for x in prints], "fingerprint long")
    parent = {int(x): int(x) for x in prints}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 3
    for i, j in zip(*np.nonzero(near), strict=True):
        a, b = sorted((root(int(prints[i])), root(int(prints[j]))))
        parent[b] = a
    want = {x: root(x) for x in parent}
    for most in (1 << 14, 50):
        found = simhash.components(simhash.links(table, most=most)).collect()
        got = {int(x): int(x) for x in prints} | {r.node: r.root for r in found}
        assert got == want


def test_one_document_of_each_group_stays(docs):
    found = simhash.near_duplicates(docs)
    assert found.count() == docs.count()
    kept = simhash.one_of_each(docs)
    assert kept.columns == docs.columns and kept.count() == found.select("component_id").distinct().count()
    assert simhash.one_of_each(docs.limit(0)).count() == 0
    again = docs.union(docs).union(docs.where("doc_id > 4").withColumn("doc_id", F.lit(None).cast("long")))
    assert sorted(map(str, simhash.one_of_each(again).collect())) == sorted(map(str, kept.collect()))


def test_archives_give_back_every_page(spark):
    # Pages made up for the test; one holds what looks like the end of a record.
    html = ["<p>a</p>", None, "", "<p>a</p>", "x\r\n\r\nWARC/1.1\r\n\r\n", "é" * 200_000]
    pages = spark.createDataFrame([(i, f"http://a/{i}", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    got = {r.page_id: r for r in warc.archived(pages).collect()}
    for i, h in enumerate(html):
        payload, first = (h or "").encode(), next(k for k, x in enumerate(html) if (x or "") == (h or ""))
        assert (got[i].payload_bytes, got[i].payload_digest, got[i].refers_to) == (len(payload), warc.payload_digest(payload), None if first == i else first)
    assert warc.archived(pages.limit(0)).count() == 0


def test_pages_that_share_an_id_are_told_apart_by_payload(spark):
    rows = [(1, "http://a/1", "same"), (2, "http://a/2", "same"), (2, "http://a/2", "other"), (2, "http://a/2", "same"), (0, "http://a/0", "other"), (None, None, "same")]
    got = warc.archived(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    first = {"same": 1, "other": 0}
    digest = {warc.payload_digest(h.encode()): h for h in first}
    assert len(got) == len(rows)
    assert sorted((str(r.page_id), digest[r.payload_digest], r.refers_to) for r in got) == sorted(
        (str(i), h, None if i in (None, first[h]) else first[h]) for i, _, h in rows)


def test_toxicity_finds_documents_and_sentences(spark):
    rng = np.random.default_rng(8)
    rows = []
    for i in range(600):
        sentences = [prose(rng, 8) for _ in range(5)]
        if i % 3 == 0:
            sentences[i % 5] += " grumblefoot"  # stands for an insult
        rows.append((i, ". ".join(sentences), "x", None, None, None, None))
    docs = spark.createDataFrame([*rows, (600, None, "x", None, None, None, None)], SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(400)], "doc_id long, toxic int")
    got = {r.doc_id: r for r in toxicity.score(docs, toxicity.fit(docs, labels)).collect()}
    unseen = range(400, 600)
    assert np.mean([(got[i].score >= 0.5) == (i % 3 == 0) for i in unseen]) > 0.95
    toxic = rows[402][1]
    assert ["grumblefoot" in toxic[s.start : s.end] for s in got[402].offending] == [True]
    assert got[600].score == 0.0
    assert toxicity.score(docs, toxicity.fit(docs, labels.limit(0))).count() == 601
