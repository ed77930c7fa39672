"""Learned quality rules: an ordered list of threshold conjunctions over text statistics.

Sequential covering grows one rule at a time on labelled statistics: a rule starts
empty and takes the threshold condition that best separates rejected from accepted
documents, until it is precise enough; conditions that do not help on held-back rows
are pruned; rows that the rule covers leave the table and the next rule is grown.
The result is a Spark conditional expression, evaluated in order.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regionrisk.llm.frames import free_name, saved

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
#: Statistics of one text, all whole numbers.
STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_marks", "n_capitals"]
#: What the rules compare: shares of the statistics, so that they hold for texts of any length.
FEATURES = {
    "words": "n_words",
    "word_length": "word_chars / n_words",
    "symbols_per_word": "n_symbols / n_words",
    "marks_per_word": "n_marks / n_words",
    "capitals_per_char": "n_capitals / word_chars",
    "repeated_share": "n_repeat_words / n_words",
    "dup_lines_per_word": "n_dup_lines / n_words",
}


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float


Rule = tuple[Condition, ...]


def with_statistics(df: DataFrame, into: str, text: str = "text") -> DataFrame:
    """Add the struct column ``into`` with the ``STATISTICS`` of ``text``; a null text counts as empty.

    Repeated words are those inside a three-word window that occurs twice or more in the
    text.  Windows are found by sorting their 64-bit hashes, each with its position, so a
    text of any length takes n log n steps.
    """
    raw, words, lines, marks, windows, placed, again, starts = (free_name(df, f"_{n}") for n in (
        "raw", "words", "lines", "marks", "windows", "placed", "again", "starts"))
    c = F.col
    trimmed = F.btrim(c(raw), F.lit(SPACES))
    at = lambda array, i: F.get(c(array), i)
    one = df.withColumn(raw, F.coalesce(c(text), F.lit(""))).withColumns({
        words: F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "[ \\t-\\r]+")),
        lines: F.filter(F.split(c(raw), "\n"), lambda x: F.btrim(x, F.lit(SPACES)) != ""),
        marks: F.regexp_replace(raw, f"[^A-Z!?{SYMBOLS}]+", "")})
    two = one.withColumn(windows, F.transform(
        F.slice(c(words), F.lit(1), F.greatest(F.size(words) - 2, F.lit(0))),
        lambda w, i: F.xxhash64(w, at(words, i + 1), at(words, i + 2))))
    # Most texts repeat no window; only the others are sorted.
    three = two.withColumn(placed, F.when(F.size(F.array_distinct(windows)) < F.size(windows), F.sort_array(
        F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))))
    same = lambda v, other: F.coalesce(v["hash"] == other["hash"], F.lit(False))
    four = three.withColumn(again, F.filter(
        c(placed), lambda v, i: same(v, at(placed, i + 1)) | same(v, at(placed, i - 1))))
    five = four.withColumn(starts, F.sort_array(F.transform(again, lambda v: v["at"])))
    covered = F.aggregate(F.transform(starts, lambda s, i: F.least(F.lit(3), F.coalesce(at(starts, i + 1) - s, F.lit(3)))),
                          F.lit(0).cast("long"), lambda a, b: a + b)
    count = lambda pattern: F.length(F.regexp_replace(marks, f"[^{pattern}]+", "")).cast("long")
    # A generated column is worked out once; filters above it do not copy its expressions.
    return five.withColumn(into, F.explode(F.array(F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        count(SYMBOLS).alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        count("!?").alias("n_marks"),
        count("A-Z").alias("n_capitals"),
    )))).drop(raw, words, lines, marks, windows, placed, again, starts)


def _feature(name: str, stats: str) -> Column:
    """A feature of the struct column ``stats``; shares of a text without words are 0."""
    top, _, bottom = FEATURES[name].partition(" / ")
    value = F.col(stats)[top].cast("double")
    return F.when(F.col(stats)[bottom] > 0, value / F.col(stats)[bottom]).otherwise(0.0) if bottom else value


def _holds(rule: Rule, value) -> Column:
    return reduce(lambda a, b: a & b, [
        value(x.feature) > x.threshold if x.above else value(x.feature) <= x.threshold for x in rule], F.lit(True))


def rejected(rules: list[Rule], stats: str) -> Column:
    """The decision list as one conditional expression: true from the first rule that holds, else false."""
    verdict = F.when(F.lit(False), F.lit(True))
    for rule in rules:
        verdict = verdict.when(_holds(rule, lambda name: _feature(name, stats)), F.lit(True))
    return verdict.otherwise(F.lit(False))


def learn_rules(documents: DataFrame, labels: DataFrame, max_documents: int = 20_000, max_rules: int = 6,
                max_conditions: int = 3, precision: float = 0.95, min_covered: int = 5, cuts: int = 24) -> list[Rule]:
    """Learn rejection rules from ``labels`` (doc_id, quality: 0 rejects, 1 accepts; null is no label).

    The rules are fitted on at most ``max_documents`` labelled documents, chosen by a hash of
    their id.  A rule must reach ``precision`` on the third of them that is held back.
    Without rejected documents there are no rules.
    """
    chosen = (labels.where("doc_id is not null and quality is not null")
              .groupBy("doc_id").agg(F.min("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents))
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = saved(with_statistics(texts, "stats").select(
        (F.col("quality") == 0).alias("bad"), (F.pmod(F.xxhash64("doc_id", F.lit("fold")), F.lit(3)) == 0).alias("held"),
        *[_feature(f, "stats").alias(f) for f in FEATURES]), "quality-statistics")

    points = [F.lit(i / cuts) for i in range(1, cuts)]
    quantiles = rows.groupBy("bad").agg(*[F.percentile_approx(f, F.array(*points), 2000).alias(f) for f in FEATURES])
    found = quantiles.collect()  # two rows of quantiles
    if not any(r.bad for r in found):
        return []
    cut = {f: sorted({x for r in found for x in r[f]}) for f in FEATURES}
    binned = lambda f: F.size(F.filter(F.array(*map(F.lit, cut[f])), lambda x: x < F.col(f)))
    of = lambda rule: _holds(rule, F.col)

    rules: list[Rule] = []
    left, useless = rows, set()  # useless: conditions that began a rule which failed on the held-back rows
    while len(rules) < max_rules and len(useless) < 2 * max_rules:
        rule: Rule = ()
        while len(rule) < max_conditions:
            counts = (left.where(~F.col("held")).where(of(rule))
                      .select("bad", F.explode(F.array(*[F.struct(F.lit(f).alias("f"), binned(f).alias("b")) for f in FEATURES])).alias("x"))
                      .groupBy("x.f", "x.b").agg(F.sum(F.col("bad").cast("long")).alias("p"), F.count("*").alias("n"))
                      .collect())  # a row for each feature and bin
            best = _best_condition(counts, cut, min_covered, set() if rule else useless)
            if best is None or best[1] in rule:
                break
            rule += (best[1],)
            if best[0] >= 1.0:
                break
        if not rule:
            break
        prefixes = [rule[:i] for i in range(1, len(rule) + 1)]
        worth = left.where("held").agg(*[F.sum((of(r) & (F.col("bad") == b)).cast("long")).alias(f"r{i}_{int(b)}")
                                         for i, r in enumerate(prefixes) for b in (True, False)]).first()
        scored = [((p := worth[f"r{i}_1"] or 0), (n := worth[f"r{i}_0"] or 0), (p - n) / (p + n + 1), r)
                  for i, r in enumerate(prefixes)]
        good = [x for x in scored if x[0] and x[0] / (x[0] + x[1]) >= precision]
        if not good:
            useless.add((rule[0].feature, rule[0].above))
            continue
        rules.append(max(good, key=lambda x: (x[2], -len(x[3])))[3])
        left = left.where(~of(rules[-1]))
    return rules


def _best_condition(counts, cut: dict[str, list[float]], min_covered: int,
                    useless: set[tuple[str, bool]]) -> tuple[float, Condition] | None:
    """The condition with the best gain over the rows counted, and its precision."""
    total_p = sum(r.p for r in counts if r.f == "words")
    total_n = sum(r.n for r in counts if r.f == "words")
    if total_p < min_covered:
        return None
    best = None
    for f, thresholds in cut.items():
        at = {r.b: (r.p, r.n) for r in counts if r.f == f}
        below_p = below_n = 0
        for b, threshold in enumerate(thresholds):
            p, n = at.get(b, (0, 0))
            below_p, below_n = below_p + p, below_n + n
            for above, p, n in ((False, below_p, below_n), (True, total_p - below_p, total_n - below_n)):
                if p < min_covered or n == total_n or (f, above) in useless:
                    continue
                gain = p * math.log2(p * total_n / (n * total_p))
                if gain > 0 and (best is None or gain > best[0]):
                    best = (gain, p / n, Condition(f, above, threshold))
    return best and best[1:]


def keep_good(documents: DataFrame, rules: list[Rule], min_words: int = 0, max_repeated: float = 1.0) -> DataFrame:
    """The rows of ``documents`` that no rule rejects, with the columns they had.

    Documents with fewer than ``min_words`` words, or with a larger share of repeated
    words than ``max_repeated``, go too.  A null text counts as empty.
    """
    stats = free_name(documents, "_stats")
    s = F.col(stats)
    return (with_statistics(documents, stats)
            .where((s["n_words"] >= min_words) & (s["n_repeat_words"] <= max_repeated * s["n_words"]) & ~rejected(rules, stats))
            .drop(stats))
