"""URL filters: a list of host and path rules, and association rules mined for the urls it leaves open.

The urls that the list decides are labelled examples.  FP-growth finds combinations of url
tokens that go with a verdict; combinations with enough support and confidence become
rules.  They are matched through an inverted index from token to rule.

FP-growth lists every combination, which doubles with each token that others always come with.
So tokens that occur in the same examples are one item, which any of them stands for, and
an example takes part with its most telling items only.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regionrisk.llm.frames import saved

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
VERDICTS = ("allow", "block")


def url_part(url: str, group: int) -> Column:
    """The host (1, A-Z lower-cased) or path (2) of the column ``url``; empty for null or without ``://``."""
    part = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return F.translate(part, CAPITALS, SMALL) if group == 1 else part


def listed(rules: list[tuple[str, str]], host: Column, path: Column) -> Column:
    """The longest of ``rules`` (verdict, host/path) that fits, as a struct (verdict, rule); null if none does.

    A rule fits its host and all subdomains, where the path starts with the rule's.
    """
    found = F.when(F.lit(False), F.struct(F.lit("").alias("verdict"), F.lit("").alias("rule")))
    for verdict, rule in sorted(rules, key=lambda r: (-len(r[1]), r[1])):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | F.endswith(host, F.lit("." + name))) & F.startswith(path, F.lit(slash + start))
        found = found.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule")))
    return found


def url_tokens(host: Column, path: Column) -> Column:
    """Sorted distinct tokens: the labels of the host and the segments of the path, numbers as ``#``."""
    labels = F.transform(F.split(host, r"\."), lambda x: F.concat(F.lit("host:"), x))
    segments = F.transform(F.split(path, "/"), lambda x: F.concat(F.lit("path:"), F.regexp_replace(x, "[0-9]+", "#")))
    return F.array_sort(F.array_distinct(F.filter(F.concat(labels, segments), lambda x: ~x.isin("host:", "path:"))))


def frequent_items(examples: DataFrame, min_support: float) -> DataFrame:
    """(token, item, telling): the tokens in enough of ``examples`` (tokens, verdict), few as each example has few.

    Tokens that occur in the same examples share an ``item``, the smallest of them.  ``telling`` is the share of
    its examples that have their most common verdict, then their number.
    """
    least = examples.select(F.count("*") * min_support).scalar()
    counts = [F.count_if(F.col("verdict") == v) for v in VERDICTS]
    found = examples.select(F.explode("tokens").alias("token"), "verdict", F.xxhash64("tokens").cast("decimal(20,0)").alias("place")).groupBy("token").agg(
        F.count("*").alias("n"), F.sum("place").alias("places"), F.greatest(*counts).alias("agreeing")).where(F.col("n") >= least)
    same = found.groupBy("n", "places").agg(F.min("token").alias("item"), F.collect_list("token").alias("tokens"),
                                            F.first(F.struct(F.col("agreeing") / F.col("n"), "n")).alias("telling"))
    return same.select(F.explode("tokens").alias("token"), "item", "telling")


def mine(examples: DataFrame, items: DataFrame, min_support: float = 0.005, min_confidence: float = 0.8, most_items: int = 10) -> DataFrame:
    """Association rules from ``examples`` (tokens, verdict): rule_id, items, verdict, confidence, support.

    No rule has more than ``most_items`` items: of an example with more, the most telling are mined.
    """
    numbered = examples.withColumn("example", F.monotonically_increasing_id())
    telling = numbered.select("example", "verdict", F.explode_outer("tokens").alias("token")).join(F.broadcast(items), "token", "left")
    best = F.slice(F.sort_array(F.collect_set(F.when(F.col("item").isNotNull(), F.struct("telling", "item"))), asc=False), 1, most_items)
    baskets = telling.groupBy("example", "verdict").agg(best.alias("best")).select(
        F.array_append("best.item", F.concat(F.lit("verdict:"), "verdict")).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    consequent = F.element_at("consequent", 1)
    return model.associationRules.where(F.startswith(consequent, F.lit("verdict:"))).select(
        F.xxhash64(F.array_sort("antecedent"), consequent).alias("rule_id"), F.col("antecedent").alias("items"),
        F.substring(consequent, len("verdict:") + 1, 100).alias("verdict"), "confidence", "support")


def matched(token_sets: DataFrame, items: DataFrame, rules: DataFrame) -> DataFrame:
    """(tokens, mined): the verdict of the most confident rule whose items are all in the set; sets without one are left out."""
    index = rules.select("rule_id", F.size("items").alias("needed"), F.explode("items").alias("item"),
                         F.struct("confidence", "support", "verdict", "rule_id").alias("rank"))
    held = token_sets.select("tokens", F.explode("tokens").alias("token")).join(F.broadcast(items), "token").select("tokens", "item").distinct()
    full = held.join(index, "item").groupBy("tokens", "rule_id").agg(F.count("*").alias("hit"), F.first("needed").alias("needed"),
                                                                   F.first("rank").alias("rank")).where("hit = needed")
    return full.groupBy("tokens").agg(F.max("rank")["verdict"].alias("mined"))


def judge(pages: DataFrame, rules: list[tuple[str, str]], otherwise: str = "allow",
          min_support: float = 0.005, min_confidence: float = 0.8) -> DataFrame:
    """Judge every url of ``pages``: page_id, url, host, path, rule (null if the list has none), verdict.

    Urls outside the list get the verdict of the best mined rule, or ``otherwise`` where none
    matches.  Each distinct set of tokens is matched once, however many pages have it.
    """
    host, path = url_part("url", 1), url_part("url", 2)
    parsed = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    found = saved(parsed.withColumn("listed", listed(rules, F.col("host"), F.col("path"))).withColumn(
        "tokens", url_tokens(F.col("host"), F.col("path"))), "judged-urls")
    examples = found.where("listed is not null").select("tokens", "listed.verdict")
    open_urls = found.where("listed is null")
    if examples.isEmpty():
        verdicts = open_urls.withColumn("mined", F.lit(None).cast("string"))
    else:
        items = saved(frequent_items(examples, min_support), "url-items")
        rules_found = saved(mine(examples, items, min_support, min_confidence), "url-rules")
        verdicts = open_urls.join(matched(open_urls.select("tokens").distinct(), items, rules_found), "tokens", "left")
    columns = ["page_id", "url", "host", "path"]
    return found.where("listed is not null").select(*columns, "listed.rule", "listed.verdict").unionByName(
        verdicts.select(*columns, F.lit(None).cast("string").alias("rule"), F.coalesce("mined", F.lit(otherwise)).alias("verdict")))
