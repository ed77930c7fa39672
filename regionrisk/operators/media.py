"""Media-count ingest: work units, landed responses, cached counts and resumable runs.

A work unit is a (country, week, window_days) whose three topic counts are
needed.  Counts come from landed API responses (each unit-topic may have
several query candidates) or from a count cache.  A run takes the next bounded
batch of pending units, appends their counts to the signal log and records
them as done; state lives in written tables, so a stopped run resumes by key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regionrisk.functions.cells import collapse
from regionrisk.operators.panel import last_n_weeks

UNIT = ["country", "week", "window_days"]
TOPIC_KEY = UNIT + ["topic"]
CANDIDATE_KEY = TOPIC_KEY + ["candidate_rank"]

# Media topics in output order; each becomes a gdelt_<topic>_count_<days>d column.
TOPICS = ["violence", "protest", "rebellion"]

# Body phrases (lower case) by which the API rejects a query as malformed.
SEMANTIC_ERROR_PHRASES = [
    "the specified phrase is too short",
    "boolean or's may only appear inside of a () clause",
    "parentheses may only be used around or'd statements",
    "query is invalid",
]
SEMANTIC_PREFIX_CHARS = 240


def metric_column(topic: str, window_days: int = 30) -> str:
    return f"gdelt_{topic}_count_{window_days}d"


def unit_key(country, week, window_days):
    """'country|YYYY-MM-DD|<days>d'."""
    return F.concat_ws("|", country, F.date_format(week, "yyyy-MM-dd"), F.concat(window_days.cast("string"), F.lit("d")))


def signal_work_units(panel: DataFrame, n_weeks: int = 8, window_days: int = 30) -> DataFrame:
    """Distinct (normalised country, week) units of the last ``n_weeks`` weeks with their windows.

    The window is [week - window_days, week) at 00:00 UTC, formatted
    'yyyyMMddHHmmss'; the unit key is 'country|YYYY-MM-DD|<days>d'.
    """
    recent = last_n_weeks(panel.select("country", "week"), n_weeks)
    u = recent.select(collapse(F.col("country")).alias("country"), "week").distinct()
    start = F.date_sub(F.col("week"), window_days)
    return u.select(
        "country", "week", F.lit(window_days).cast("int").alias("window_days"),
        F.date_format(start, "yyyyMMdd000000").alias("window_start"),
        F.date_format(F.col("week"), "yyyyMMdd000000").alias("window_end"),
        unit_key(F.col("country"), F.col("week"), F.lit(window_days)).alias("unit_key"),
    )


def pending_work_units(units: DataFrame, done: DataFrame, limit: int = 500) -> DataFrame:
    """The first ``limit`` units without a done key, in (week, country) order, numbered 1..limit.

    Done units never use up the cap: progress is by key, not by a cursor.
    """
    if "unit_key" not in units.columns:
        units = units.withColumn("unit_key", unit_key(F.col("country"), F.col("week"), F.col("window_days")))
    pend = units.join(done.select(*UNIT).distinct(), UNIT, "left_anti")
    order = [F.col("week").asc(), F.col("country").asc()]
    top = pend.orderBy(*order).limit(limit)
    return top.select("country", "week", "window_days", "unit_key",
                      F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"))


def _timeline_total(body):
    # The parser stops after the first value, so text that only starts as JSON would pass.  Inside
    # brackets of either kind it does not.
    listed = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), body, F.lit("]"))), "$", "array<variant>")
    named = F.try_parse_json(F.concat(F.lit('{"body":'), body, F.lit("}")))
    v = F.when((F.size(listed) == 1) & named.isNotNull(), F.get(listed, 0))
    tl = F.try_variant_get(v, "$.timeline", "array<variant>")
    first_has_data = F.try_variant_get(F.get(tl, 0), "$.data", "variant").isNotNull()
    series_points = F.flatten(F.transform(
        tl, lambda e: F.coalesce(F.try_variant_get(e, "$.data", "array<variant>"), F.array().cast("array<variant>"))
    ))
    points = F.when(first_has_data, series_points).otherwise(tl)
    values = F.transform(points, lambda p: F.coalesce(F.try_variant_get(p, "$.value", "bigint"), F.lit(0).cast("bigint")))
    total = F.aggregate(values, F.lit(0).cast("bigint"), lambda acc, x: acc + x)
    return v.isNotNull(), F.coalesce(total, F.lit(0).cast("bigint"))


def _distinct_candidates(responses: DataFrame) -> DataFrame:
    # Rows equal on the candidate key are landed copies of one response.
    return responses.dropDuplicates(CANDIDATE_KEY)


def timeline_totals(responses: DataFrame) -> DataFrame:
    """Sum of point values per candidate whose body is valid JSON.

    Timelines come in two shapes: a list of series each holding a 'data' list of
    points, or a flat list of points.  Values are read as Python's int() would:
    fractions truncate, booleans count 0/1, whole-number strings count and
    anything else adds nothing.
    """
    valid, total = _timeline_total(F.col("body"))
    c = _distinct_candidates(responses)
    return c.where(valid).select(*CANDIDATE_KEY, total.alias("timeline_total"))


def classify_candidates(responses: DataFrame) -> DataFrame:
    """Per distinct candidate: semantic-error flag, count and status ('counted' or 'failed')."""
    c = _distinct_candidates(responses)
    ok = F.col("http_status").between(200, 399) & F.col("http_status").isNotNull()
    is_json_type = F.coalesce(F.lower(F.col("content_type")).contains("json"), F.lit(False))
    head = F.lower(F.trim(F.regexp_replace(F.substring(F.coalesce(F.col("body"), F.lit("")), 1, SEMANTIC_PREFIX_CHARS),
                                           r"[\r\n]", " ")))
    phrase = F.lit(False)
    for p in SEMANTIC_ERROR_PHRASES:
        phrase = phrase | head.contains(p)
    semantic = ok & ~is_json_type & phrase
    valid, total = _timeline_total(F.col("body"))
    counted = ok & is_json_type & valid
    return c.select(
        *CANDIDATE_KEY, semantic.alias("semantic"),
        F.when(counted, total).otherwise(F.lit(0).cast("bigint")).alias("count"),
        F.when(counted, F.lit("counted")).otherwise(F.lit("failed")).alias("status"),
    )


def decide_counts(cands: DataFrame) -> DataFrame:
    """Per unit-topic, the first non-semantic candidate by rank decides; all semantic is 'exhausted'."""
    big = F.lit(1 << 30)
    order = F.when(F.col("semantic"), big + F.col("candidate_rank")).otherwise(F.col("candidate_rank"))
    best = F.min_by(F.struct("semantic", "count", "status", "candidate_rank"), order).alias("b")
    g = cands.groupBy(*TOPIC_KEY).agg(best)
    exhausted = F.col("b.semantic")
    return g.select(
        *TOPIC_KEY,
        F.when(exhausted, F.lit(0).cast("bigint")).otherwise(F.col("b.count")).alias("count"),
        F.when(exhausted, F.lit("exhausted")).otherwise(F.col("b.status")).alias("status"),
        F.when(exhausted, F.lit(None).cast("int")).otherwise(F.col("b.candidate_rank")).alias("decided_rank"),
    )


def resolve_responses(responses: DataFrame) -> DataFrame:
    """Count, status and deciding rank per (country, week, window_days, topic)."""
    return decide_counts(classify_candidates(responses))


def with_topics(units: DataFrame, topic_terms: DataFrame) -> DataFrame:
    """One row per unit and topic of ``topic_terms``."""
    topics = topic_terms.select(F.collect_set("topic")).scalar()
    return units.select(*UNIT, F.explode(topics).alias("topic"))


def reuse_cached_counts(pending: DataFrame, topic_terms: DataFrame, cache: DataFrame,
                        resolved: DataFrame) -> DataFrame:
    """Cached count if present ('cache'), else the resolved count ('fresh'), else null ('missing')."""
    ut = with_topics(pending, topic_terms)
    cached = cache.select(*TOPIC_KEY, F.col("count").alias("_cached"))
    fresh = resolved.select(*TOPIC_KEY, F.col("count").alias("_fresh"))
    j = ut.join(cached, TOPIC_KEY, "left").join(fresh, TOPIC_KEY, "left")
    src = (F.when(F.col("_cached").isNotNull(), F.lit("cache"))
           .when(F.col("_fresh").isNotNull(), F.lit("fresh")).otherwise(F.lit("missing")))
    return j.select(*TOPIC_KEY, F.coalesce("_cached", "_fresh").cast("bigint").alias("count"), src.alias("source"))


def pivot_counts(long: DataFrame, count_col: str = "count", topics=tuple(TOPICS), window_days: int = 30) -> DataFrame:
    """Long unit-topic counts to one wide row per unit."""
    wide = long.groupBy(*UNIT).pivot("topic", list(topics)).agg(F.first(count_col))
    return wide.select(*UNIT, *[F.col(t).cast("bigint").alias(metric_column(t, window_days)) for t in topics])


def processable_counts(counts: DataFrame, topics=tuple(TOPICS)) -> DataFrame:
    """Wide rows of units whose every topic has a count; units with a missing topic stay pending."""
    ok = counts.groupBy(*UNIT).agg(F.count_if(F.col("source") == "missing").alias("_miss")).where("_miss = 0")
    return pivot_counts(counts.join(ok.select(*UNIT), UNIT, "left_semi"), topics=topics)


def media_gaps(merged: DataFrame, resolved: DataFrame, topics=tuple(TOPICS), window_days: int = 30) -> DataFrame:
    """Country-weeks of ``merged`` without media counts ('missing') or with nothing but zeros ('zero').

    outcome is 'open' unless every topic has a counted response; then it is 'confirmed' if the
    counts are zero as before, else 'repaired'.  The counts are the resolved ones, null if open.
    """
    metrics = [metric_column(t, window_days) for t in topics]
    missing, zero = F.col(metrics[0]).isNull(), F.lit(True)
    for m in metrics:
        zero = zero & (F.col(m) == 0)
    reason = F.when(missing, F.lit("missing")).when(zero, F.lit("zero"))
    gaps = merged.select("country", "week", reason.alias("reason")).where(F.col("reason").isNotNull()).distinct()
    counted = resolved.where((F.col("window_days") == window_days) & (F.col("status") == "counted"))
    found = pivot_counts(counted, topics=topics, window_days=window_days).drop("window_days").dropna(subset=metrics)
    total = sum((F.col(m) for m in metrics), F.lit(0))
    outcome = (F.when(F.col(metrics[0]).isNull(), "open").when((F.col("reason") == "zero") & (total == 0), "confirmed")
               .otherwise("repaired"))
    return gaps.join(found, ["country", "week"], "left").select("country", "week", "reason", outcome.alias("outcome"), *metrics)


# Reference statements in DuckDB SQL over a panel relation named ``panel`` and ``work_done``.
_SQL_WS = r"[\t\n\x0b\x0c\r\x1c-\x1f \x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_SQL_COLLAPSE = (f"regexp_replace(regexp_replace(country, '^{_SQL_WS}+|{_SQL_WS}+$', '', 'g'), "
                 f"'{_SQL_WS}+', ' ', 'g')")

SIGNAL_WORK_UNITS_SQL = f"""
WITH u AS (
  SELECT DISTINCT {_SQL_COLLAPSE} AS country, week FROM panel
  WHERE week IN (SELECT DISTINCT week FROM panel ORDER BY week DESC LIMIT 8)
)
SELECT country, week, 30 AS window_days,
       strftime(week - INTERVAL 30 DAY, '%Y%m%d%H%M%S') AS window_start,
       strftime(week::TIMESTAMP, '%Y%m%d%H%M%S') AS window_end,
       country || '|' || strftime(week, '%Y-%m-%d') || '|30d' AS unit_key
FROM u
"""

PENDING_WORK_UNITS_SQL = f"""
WITH u AS ({SIGNAL_WORK_UNITS_SQL}),
p AS (SELECT * FROM u WHERE NOT EXISTS (
        SELECT 1 FROM work_done d WHERE d.country = u.country AND d.week = u.week AND d.window_days = u.window_days))
SELECT country, week, window_days, unit_key, (row_number() OVER (ORDER BY week, country))::INT AS position
FROM p ORDER BY week, country LIMIT 500
"""


# Reference statements in DuckDB SQL over ``media_responses``: point values as
# Python's int() reads them, then the candidate decision per unit and topic.
TIMELINE_TOTALS_SQL = r"""
WITH c AS (SELECT DISTINCT ON (country, week, window_days, topic, candidate_rank) * FROM media_responses),
v AS (SELECT *, body::JSON AS j FROM c WHERE json_valid(body)),
t AS (SELECT *, CASE WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.timeline') = 'ARRAY'
                     THEN json_extract(j, '$.timeline') END AS tl FROM v),
p AS (SELECT *, CASE WHEN json_type(tl, '$[0]') = 'OBJECT' AND json_extract(tl, '$[0].data') IS NOT NULL
                     THEN json_extract(tl, '$[*].data[*]') ELSE json_extract(tl, '$[*]') END AS pts FROM t)
SELECT country, week, window_days, topic, candidate_rank,
       coalesce(list_sum(list_transform(pts, lambda q:
         CASE json_type(json_extract(q, '$.value'))
           WHEN 'BIGINT' THEN json_extract(q, '$.value')::BIGINT
           WHEN 'UBIGINT' THEN json_extract(q, '$.value')::BIGINT
           WHEN 'DOUBLE' THEN trunc(json_extract(q, '$.value')::DOUBLE)::BIGINT
           WHEN 'BOOLEAN' THEN CASE WHEN json_extract(q, '$.value')::BOOLEAN THEN 1 ELSE 0 END
           WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(json_extract_string(q, '$.value'), '\s*[+-]?[0-9]+\s*')
                                    THEN trim(json_extract_string(q, '$.value'))::BIGINT ELSE 0 END
           ELSE 0 END)), 0)::BIGINT AS timeline_total
FROM p
"""

RESOLVE_RESPONSES_SQL = r"""
WITH tt AS (""" + TIMELINE_TOTALS_SQL + r"""),
c AS (SELECT DISTINCT ON (country, week, window_days, topic, candidate_rank) * FROM media_responses),
k AS (
  SELECT c.country, c.week, c.window_days, c.topic, c.candidate_rank,
         coalesce(c.http_status BETWEEN 200 AND 399, false) AS ok,
         coalesce(contains(lower(c.content_type), 'json'), false) AS is_json,
         lower(trim(replace(replace(substr(coalesce(c.body, ''), 1, 240), chr(10), ' '), chr(13), ' '))) AS head,
         coalesce(json_valid(c.body), false) AS valid, tt.timeline_total
  FROM c LEFT JOIN tt USING (country, week, window_days, topic, candidate_rank)
),
s AS (
  SELECT *, ok AND NOT is_json AND (contains(head, 'the specified phrase is too short')
        OR contains(head, 'boolean or''s may only appear inside of a () clause')
        OR contains(head, 'parentheses may only be used around or''d statements')
        OR contains(head, 'query is invalid')) AS semantic,
        ok AND is_json AND valid AS counted
  FROM k
)
SELECT country, week, window_days, topic,
       CASE WHEN bool_and(semantic) THEN 0
            ELSE arg_min(CASE WHEN counted THEN timeline_total ELSE 0 END,
                         CASE WHEN semantic THEN 1000000000 + candidate_rank ELSE candidate_rank END) END::BIGINT AS count,
       CASE WHEN bool_and(semantic) THEN 'exhausted'
            ELSE arg_min(CASE WHEN counted THEN 'counted' ELSE 'failed' END,
                         CASE WHEN semantic THEN 1000000000 + candidate_rank ELSE candidate_rank END) END AS status,
       CASE WHEN bool_and(semantic) THEN NULL
            ELSE min(CASE WHEN NOT semantic THEN candidate_rank END) END::INT AS decided_rank
FROM s GROUP BY country, week, window_days, topic
"""
