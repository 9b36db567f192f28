"""License detection with prioritized signature rules, using only built-in Spark functions.

A rule's regex runs only on texts that contain one of its keywords, so most texts cost one split and one set
lookup per word. Each match becomes a narrow row with its word span. These rows carry no text and are
shuffled once so that window functions can resolve overlapping matches.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from feedlens.llm.license_rules import BASE_PHRASES, MENTION, PRIORITIES, RULES, Rule
from feedlens.llm.tables import sanitize_text

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
DOCUMENT_KEYS = ("doc_id", "text_hash", "n_words")


def scan_licenses(
    documents: DataFrame,
    rules: Sequence[Rule] = RULES,
    base_phrases: Mapping[str, str] = BASE_PHRASES,
) -> DataFrame:
    """Aggregate the output of ``detect_licenses`` into one row per document.

    ``n_base`` counts the occurrences of ``base_phrases``, ``first_word`` and ``last_word`` are the start positions
    of the first and last occurrence (null if there are none), and ``base_labels`` lists their labels. ``labels``
    also includes unsuppressed rule matches. ``score`` is the highest matched priority divided by the maximum
    priority, or 0 if nothing matches.

    Null text is treated as empty, with no words or labels. Rows with the same id and text are deduplicated.
    Other columns are ignored.
    """
    detections = detect_licenses(documents, rules, base_phrases)
    is_base = F.col("base")

    def concat_labels(condition: Column) -> Column:
        return F.array_join(
            F.sort_array(F.collect_set(F.when(condition, F.col("label")))), ","
        )

    return (
        detections.groupBy(*DOCUMENT_KEYS)
        .agg(
            F.count_if(is_base).alias("n_base"),
            F.min(F.when(is_base, F.col("first"))).alias("first_word"),
            F.max(F.when(is_base, F.col("first"))).alias("last_word"),
            concat_labels(is_base).alias("base_labels"),
            concat_labels(~F.col("suppressed")).alias("labels"),
            (F.zeroifnull(F.max("priority")) / max(PRIORITIES)).alias("score"),
        )
        .drop("text_hash")
    )


def detect_licenses(
    documents: DataFrame,
    rules: Sequence[Rule] = RULES,
    base_phrases: Mapping[str, str] = BASE_PHRASES,
) -> DataFrame:
    """Return each match with its ``label``, ``priority``, ``first`` and ``last`` word, and ``suppressed`` flag.

    A match is suppressed if it overlaps a higher-priority match or is contained in one of equal priority. For
    identical spans, ties are broken by rule order. ``base_phrases`` are excluded from overlap resolution. Every
    document has at least one row; a null label means no match.
    """
    document_window = Window.partitionBy(*DOCUMENT_KEYS, "base")
    preceding = document_window.orderBy("first", F.desc("last"), "rule").rowsBetween(
        Window.unboundedPreceding, -1
    )
    following = document_window.orderBy(
        F.desc("first"), "last", F.desc("rule")
    ).rowsBetween(Window.unboundedPreceding, -1)
    priority = F.col("priority")
    first = F.col("first")
    last = F.col("last")

    def max_where(condition: Column, boundary: Column, window: WindowSpec) -> Column:
        return F.max(F.when(condition, boundary)).over(window)

    suppressed = F.lit(False)
    for level in PRIORITIES:
        is_higher = priority > level
        is_equal = priority == level
        overlaps_higher = (max_where(is_higher, last, preceding) >= first) | (
            max_where(is_higher, -first, following) >= -last
        )
        suppressed |= is_equal & (
            overlaps_higher | (max_where(is_equal, last, preceding) >= last)
        )
    suppressed_flag = F.coalesce(suppressed & ~F.col("base"), F.lit(False))
    return _find_matches(
        _prefilter_by_keyword(documents, rules, base_phrases)
    ).withColumn("suppressed", suppressed_flag)


def _prefilter_by_keyword(
    documents: DataFrame, rules: Sequence[Rule], base_phrases: Mapping[str, str]
) -> DataFrame:
    """Normalize each text to a space-separated ``line`` and left join the rules whose keywords it contains."""
    base_rules = [
        Rule(label, MENTION, (phrase.split()[0],), phrase)
        for phrase, label in base_phrases.items()
    ]
    entries = [
        (
            keyword,
            rule_id,
            rule.label,
            rule.priority,
            rule_id < len(base_rules),
            f"(?<![^ ])(?:{rule.pattern})(?![^ ])",
        )
        for rule_id, rule in enumerate([*base_rules, *rules])
        for keyword in rule.keywords
    ]
    # Building the plan from a single JSON literal is much faster than using one literal per value.
    fields = ("keyword", "rule", "label", "priority", "base", "pattern")
    rules_json = F.lit(json.dumps([dict(zip(fields, entry)) for entry in entries]))
    rules_schema = "array<struct<keyword string, rule int, label string, priority int, base boolean, pattern string>>"
    rule_lookup = documents.sparkSession.range(1, numPartitions=1).select(
        F.inline(F.from_json(rules_json, rules_schema))
    )
    keywords = F.split(F.lit(" ".join(sorted({entry[0] for entry in entries}))), " ")

    # Non-ASCII letters are also lowercased, but this cannot shift a word boundary or produce a base phrase.
    words = F.regexp_extract_all(F.lower(sanitize_text()), F.lit(WORD_PATTERN), 0)
    tokenized = documents.select(
        "doc_id", F.xxhash64(sanitize_text()).alias("text_hash"), words.alias("words")
    )
    with_keywords = tokenized.withColumn(
        "held", F.array_intersect("words", keywords)
    ).select(
        "doc_id",
        "text_hash",
        F.size("words").cast("long").alias("n_words"),
        F.when(F.size("held") > 0, F.concat_ws(" ", "words")).alias("line"),
        "held",
    )
    return with_keywords.withColumn("keyword", F.explode_outer("held")).join(
        F.broadcast(rule_lookup), "keyword", "left"
    )


def _find_matches(candidates: DataFrame) -> DataFrame:
    """Extract regex matches and derive their word spans from a running count of spaces in gaps and matches."""
    line, pattern = F.col("line"), F.col("pattern")
    matched = candidates.withColumn("matches", F.regexp_extract_all(line, pattern, 0))
    gaps = F.slice(F.split(line, pattern), 1, F.size("matches"))
    segments = F.when(
        F.size("matches") > 0,
        F.arrays_zip(gaps.alias("gap"), F.col("matches").alias("match")),
    )
    exploded = matched.select(
        "*", F.posexplode_outer(segments).alias("number", "piece")
    )

    def count_spaces(col_name: str) -> Column:
        return F.octet_length(col_name) - F.octet_length(
            F.replace(col_name, F.lit(" "))
        )

    is_match = F.isnotnull("number")
    rule_cols = [
        F.when(is_match, F.col(name)).alias(name)
        for name in ("rule", "label", "priority", "base")
    ]
    space_counts = exploded.select(
        *DOCUMENT_KEYS,
        *rule_cols,
        "number",
        count_spaces("piece.gap").alias("skipped"),
        count_spaces("piece.match").alias("spanned"),
    )
    last = F.sum(F.col("skipped") + F.col("spanned")).over(
        Window.partitionBy(*DOCUMENT_KEYS, "rule").orderBy("number")
    )
    spans = space_counts.repartition(*DOCUMENT_KEYS).distinct().withColumn("last", last)
    return spans.withColumn("first", F.col("last") - F.col("spanned")).drop(
        "number", "skipped", "spanned"
    )
