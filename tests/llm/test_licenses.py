"""Test license scanning against a brute-force reference that runs every rule on every text. The notices are synthetic."""

import random
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from feedlens.llm import licenses, queries, queries_sql
from feedlens.llm.license_rules import BASE_PHRASES, RULES, Rule
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    make_documents_df,
    get_executed_plan,
    with_conflicting_columns,
)
from tests.support import rows

NOTICES = {
    "Released under the MIT License.": "mit",
    "Licensed under the Apache License, Version 2.0.": "apache,apache-2.0",
    "the GNU General Public License, version 3": "gpl,gpl-3.0",
    "GNU Lesser General Public Licence v2.1": "lgpl-2.1",
    "GNU Affero General Public License": "agpl,gpl",
    "Licensed under CC BY-NC 4.0.": "cc-by-nc-4.0",
    "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International": "cc-by-nc-sa-4.0",
    "// SPDX-License-Identifier: GPL-2.0-or-later OR BSD-3-Clause": "bsd-3-clause,gpl-2.0",
    "Copyright (c) 2021 Nobody. ALL RIGHTS RESERVED": "all-rights-reserved,copyright",
    "Permission is hereby granted, free of charge, to any person\nobtaining a copy of this software": "mit",
    "Tous droits réservés": "all-rights-reserved",
    "submit license forms to the general public": "",
    "mit licenses, émit license, MİT license": "",
}


def every_rule(text, rules=RULES):
    normalized = " ".join(re.findall(licenses.WORD_PATTERN, text.lower()))
    matches = [
        (
            rule.priority,
            normalized.count(" ", 0, match.start()),
            normalized.count(" ", 0, match.end()),
            index,
            rule.label,
        )
        for index, rule in enumerate(rules)
        for match in re.finditer(f"(?<![^ ])(?:{rule.pattern})(?![^ ])", normalized)
    ]

    def is_suppressed(priority, first, last, index, _):
        return any(
            (other_priority > priority and start <= last and first <= end)
            or (
                other_priority == priority
                and start <= first
                and last <= end
                and (start, -end, other_index) < (first, -last, index)
            )
            for other_priority, start, end, other_index, _ in matches
        )

    base_labels = {
        label
        for phrase, label in BASE_PHRASES.items()
        if f" {phrase} " in f" {normalized} "
    }
    return ",".join(
        sorted(
            base_labels | {match[-1] for match in matches if not is_suppressed(*match)}
        )
    )


def scan_license_labels(spark, texts, **options):
    return [
        labels
        for _, labels in rows(
            licenses.scan_licenses(make_documents_df(spark, texts), **options),
            "doc_id",
            "labels",
        )
    ]


def test_assigns_most_specific_labels(spark):
    rng = random.Random(0)
    combined_notices = [" ".join(rng.choices(list(NOTICES), k=4)) for _ in range(100)]
    assert scan_license_labels(spark, [*NOTICES, *combined_notices]) == [
        *NOTICES.values(),
        *map(every_rule, combined_notices),
    ]


def test_resolves_overlapping_matches_by_priority_and_containment(spark):
    rng = random.Random(1)
    phrases = [rng.choices("abc", k=rng.randint(1, 4)) for _ in range(25)]
    rules = [
        Rule(f"r{n}", rng.randint(1, 4), (words[-1],), " ".join(words))
        for n, words in enumerate(phrases)
    ]
    texts = [" ".join(rng.choices("abcd", k=rng.randint(1, 12))) for _ in range(300)]
    assert scan_license_labels(spark, texts, rules=rules) == [
        every_rule(text, rules) for text in texts
    ]


@given(st.tuples(*[st.from_regex(rule.pattern, fullmatch=True) for rule in RULES]))
@settings(deadline=None, max_examples=15, suppress_health_check=list(HealthCheck))
def test_keyword_prefilter_has_no_false_negatives(examples):
    assert [
        rule
        for rule, example in zip(RULES, examples)
        if set(rule.keywords).isdisjoint(example.split(" "))
    ] == []


def test_handles_edge_cases_long_texts_and_duplicate_rows(spark):
    texts = [
        "x MIT_license " * 20_000,
        "Apache\nLicense",
        "Apache\nLicense",
        "mit license",
        *EDGE_CASE_TEXTS,
    ]
    documents_df = with_conflicting_columns(
        make_documents_df(
            spark, texts, ids=[0, 1, 1, None, *range(2, 2 + len(EDGE_CASE_TEXTS))]
        )
    )
    unmatched_rows = [
        (2 + i, word_count, 0, None, None, "", "", 0)
        for i, word_count in enumerate([0, 0, 0, 1, 1, 5, 3, 1])
    ]
    assert rows(licenses.scan_licenses(documents_df)) == [
        (0, 60_000, 20_000, 1, 59_998, "mit", "mit", 0.25),
        (1, 2, 1, 0, 0, "apache", "apache", 0.25),
        *unmatched_rows,
        (None, 2, 1, 0, 0, "mit", "mit", 0.25),
    ]
    assert rows(licenses.scan_licenses(documents_df.limit(0))) == []


def test_standard_query_matches_sql_with_one_shuffle_and_no_python_udfs(
    spark, realistic_tables
):
    result_df = queries.license_labels(spark, realistic_tables)
    plan = get_executed_plan(result_df)
    assert not re.search("Python|Arrow|Pandas|RDD", plan)
    assert (plan.count("FileScan"), plan.count("Exchange hashpartitioning")) == (1, 1)
    assert_matches_sql(
        result_df.drop("labels", "score"), queries_sql.BASE_LICENSES, realistic_tables
    )
