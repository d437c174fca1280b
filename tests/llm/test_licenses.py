"""Tests for license detection. All license notices are synthetic."""

import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ratebook.llm import jobs
from ratebook.llm.licenses import (
    RuleMatch,
    detect_licenses,
    parse_rules,
    resolve_overlapping_matches,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support.compare import assert_same_rows, query, collect_dicts

LICENSE_NOTICES = {
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0-or-later"],
    "Licensed under the Apache License, Version 2.0.": ["apache", "apache-2.0"],
    "under the GNU Lesser General Public License v2.1": ["gpl", "lgpl-2.1"],
    "GNU GPL, either version 3 of the License, or (at your option) any later version": [
        "gpl-3.0-or-later"
    ],
    "Photo: CC BY-NC-SA 4.0": ["cc-by-nc-sa-4.0"],
    "https://creativecommons.org/licenses/by-nd/4.0/": ["cc-by-nd-4.0"],
    "Permission is hereby granted, free of charge,\n * to any person obtaining a copy": [
        "mit"
    ],
    "© 2031 Nobody. Tous droits réservés.": ["copyright", "proprietary"],
    "BSD 3-Clause or MPL 2.0": ["bsd-3-clause", "mpl-2.0"],
    "This book is not in the public domain.": [],
    "Please cc by email, and submit license plates.": [],
}


def reference_base_positions(doc_id: int | None, text: str | None) -> dict:
    lowercase_text = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_text)
    phrases = {
        "mit": ["mit", "license"],
        "apache": ["apache", "license"],
        "gpl": ["general", "public", "license"],
    }
    positions = range(len(words))
    labels_by_position = {
        i: label
        for label, phrase in phrases.items()
        for i in positions
        if words[i : i + len(phrase)] == phrase
    }
    return {
        "doc_id": doc_id,
        "n_words": len(words),
        "n_base": len(labels_by_position),
        "first_word": min(labels_by_position, default=None),
        "last_word": max(labels_by_position, default=None),
        "base_labels": ",".join(sorted(set(labels_by_position.values()))),
    }


def test_job_counts_all_base_phrase_matches(spark, sample_dir):
    expected = [
        reference_base_positions(**row)
        for row in query(sample_dir, "SELECT doc_id, text FROM documents")
    ]
    assert_same_rows(
        jobs.scan_licenses(spark, sample_dir).drop("labels", "score"), expected
    )


def test_detections_match_brute_force_reference(spark):
    texts = [
        f"{first} {generate_text(1, 3)}\n{second} {first}"
        for first in LICENSE_NOTICES
        for second in LICENSE_NOTICES
    ]
    patterns = [
        re.compile(f" (?:{rule.pattern})(?= )".encode()) for rule in parse_rules()
    ]
    for doc_id, row in collect_by_doc_id(
        detect_licenses(documents(spark, enumerate(texts)))
    ).items():
        normalized_text = b" %b " % b" ".join(
            re.findall(rb"[0-9a-z\x80-\xff]+", texts[doc_id].encode().lower())
        )
        matches = [
            (
                priority,
                *(
                    normalized_text.count(b" ", 0, offset)
                    for offset in regex_match.span()
                ),
            )
            for priority, pattern in enumerate(patterns)
            for regex_match in pattern.finditer(normalized_text)
        ]
        unsuppressed = []
        for priority, start, end in matches:
            is_contained = any(
                other_start <= start
                and end <= other_end
                and other_end - other_start > end - start
                for _, other_start, other_end in matches
            )
            if not is_contained and all(
                end <= other_start or other_end <= start
                for _, other_start, other_end in unsuppressed
            ):
                unsuppressed.append((priority, start, end))
        actual = {
            (
                detection["priority"],
                detection["first_word"],
                detection["end_word"],
            ): detection["suppressed"]
            for detection in row["detections"]
        }
        assert actual == {match: match not in unsuppressed for match in matches}


def test_most_specific_match_takes_precedence(spark):
    results = collect_by_doc_id(
        detect_licenses(documents(spark, enumerate(LICENSE_NOTICES)))
    )
    assert {
        text: results[doc_id]["labels"] for doc_id, text in enumerate(LICENSE_NOTICES)
    } == LICENSE_NOTICES
    assert [results[doc_id]["score"] for doc_id in (0, 1, 9, 10)] == [
        1.0,
        0.9,
        0.0,
        0.0,
    ]


def test_detection_offsets_refer_to_original_text(spark):
    text = "😀 Voilà:  the Apache\nLicense (v2.0)."
    (row,) = collect_dicts(detect_licenses(documents(spark, [(1, text)])))
    assert [
        (text[detection["start"] : detection["end"]], detection["suppressed"])
        for detection in row["detections"]
    ] == [
        ("Apache\nLicense", True),
        ("Apache\nLicense (v2.0", False),
    ]


def test_containment_takes_precedence_over_priority():
    inner = RuleMatch(1, 2, 0)
    outer = RuleMatch(0, 4, 5)
    same_span = RuleMatch(0, 4, 6)
    overlapping = RuleMatch(3, 6, 7)
    disjoint = RuleMatch(6, 7, 9)
    assert resolve_overlapping_matches(
        [inner, outer, same_span, overlapping, disjoint]
    ) == {outer, disjoint}


def test_every_rule_match_contains_a_keyword():
    rules = parse_rules()
    assert len({rule.pattern for rule in rules}) == len(rules) > 300
    for rule in rules:

        @given(st.from_regex(rule.pattern, fullmatch=True), st.just(rule))
        @settings(
            max_examples=8,
            deadline=None,
            derandomize=True,
            suppress_health_check=list(HealthCheck),
        )
        def assert_contains_keyword(matched_text, rule):
            assert set(rule.keywords) & set(matched_text.split(" "))

        assert_contains_keyword()


def test_handles_edge_case_rows(spark, tmp_path):
    rows = [
        *EDGE_CASE_ROWS,
        (
            10,
            "MIT_license mit-LICENSE; not licensed under the Apache License. émit license",
        ),
        (11, generate_text(1, 50_000) + " General\tPublic\n\nLicense"),
    ]
    with_clashing_columns(documents(spark, rows)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result_df = jobs.scan_licenses(spark, str(tmp_path))
    assert_same_rows(
        result_df.drop("labels", "score"),
        [reference_base_positions(*row[:2]) for row in rows],
    )
    assert collect_by_doc_id(result_df)[10]["labels"] == "apache,mit"


@pytest.mark.parametrize("rules", [None, []])
def test_handles_empty_input(spark, rules):
    assert detect_licenses(documents(spark, []), rules).collect() == []
