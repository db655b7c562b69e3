"""Tests for license detection: known notices, keyword prefilter recall and brute-force reference checks."""

import re
from collections import Counter

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from tallyloom.llm.license_signatures import SIGNATURES, Signature
from tallyloom.llm.licenses import WORD_PATTERN, scan_licenses
from tallyloom.llm.queries import license_findings
from tallyloom.llm.tasks.signature_matches import SignatureMatcher
from tests.helpers import rows, run_sql
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    generate_text,
    with_clashing_columns,
)

BASE_COLUMNS = "doc_id n_words n_base first_word last_word base_labels"
LICENSE_PHRASES = {
    "mit": ["mit", "license"],
    "apache": ["apache", "license"],
    "gpl": ["general", "public", "license"],
}
# These notices are synthetic test data and do not license anything.
LICENSE_NOTICES = {
    "Released under the MIT License.": ["mit"],
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "This work is licensed under the GNU General Public License, version 3.": [
        "gpl-3.0"
    ],
    "the GNU Lesser General Public License": ["lgpl"],
    "GNU Lesser General Public License as published by\n# the Free Software Foundation; either version 2.1": [
        "lgpl-2.1"
    ],
    "GNU Affero General Public License v3": ["agpl-3.0"],
    "GPLv2 or, at your option, MPL-2.0": ["gpl-2.0", "mpl-2.0"],
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc-4.0"],
    "Licensed under CC BY-NC-SA": ["cc-by-nc-sa"],
    "a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 license": [
        "cc-by-nc-nd-4.0"
    ],
    "see https://creativecommons.org/licenses/by-sa/3.0/": ["cc-by-sa"],
    "// SPDX-License-Identifier: MIT-0": ["mit-0"],
    "SPDX-License-Identifier: Apache-2.0 OR MIT": ["apache-2.0", "mit"],
    "SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0-or-later"],
    "SPDX-License-Identifier: (GPL-2.0-only WITH Linux-syscall-note OR MIT-0) AND LGPL-2.1-or-later": [
        "gpl-2.0-only",
        "lgpl-2.1-or-later",
        "mit-0",
    ],
    "Permission is hereby granted, free of charge, to any person\n * obtaining a copy of this software": [
        "mit"
    ],
    "All rights reserved. Tous droits réservés.": ["all-rights-reserved"],
    "Er kam mit Lizenz. An Apache helicopter; the general public; a license to submit licenses.": [],
}


def reference_mentions(text: str | None) -> tuple:
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    mentions = {
        pos: label
        for label, phrase in LICENSE_PHRASES.items()
        for pos in range(len(words))
        if words[pos : pos + len(phrase)] == phrase
    }
    return (
        len(words),
        len(mentions),
        min(mentions, default=None),
        max(mentions, default=None),
        ",".join(sorted(set(mentions.values()))),
    )


def test_detects_known_notices(spark):
    docs = make_documents_df(
        spark,
        enumerate(
            f"{generate_text(1)}\n{notice}\n{generate_text(2)}"
            for notice in LICENSE_NOTICES
        ),
    )
    actual = rows(scan_licenses(docs), "doc_id labels score")
    assert (
        dict(zip(LICENSE_NOTICES, (labels for _, labels, _ in actual)))
        == LICENSE_NOTICES
    )
    assert all((0 < score <= 1) == bool(labels) for _, labels, score in actual)


def test_every_signature_matches_and_prefilter_has_no_false_negatives():
    matcher = SignatureMatcher(SIGNATURES)
    assert len({signature.pattern for signature in SIGNATURES}) == len(SIGNATURES) > 250
    for index, signature in enumerate(SIGNATURES):
        pattern = signature.pattern.replace(r"\S+", "word").replace(r"\d", "4")

        @settings(
            max_examples=8,
            deadline=None,
            database=None,
            derandomize=True,
            phases=[Phase.generate],
        )
        @given(
            st.just(index),
            st.from_regex(pattern, fullmatch=True).filter(
                lambda text: "  " not in text
            ),
        )
        def assert_detected(expected, text):
            assert expected in {
                detection["signature"]
                for detection in matcher.detect(text, text.split())
            }

        assert_detected()


@pytest.mark.parametrize(
    ("rules", "standing"),
    [
        ([("b c", 0.5), ("a b c", 0.5)], ["a b c"]),
        ([("b c", 0.6), ("a b c", 0.5)], ["b c"]),
        ([("a b", 0.5), ("b c", 0.5)], ["a b", "b c"]),
        ([("a b", 0.7), ("b c", 0.6), ("c d", 0.5)], ["a b", "c d"]),
        ([("a b", 0.5), ("a [b]", 0.5)], ["a b"]),
    ],
)
def test_overlapping_matches_are_suppressed_by_confidence_and_containment(
    rules, standing
):
    matcher = SignatureMatcher(
        [
            Signature(pattern, pattern[0], pattern, confidence)
            for pattern, confidence in rules
        ]
    )
    assert [
        detection["label"]
        for detection in matcher.detect("A, b; c-d", "abcd")
        if not detection["suppressed"]
    ] == standing


def test_edge_case_documents(spark, source):
    edge_case_texts = [
        "MIT_license mit\xa0license MİT license émit license",
        "mit license " * 20_000,
        *LICENSE_NOTICES,
    ]
    docs = [
        *EDGE_CASE_DOCUMENTS,
        *enumerate(
            [*edge_case_texts, f"{generate_text(1, 30_000)} Apache\n\nLICENSE"],
            start=100,
        ),
    ]
    with_clashing_columns(make_documents_df(spark, docs)).write.parquet(
        f"{source}/documents.parquet"
    )
    actual = rows(license_findings(spark, source), f"{BASE_COLUMNS} labels")
    assert Counter(row[:-1] for row in actual) == Counter(
        (doc_id, *reference_mentions(text)) for doc_id, text in docs
    )
    assert ("gpl", "gpl,lgpl") in {row[-2:] for row in actual}


def reference_findings(text: str) -> tuple[str, float]:
    """Return the labels and score by running every signature and comparing the matches pairwise."""
    normalized = (
        f" {' '.join(re.findall(WORD_PATTERN, text.encode().lower().decode()))} "
    )
    matches = sorted(
        (
            -signature.confidence,
            -match[group].strip().count(" "),
            index,
            match.end(group) - len(match[group].strip()),
            match.end(group),
        )
        for index, signature in enumerate(SIGNATURES)
        for match in re.finditer(f" (?:{signature.pattern})(?= )", normalized)
        for group in [match.re.groupindex.get("own", 0)]
    )
    accepted = []
    for neg_confidence, _, index, start, end in matches:
        overlapping = [
            (other_neg_confidence, other_start, other_end)
            for other_neg_confidence, _, other_start, other_end in accepted
            if other_start < end and start < other_end
        ]
        if not any(
            other_neg_confidence < neg_confidence
            or other_start <= start < end <= other_end
            for other_neg_confidence, other_start, other_end in overlapping
        ):
            accepted.append((neg_confidence, SIGNATURES[index].label, start, end))
    labels = {finding[1] for finding in accepted} | set(
        filter(None, reference_mentions(text)[-1].split(","))
    )
    return ",".join(sorted(labels)), (
        -min(finding[0] for finding in accepted) if accepted else 0
    )


def test_labels_and_scores_match_scan_without_prefilter(spark, data_dir, source):
    texts = run_sql(data_dir / "sf0.001", "SELECT text FROM documents")[
        "text"
    ].to_pylist()
    texts += [
        *LICENSE_NOTICES,
        *map(" ".join, zip(LICENSE_NOTICES, reversed(LICENSE_NOTICES))),
    ]
    make_documents_df(spark, enumerate(texts)).write.parquet(
        f"{source}/documents.parquet"
    )
    expected = [
        (doc_id, *reference_findings(text)) for doc_id, text in enumerate(texts)
    ]
    assert rows(license_findings(spark, source), "doc_id labels score") == expected


def test_sample_data_matches_reference_mentions(spark, data_dir):
    docs = run_sql(
        data_dir / "sf0.01", "SELECT doc_id, text FROM documents ORDER BY doc_id"
    ).to_pylist()
    actual = rows(
        license_findings(spark, str(data_dir / "sf0.01")), f"{BASE_COLUMNS} labels"
    )
    assert [row[:-1] for row in actual] == [
        (doc["doc_id"], *reference_mentions(doc["text"])) for doc in docs
    ]
    assert not any(
        row[-1]
        for row, doc in zip(actual, docs)
        if not re.search("(?i)licen|rights", doc["text"])
    )
