"""Tests for license notice detection on synthetic documents."""

import random
import re
import textwrap

import pytest

from dawnchorus.llm import licenses, queries
from dawnchorus.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    create_corpus,
    generate_words,
    query_duckdb,
)
from tests.support import assert_same_rows


def strip_markers(notice: str) -> str:
    return notice.replace("{{", "").replace("}}", "")


def test_identifies_each_template_regardless_of_offset_and_formatting(
    spark, many_chunks
):
    rng, rows, expected = random.Random(0), [], []
    for license_id, notice in TEMPLATES:
        for offset in rng.sample(range(140), 12):
            comment = textwrap.indent(
                textwrap.fill(strip_markers(notice).upper(), 40), " * "
            )
            words = [
                *generate_words(rng, offset),
                comment,
                *generate_words(rng, offset % 3),
            ]
            rows.append((len(rows), " ".join(words)))
            expected.append({"doc_id": rows[-1][0], "licenses": [license_id]})
    assert_same_rows(licenses.scan_licenses(create_corpus(spark, rows)), expected)


def test_edited_notices_match_iff_containment_meets_threshold(spark):
    rng = random.Random(1)
    templates = [
        (f"own-{n}", generate_words(rng, rng.randrange(15, 90))) for n in range(40)
    ]
    rows, expected = [], []
    for name, words in templates * 10:
        edited = ["edit" if rng.random() < 0.07 else word for word in words]
        template_shingles, edited_shingles = (
            set(zip(seq, seq[1:], seq[2:])) for seq in (words, edited)
        )
        containment = len(template_shingles & edited_shingles) / len(template_shingles)
        doc_words = (
            generate_words(rng, rng.randrange(300)) + edited + generate_words(rng, 200)
        )
        rows.append((len(rows), " ".join(doc_words)))
        expected.append(
            {"doc_id": rows[-1][0], "shares": [containment] * (containment >= 0.8)}
        )
    assert 100 < sum(bool(row["shares"]) for row in expected) < 300
    catalogue = [(name, " ".join(words)) for name, words in templates]
    scanned_df = licenses.scan_licenses(create_corpus(spark, rows), catalogue)
    assert_same_rows(
        scanned_df.selectExpr("*", "license_matches.containment AS shares"), expected
    )


@pytest.mark.parametrize("similarity", [0.1, 0.2, 0.5])
def test_band_count_is_minimal_for_target_miss_probability(similarity):
    bands = licenses.required_band_count(similarity, 1e-6)
    band_miss_prob = 1 - similarity**licenses.ROWS_PER_BAND
    assert band_miss_prob**bands <= 1e-6 < band_miss_prob ** (bands - 1)


def test_handles_edge_case_rows_and_notices_at_end_of_long_text(spark):
    long_text = (
        EDGE_CASE_TEXTS[-1] + "Released under the MIT License. All rights reserved"
    )
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (6, "All rights"),
        (7, "reserved"),
        (None, long_text),
        (None, long_text),
    ]
    matches = [
        {"license": "MIT", "containment": 1.0, "start": 30_000, "stop": 30_005},
        {
            "license": ALL_RIGHTS_RESERVED,
            "containment": 1.0,
            "start": 30_005,
            "stop": 30_008,
        },
    ]
    scanned_df = licenses.scan_licenses(
        create_corpus(spark, rows).selectExpr("*", "1 AS licenses")
    )
    expected = [
        {"doc_id": doc_id, "license_matches": matches * (doc_id is None)}
        for doc_id, _ in rows
    ]
    assert_same_rows(scanned_df, expected)
    assert_conflicting_columns_preserved(scanned_df)


def test_matches_every_occurrence_of_repeated_notice(spark):
    scanned_df = licenses.scan_licenses(
        create_corpus(spark, [(1, "Ours. All rights reserved.\n" * 10_000)])
    )
    assert scanned_df.select("license_matches.start").first()[0] == list(
        range(1, 40_000, 4)
    )


def test_detects_licenses_in_source_file_headers(spark):
    lgpl_header = (
        "# This library is free software; you can redistribute it and/or modify it under the\n"
        "# terms of the GNU Lesser General Public License as published by the Free Software\n"
        "# Foundation; either version 2.1 of the License, or (at your option) any later version."
    )
    spdx_header = "// SPDX-License-Identifier: GPL-2.0-only\nint main();"
    scanned_df = licenses.scan_licenses(
        create_corpus(spark, enumerate([lgpl_header, spdx_header]))
    )
    assert dict(scanned_df.select("doc_id", "licenses").collect()) == {
        0: ["LGPL-2.1"],
        1: ["GPL-2.0"],
    }


def test_report_flags_same_documents_as_keyword_search(spark, larger_sample):
    flagged_df = queries.license_notices(spark, larger_sample).filter("n_matches > 0")
    sql = "SELECT doc_id FROM documents WHERE regexp_matches(text, '(?i)license|rights reserved')"
    assert_same_rows(flagged_df, query_duckdb(larger_sample, sql))


SIMILAR_LICENSE_CASES = {
    "Licensed under the GNU General Public License, version 1": ["GPL-1.0"],
    "Licensed under the GNU Lesser General Public License, version 2": ["LGPL-2.0"],
    "Licensed under the GNU Affero General Public License, version 1": ["AGPL-1.0"],
    "Licensed under the GNU General Public License, version 4": [],
    "Licensed under the Apache License, Version 1.1": [],
    "SPDX-License-Identifier: MIT-0": ["MIT-0"],
    "<!-- SPDX-License-Identifier: MIT--> 0": ["MIT"],
    "SPDX-License-Identifier: MIT-CMU": [],
    "SPDX-License-Identifier: BSD-3-Clause-Clear.": [],
    "SPDX-License-Identifier: LGPL-2.1-or-later": ["LGPL-2.1"],
    "Creative Commons Attribution-NonCommercial-ShareAlike 4.0": ["CC-BY-NC-SA-4.0"],
    "a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 License": [
        "CC-BY-NC-ND-4.0"
    ],
    "under the Creative Commons Attribution-NoDerivatives 4.0 License": [
        "CC-BY-ND-4.0"
    ],
}


@pytest.mark.parametrize("per_pass", [50, 10_000])
def test_requires_matching_name_and_version_for_any_template_batch_size(
    spark, monkeypatch, per_pass
):
    monkeypatch.setattr(licenses, "TEMPLATES_PER_PASS", per_pass)
    scanned_df = licenses.scan_licenses(
        create_corpus(spark, enumerate(SIMILAR_LICENSE_CASES))
    )
    assert (
        dict(scanned_df.select("text", "licenses").collect()) == SIMILAR_LICENSE_CASES
    )


def extract_trigrams(text: str) -> list[tuple]:
    words = re.findall(r"[^\W_]+", text.lower())
    return list(zip(words, words[1:], words[2:]))


def test_report_selects_same_best_template_as_brute_force(spark, tmp_path):
    rng, rows, expected = random.Random(2), [], []
    catalogue = [
        (
            name,
            extract_trigrams(notice),
            {
                t
                for phrase in re.findall("{{.*?}}", notice)
                for t in extract_trigrams(phrase)
            },
        )
        for name, notice in TEMPLATES
    ]
    for _, notice in [
        template for template in TEMPLATES if "SPDX" not in template[1]
    ] * 2:
        edited = [
            "edit" if rng.random() < 0.05 else word
            for word in strip_markers(notice).split()
        ]
        rows.append(
            (
                len(rows),
                " ".join(generate_words(rng, rng.randrange(30)) + edited + ["end"]),
            )
        )
        doc_shingles, matches = extract_trigrams(rows[-1][1]), []
        for name, template_shingles, required in catalogue:
            windows = (
                doc_shingles[start : start + 2 * len(template_shingles)]
                for start in range(len(doc_shingles))
            )
            for overlap in map(set(template_shingles).intersection, windows):
                if (
                    required <= overlap
                    and len(overlap) / len(set(template_shingles)) >= 0.8
                ):
                    matches.append(
                        (len(set(template_shingles)) - 2 * len(overlap), name)
                    )
        expected.append(
            {"doc_id": rows[-1][0], "licenses": min(matches, default=(0, None))[1]}
        )
    create_corpus(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    assert_same_rows(queries.license_notices(spark, str(tmp_path)), expected)
