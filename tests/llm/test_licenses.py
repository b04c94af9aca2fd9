"""Tests for license notice detection."""

import random

import pytest

from laborlake.equivalent_sql import load_statement
from laborlake.llm.licenses import Notice, scan_licenses
from laborlake.llm.queries import license_report
from tests.builders import make_df, write_table
from tests.comparing import assert_matches_sql, assert_same_rows, plan_of
from tests.llm.corpus import (
    TEXTS_SCHEMA,
    collect_by_id,
    make_documents_df,
    with_conflicting_columns,
)


def _min_substring_edit_distance(pattern: str, text: str) -> int:
    row = [0] * (len(text) + 1)
    for i, pattern_char in enumerate(pattern, start=1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_char != text_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def test_exact_license_names_match_equivalent_sql(spark, corpus_snapshot, corpus_db):
    report = license_report(spark, corpus_snapshot)
    assert_matches_sql(
        report.select(report.columns[:6]),
        corpus_db,
        load_statement("license_name_places"),
    )
    assert "Exchange" not in plan_of(report)
    assert plan_of(report).count("ArrowEvalPython") == 1


def test_license_names_match_only_whole_consecutive_words(spark, tmp_path):
    cases = {
        "MIT-License;mit\nLICENSE": (4, 2, 0, 2, "mit", "mit", 1.0),
        "submit license, mit licenses, mit élicense": (6, 0, None, None, "", "", 0.0),
        "é GNU Lesser General Public License or Apache_License": (
            9,
            2,
            3,
            7,
            "apache,gpl",
            "apache,gpl,lgpl",
            1.0,
        ),
        "Released under the MIT Licence.": (5, 0, None, None, "", "mit", 1 - 1 / 21),
        "Licensed under CC BY-NC 4.0.": (7, 0, None, None, "", "cc-by-nc", 1.0),
        "Licensed under CC BY 4.0. All rights reserved.": (
            9,
            0,
            None,
            None,
            "",
            "all-rights-reserved,cc-by",
            1.0,
        ),
    }
    write_table(tmp_path / "documents.parquet", enumerate(cases), TEXTS_SCHEMA)
    report = license_report(spark, str(tmp_path)).drop("spans")
    assert_same_rows(
        report, [(doc_id, *expected) for doc_id, expected in enumerate(cases.values())]
    )


def test_seed_based_fuzzy_search_matches_brute_force(spark):
    rng = random.Random(0)
    notice_text = "free to copy and share"
    texts = []
    for _ in range(400):
        mutated_chars = list(notice_text)
        for _ in range(rng.randint(0, 6)):
            pos = rng.randrange(len(mutated_chars))
            mutated_chars[pos : pos + rng.randint(0, 1)] = rng.choice(
                ["", "x", "e", " "]
            )
        texts.append(
            " ".join(
                f"{rng.choice(['', 'so '])}{''.join(mutated_chars)}{rng.choice(['', ' it'])}".split()
            )
        )
    rows_by_id = collect_by_id(
        scan_licenses(make_documents_df(spark, texts), [Notice("free", notice_text, 3)])
    )
    distances = [_min_substring_edit_distance(notice_text, text) for text in texts]
    assert {0, 3, 4} <= set(distances)
    actual = [
        [match.edits for match in rows_by_id[doc_id].matches]
        for doc_id in range(len(texts))
    ]
    assert actual == [[distance] if distance <= 3 else [] for distance in distances]


def test_span_offsets_refer_to_original_text(spark):
    text = "😀 é --  // Mozila  Public\n * License!"
    (match,) = scan_licenses(make_documents_df(spark, [text])).first().matches
    assert (match.label, match.word, match.edits) == ("mpl", 2, 1)
    assert text[match.start : match.end] == "Mozila  Public\n * License"


def test_handles_edge_case_rows(spark):
    long_text = "word " * 300_000 + "under the MIT License " * 2_000
    rows = [
        (1, None),
        (2, ""),
        (None, "BSD license"),
        (3, "BSD license"),
        (3, "BSD license"),
        (4, long_text),
    ]
    scan_results = scan_licenses(
        with_conflicting_columns(make_df(spark, rows, TEXTS_SCHEMA))
    )
    expected = [
        (1, 0, 0),
        (2, 0, 0),
        (None, 2, 1),
        (3, 2, 1),
        (3, 2, 1),
        (4, 308_000, 4_000),
    ]
    assert_same_rows(
        scan_results.selectExpr("doc_id", "n_words", "size(matches)"), expected
    )
    assert scan_licenses(make_documents_df(spark, [])).isEmpty()


def test_tie_resolves_to_first_listed_notice(spark):
    notices = [
        Notice("b", "use it as you like b", 1),
        Notice("a", "use it as you like a", 1),
    ]
    (match,) = (
        scan_licenses(make_documents_df(spark, ["use it as you like c"]), notices)
        .first()
        .matches
    )
    assert match.label == "b"


def test_rejects_notice_too_short_for_seed_matching(spark):
    with pytest.raises(ValueError, match="too short"):
        scan_licenses(make_documents_df(spark, []), [Notice("x", "free use", 2)])
