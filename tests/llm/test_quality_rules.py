"""Tests for rule-based quality filtering."""

import random
import re

import pytest

from laborlake.equivalent_sql import load_statement
from laborlake.llm.quality_rules import RULES, Rule, evaluate_quality, filter_by_quality
from laborlake.llm.queries import quality_verdicts, read_corpus_table
from tests.builders import make_df
from tests.comparing import assert_matches_sql, assert_same_rows, plan_of
from tests.llm.corpus import (
    TEXTS_SCHEMA,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)


def test_metrics_match_equivalent_sql(spark, corpus_snapshot, corpus_db):
    verdicts = quality_verdicts(spark, corpus_snapshot)
    assert_matches_sql(
        verdicts.select(verdicts.columns[:7]),
        corpus_db,
        load_statement("text_measures"),
    )


def test_texts_are_tokenized_once_without_shuffles_or_python_udfs(
    spark, corpus_snapshot
):
    docs = read_corpus_table(spark, corpus_snapshot, "documents")
    for plan in map(
        plan_of, (quality_verdicts(spark, corpus_snapshot), filter_by_quality(docs))
    ):
        assert not re.search("Exchange|Python|Pandas|Arrow|Generate", plan)
        assert plan.partition("FileScan")[0].count("regexp_extract_all") == 1


def test_verdicts_agree_with_labels(spark, sample_snapshot):
    labels = read_corpus_table(spark, sample_snapshot, "labels")
    labelled_verdicts = quality_verdicts(spark, sample_snapshot).join(labels, "doc_id")
    assert (
        labelled_verdicts.where("NOT base_failed")
        .selectExpr("avg(int(int(kept) = quality))")
        .first()[0]
        > 0.98
    )


def test_each_rule_flags_only_its_own_violation(spark):
    rng = random.Random(0)
    lines = [
        f"The {generate_text(rng, 5)} of {generate_text(rng, 3)}." for _ in range(12)
    ]
    clean_text = "\n".join(lines)
    cases = {
        clean_text: [],
        "Far too short.": ["too_short"],
        " ".join(lines + lines[:2]): ["repeated_phrases"],
        " ".join("abcdefghijkl"): ["word_length"],
        clean_text.replace(" of ", " of ##"): ["symbols"],
        clean_text.upper(): ["capitals"],
        " ".join(map(str, range(1000, 1020))): ["few_letters"],
        generate_text(rng, 60): ["few_stop_words"],
        "".join(f"{line}\nOk.\nYes.\n" for line in lines): ["repeated_lines"],
        "\n".join(f"- {line}" for line in lines): ["bullet_lines"],
        clean_text.replace(".", "... "): ["cut_off_lines"],
        clean_text.replace(".", ""): ["few_sentences"],
    }
    assert [name for names in cases.values() for name in names] == [
        rule.name for rule in RULES
    ]
    assert_same_rows(
        evaluate_quality(make_documents_df(spark, cases)).select(
            "doc_id", "failed_rules"
        ),
        enumerate(cases.values()),
    )


def test_overlapping_repeats_count_each_word_once(spark):
    cases = {"a a a a a": 0, "a a a a a a": 6, "a b a b a b a c": 7}
    cases |= {"a b c d e x a b c d e": 10, "a b c d e A b c d e": 0}
    assert_same_rows(
        evaluate_quality(make_documents_df(spark, cases)).select(
            "doc_id", "n_repeat_words"
        ),
        enumerate(cases.values()),
    )


def test_threshold_is_inclusive_and_unknown_metric_raises(spark):
    docs = make_documents_df(spark, ["a b c d #", "a b c #"])
    assert_same_rows(
        filter_by_quality(
            docs, [Rule("symbols", "n_symbols", "n_words", high=0.2)]
        ).select("doc_id"),
        [(0,)],
    )
    assert filter_by_quality(docs, []).count() == 2
    with pytest.raises(ValueError, match="n_emoji"):
        filter_by_quality(docs, [Rule("emoji", "n_emoji", high=1)])


def test_handles_edge_case_rows(spark):
    repeated_passage = " ".join(f"the w{i}" for i in range(50_000))
    rows = [
        (1, None),
        (2, ""),
        (None, "x\n \nx\n \n"),
        (3, "x"),
        (3, "x"),
        (4, f"{repeated_passage} once {repeated_passage}"),
    ]
    docs = with_conflicting_columns(make_df(spark, rows, TEXTS_SCHEMA))
    expected = [
        (1, 0, 0, 0),
        (2, 0, 0, 0),
        (None, 2, 1, 0),
        (3, 1, 0, 0),
        (3, 1, 0, 0),
        (4, 200_001, 0, 200_000),
    ]
    assert_same_rows(
        evaluate_quality(docs).select(
            "doc_id", "n_words", "n_dup_lines", "n_repeat_words"
        ),
        expected,
    )
    assert filter_by_quality(docs).columns == docs.columns
    assert evaluate_quality(docs.limit(0)).isEmpty()
