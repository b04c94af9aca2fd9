"""Tests for benchmark decontamination. All questions are synthetic."""

import random
import re

from laborlake.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from laborlake.llm.queries import benchmark_contamination
from tests.builders import make_df
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    BENCHMARK_SCHEMA,
    TEXTS_SCHEMA,
    collect_by_id,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)

TEMPLATE = (
    "{0} walks {2} {4} to the market and buys {3} melons for {5}9 each. "
    "If {1} walks twice as far as {0} and also buys {3} melons, how far did {1} walk in total?"
)
QUESTION = TEMPLATE.format("Mira", "Tobin", 12, 5, "miles", "$")
ARITHMETIC_QUESTION = "17 + 25 + 3 + 99 + 41 + 8 + 60 + 2 + 14 = ?"
SHORT_QUESTION = "name the largest moon of saturn"


def test_corpus_contamination_matches_13_gram_overlap(
    spark, corpus_snapshot, corpus_rows, corpus_db
):
    def extract_ngrams(text):
        words = re.findall(r"\w+", (text or "").casefold())
        return {tuple(words[start : start + 13]) for start in range(len(words) - 12)}

    benchmark_ngrams = set().union(
        *(
            extract_ngrams(text)
            for (text,) in corpus_db.sql("SELECT text FROM benchmark").fetchall()
        )
    )
    expected = [
        (doc["doc_id"], not benchmark_ngrams.isdisjoint(extract_ngrams(doc["text"])))
        for doc in corpus_rows
    ]
    assert any(is_contaminated for _, is_contaminated in expected)
    assert_same_rows(
        benchmark_contamination(spark, corpus_snapshot).select(
            "doc_id", "contaminated"
        ),
        expected,
    )


def test_detects_rewritten_questions_with_consistent_slots(spark):
    reparameterised = TEMPLATE.format("Ansel", "Odile", "3.5", "seven", "km", "€")
    inconsistent = reparameterised.replace("as Ansel", "as Corin").replace(
        "also buys seven", "also buys 8"
    )
    cases = {
        f"so they asked: {QUESTION} and left": (1, 1.0, 0),
        QUESTION.upper().replace(" ", " | "): (1, 1.0, 0),
        reparameterised: (1, 1.0, 6),
        f"{reparameterised}\n{QUESTION}": (1, 1.0, 6),
        QUESTION.replace("each.", "each, would you believe it."): (1, 1.0, 0),
        inconsistent: (None, None, None),
        " ".join(QUESTION.split()[:10]): (None, None, None),
        ARITHMETIC_QUESTION: (2, 1.0, 0),
        "1 + 2 + 3 + 4 + 5 + 6 + 7 + 8 + 9 = ?": (None, None, None),
        "Quiz: Name the largest moon of Saturn!": (3, 1.0, 0),
        "name the largest": (None, None, None),
        "moon of saturn": (None, None, None),
        "yes or no": (None, None, None),
    }
    docs = make_documents_df(spark, cases).coalesce(1)
    benchmark_rows = [
        (1, QUESTION),
        (2, ARITHMETIC_QUESTION),
        (3, SHORT_QUESTION),
        (4, "yes or no"),
    ]
    flagged = flag_contaminated(
        docs, find_leaks(docs, make_df(spark, benchmark_rows, BENCHMARK_SCHEMA))
    )
    rows_by_id = collect_by_id(
        flagged.select("doc_id", "item_id", "coverage", "changed_slots")
    )
    assert {text: rows_by_id[doc_id][1:] for doc_id, text in enumerate(cases)} == cases


def test_slot_replacements_can_differ_in_word_count(spark):
    longer_question = TEMPLATE.format(
        "Anna Berg", "Jean Luc Roy", "twenty-five", "one hundred", "km", "€"
    )
    pears_template = "{0} gives {1} pears to {2} and later {2} hands {3} back to {0}, so how many does {2} keep?"
    proper_noun_text = "the Royal Quill Society of North Fen Parish and the Old Mill Trust in short were never heard of again"
    cases = {
        f"they asked: {longer_question} and left": (1, 35, 6, 2, 45),
        pears_template.format("Odile", 90, "Anna Berg", 7): (2, 20, 4, 0, 22),
        pears_template.format("Odile", 90, "Anna Berg", 7).replace(
            "later Anna Berg", "later Anna Holm"
        ): None,
        f"Question: {TEMPLATE.format('Ansel', 'Odile', 3, 7, 'km', '€')}": (
            1,
            35,
            6,
            1,
            35,
        ),
        "the Duke of Tarnow and the Bishop in": None,
    }
    benchmark_rows = [
        (1, QUESTION),
        (2, pears_template.format("Ida Quill", "two hundred", "Tobin", "forty two")),
        (3, proper_noun_text),
    ]
    leaks = find_leaks(
        make_documents_df(spark, cases).coalesce(1),
        make_df(spark, benchmark_rows, BENCHMARK_SCHEMA),
    )
    actual = leaks.select(
        "doc_id", "item_id", "matched_words", "changed_slots", "first_word", "last_word"
    )
    assert_same_rows(
        actual, [(doc_id, *leak) for doc_id, leak in enumerate(cases.values()) if leak]
    )


def test_slot_dense_windows_extend_but_never_start_or_invalidate_a_match(spark):
    weights_template = "{} has {} {unit}, {} has {} {unit} and {} has {} {unit}."
    original = weights_template.format("Tom", 3, "Ann", 5, "Bob", 7, unit="kg")
    reparameterised = weights_template.format("Ida", 4, "Joe", 6, "Eve", 9, unit="lb")
    suffix = (
        "were all drawn from the urn so what is the chance of drawing an even ball next"
    )
    cases = {
        f"so {reparameterised} How much in all?": (1, 17),
        reparameterised: None,
        f"{reparameterised} well then, 2 lb and Eve has 9 lb. How much in all?": None,
        f"9 9 8 7 6 5 4 3 {suffix}": (2, 25),
        f"9 2 8 7 6 5 4 3 {suffix}": (2, 22),
    }
    benchmark = make_df(
        spark,
        [(1, f"{original} How much in all?"), (2, f"1 1 2 3 4 5 6 7 {suffix}")],
        BENCHMARK_SCHEMA,
    )
    actual = find_leaks(make_documents_df(spark, cases).coalesce(1), benchmark).select(
        "doc_id", "item_id", "matched_words"
    )
    assert_same_rows(
        actual, [(doc_id, *leak) for doc_id, leak in enumerate(cases.values()) if leak]
    )


def test_handles_edge_case_rows(spark, without_broadcasts):
    long_text = f"{generate_text(random.Random(0), 20_000)} {QUESTION}"
    clean_rows = [(1, None), (2, ""), (None, "fine"), (3, "fine"), (3, "fine")]
    docs = with_conflicting_columns(
        make_df(
            spark,
            [
                *clean_rows,
                (3, QUESTION),
                (None, QUESTION),
                (4, long_text),
                (4, long_text),
            ],
            TEXTS_SCHEMA,
        )
    )
    benchmark = with_conflicting_columns(
        make_df(
            spark,
            [(8, QUESTION), (7, QUESTION), (7, None), (None, "")],
            BENCHMARK_SCHEMA,
        )
    )
    leaks = find_leaks(docs, benchmark)
    spans = leaks.select("doc_id", "item_id", "first_word", "last_word")
    assert_same_rows(spans, [(3, 7, 0, 34), (None, 7, 0, 34), (4, 7, 20_000, 20_034)])
    clean_docs = drop_contaminated(docs, leaks)
    assert clean_docs.columns == docs.columns
    assert_same_rows(clean_docs.select("doc_id", "text"), clean_rows)
    assert flag_contaminated(docs, leaks).filter("contaminated").count() == 4


def test_empty_input_returns_no_leaks(spark):
    docs = make_documents_df(spark, [QUESTION])
    benchmark = make_df(spark, [(1, QUESTION)], BENCHMARK_SCHEMA)
    assert find_leaks(docs, benchmark.limit(0)).isEmpty()
    assert find_leaks(docs.limit(0), benchmark).isEmpty()
