"""Tests for PII masking. All addresses, numbers, secrets and names are synthetic."""

import random
import re
from hashlib import sha256
from math import log2

from hypothesis import given, settings
from hypothesis import strategies as st

from laborlake.llm.identifiers import find_identifiers
from laborlake.llm.queries import STANDARD_KINDS, personal_data_report
from laborlake.llm.sanitization import Policy, find_personal_data, sanitize
from tests.builders import make_df
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    TEXTS_SCHEMA,
    collect_by_id,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)


def _find_reference_matches(text: str) -> list[tuple]:
    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def luhn_checksum(value):
        return (
            sum(
                sum(map(int, str(digit * (1 + pos % 2))))
                for pos, digit in enumerate(extract_digits(value)[::-1])
            )
            % 10
        )

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 13 <= len(extract_digits(value)) <= 19
            and not luhn_checksum(value),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *m.span())
        for kind, (pattern, is_valid) in detectors.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


_TEXT_FRAGMENTS = [
    *"a_@.-+ (é٣01",
    "255",
    "256",
    "b.c",
    "1.2.",
    "4111 1111",
    "11111111",
]


@settings(max_examples=2_000, deadline=None, database=None)
@given(st.lists(st.sampled_from(_TEXT_FRAGMENTS), max_size=16).map("".join))
def test_linear_time_patterns_match_reference_patterns(text):
    assert [
        span[:3] for span in find_identifiers(text) if span.kind in STANDARD_KINDS
    ] == _find_reference_matches(text)


def test_corpus_pii_report_matches_reference(spark, corpus_snapshot, corpus_rows):
    report = collect_by_id(personal_data_report(spark, corpus_snapshot))
    for doc in corpus_rows:
        spans, row = _find_reference_matches(doc["text"] or ""), report[doc["doc_id"]]
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in STANDARD_KINDS
        )
        assert row.base_sha256 == sha256(serialized_spans.encode()).hexdigest()
        assert row.spans.startswith(serialized_spans)


def test_quasi_identifiers_are_generalized_or_redacted(spark):
    rng = random.Random(0)
    template = "the beekeeper of Quillby 90417 {} writes from ida@mail.example today"
    texts = [template.format(word) for word in ("gladly", "rarely", "often", "never")]
    texts += [
        f"the baker of Tarnow 904{i % 9}0 writes from home today {generate_text(rng, 5)}"
        for i in range(60)
    ]
    texts += ["a lone juggler at joe@mail.example"] * 5
    policy = Policy(broader={"quillby": "North Fens", "tarnow": "North Fens"})
    rows_by_id = collect_by_id(
        find_personal_data(make_documents_df(spark, texts), policy)
    )
    assert (
        rows_by_id[0].text
        == "the [REDACTED] of North Fens 904xx gladly writes from [EMAIL] today"
    )
    spans = [
        (span.kind, texts[0][span.start : span.end]) for span in rows_by_id[0].spans
    ]
    assert spans == [
        ("email", "ida@mail.example"),
        ("term", "beekeeper"),
        ("term", "Quillby"),
        ("term", "90417"),
    ]
    assert [rows_by_id[doc_id].text for doc_id in range(4, 64)] == texts[4:64]
    assert rows_by_id[64].text == "a lone juggler at [EMAIL]"


def test_disclosure_threshold_is_a_fraction_of_information_content(spark):
    # The name carries log2(64 / 4) = 4 bits of information. "piano" discloses 3 bits and "violin" only 2.
    texts = (
        [f"Ida Quill piano violin {word}" for word in "abcd"]
        + ["piano violin"] * 4
        + ["violin"] * 8
        + ["x"] * 48
    )
    texts[0] += " x" * 50 + " Piano"
    rows_by_id = collect_by_id(
        find_personal_data(
            make_documents_df(spark, texts),
            Policy(max_disclosure=0.75, names=["ida quill"]),
        )
    )
    assert (rows_by_id[0].text, rows_by_id[4].text) == (
        f"[NAME] [REDACTED] violin a{' x' * 50} [REDACTED]",
        "piano violin",
    )


def test_shared_signature_counts_once_per_distinct_text(spark):
    filler = " and so on" * 10
    distinct_texts = [
        f"{word}{filler} Quillby ida@mail.example{filler}" for word in "abc"
    ]
    duplicate_texts = [
        f"{word}{filler} Tarnow joe@mail.example{filler}" for word in "ddee"
    ]
    rows_by_id = collect_by_id(
        find_personal_data(
            make_documents_df(spark, distinct_texts + duplicate_texts + [filler] * 20)
        )
    )
    assert [rows_by_id[doc_id].text for doc_id in range(7)] == [
        *(f"{word}{filler} [REDACTED] [EMAIL]{filler}" for word in "abc"),
        *(f"{word}{filler} Tarnow [EMAIL]{filler}" for word in "ddee"),
    ]


def test_quasi_identifiers_are_redacted_regardless_of_distance_to_entity(spark):
    filler = " and so on" * 20
    texts = [f"Quillby {word}{filler} Tarnow ida@mail.example" for word in "abc"]
    texts += [f"Quillby Tarnow {word}{filler} ida@mail.example" for word in "defghij"]
    expected = [
        re.sub("Quillby|Tarnow", "[REDACTED]", text).replace(
            "ida@mail.example", "[EMAIL]"
        )
        for text in texts
    ]
    rows_by_id = collect_by_id(
        find_personal_data(make_documents_df(spark, texts + [filler] * 40))
    )
    assert [rows_by_id[doc_id].text for doc_id in range(10)] == expected


def test_quasi_identifiers_match_brute_force_document_counts(spark, without_broadcasts):
    rng, docs = random.Random(1), []
    for _ in range(150):
        words = [f"w{rng.randrange(300)}" for _ in range(40)]
        for person in rng.sample(range(25), rng.randint(0, 2)):
            words += [f"t{person}x{trait}" for trait in range(5) if rng.random() < 0.8]
            words += [
                f"p{person}@{host}.example" for host in "ab" if rng.random() < 0.9
            ]
        docs += [rng.sample(words, len(words))] * rng.choice([1, 1, 3])

    def is_quasi_identifier(term, entity):
        entity_docs, term_docs = (
            [doc for doc in docs if word in doc] for word in (entity, term)
        )
        cooccurrences = [tuple(doc) for doc in entity_docs if term in doc]
        entity_bits = log2(len(docs) / len(entity_docs))
        return (
            len(set(cooccurrences)) >= 3
            and (entity_bits + log2(len(cooccurrences) / len(term_docs))) / entity_bits
            >= 0.9
        )

    def mask_word(word, doc):
        if "@" in word:
            return "[EMAIL]"
        return (
            "[REDACTED]"
            if any(is_quasi_identifier(word, entity) for entity in doc if "@" in entity)
            else word
        )

    expected = [" ".join(mask_word(word, doc) for word in doc) for doc in docs]
    assert any("[REDACTED]" in text for text in expected)
    assert_same_rows(
        sanitize(make_documents_df(spark, map(" ".join, docs))),
        list(enumerate(expected)),
    )


def test_handles_edge_case_rows(spark, without_broadcasts):
    long_text = "a" * 500_000 + " @ " + "1" * 500_000 + " key=" * 1_000
    cases = [
        (1, None, None),
        (2, "", ""),
        (None, "😀 10.0.0.1 or 10.0.0.256", "😀 [IP] or 10.0.0.256"),
        *[(3, "+1 (555) 010-0199, 4111-1111-1111-1111", "[PHONE], [CARD]")] * 2,
        (
            3,
            "1.2.3.4@mail.example 4111111111111112 3.1415926535897932",
            "[EMAIL] [ACCOUNT] 3.1415926535897932",
        ),
        (4, 'api_key = "0123456789abcdef0123"', 'api_key = "[SECRET]"'),
        (5, f"{long_text} x@mail.example", f"{long_text} [EMAIL]"),
    ]
    docs = with_conflicting_columns(
        make_df(spark, [case[:2] for case in cases], TEXTS_SCHEMA)
    )
    sanitized = sanitize(docs)
    assert sanitized.columns == docs.columns
    assert_same_rows(
        sanitized.select("doc_id", "text", "key"),
        [(*case[::2], "mine") for case in cases],
    )
    assert sanitize(docs.limit(0)).isEmpty()


def test_entity_in_every_document_has_no_quasi_identifiers(spark):
    docs = make_documents_df(
        spark, [f"{word} contact us@mail.example" for word in "abcd"]
    )
    assert_same_rows(
        sanitize(docs).select("text"), [(f"{word} contact [EMAIL]",) for word in "abcd"]
    )
