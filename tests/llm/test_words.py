"""Tests for the tokenization, batch slicing and Bloom filter utilities used by the other operators."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from laborlake.llm import bloom, words
from tests.comparing import assert_same_rows
from tests.llm.corpus import make_documents_df


def _decode_words(tokenized: words.Words) -> list[list[str]]:
    tokens = tokenized.vocabulary.take(tokenized.codes).to_pylist()
    return [
        tokens[start:end]
        for start, end in zip(tokenized.offsets, tokenized.offsets[1:])
    ]


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.text("aBé1.,- \n\x0b \x1c", max_size=12), min_size=1, max_size=6))
def test_tokenization_and_refinement_match_regex_reference(texts):
    tokenized = words.split_words(pa.array(["skipped", *texts])[1:])
    find_letter_runs = re.compile("[aBé]+").findall
    assert _decode_words(tokenized) == [re.findall(words.WORD, text) for text in texts]
    assert _decode_words(tokenized.refine(find_letter_runs).lower()) == [
        [run.lower() for run in find_letter_runs(text)] for text in texts
    ]


def test_batch_slices_are_bounded_but_never_split_a_text(spark, monkeypatch):
    monkeypatch.setattr(words, "SLICE_BYTES", 10)
    slice_size_udf = words.make_text_udf(
        lambda texts: [len(texts)] * len(texts), pa.int64()
    )
    docs = make_documents_df(spark, ["a" * 6, "b" * 6, "c" * 50, None, "d"]).coalesce(1)
    assert_same_rows(
        docs.select("doc_id", slice_size_udf(words.decodable_text())),
        enumerate([2, 2, 1, 2, 2]),
    )


def test_invalid_utf8_reaches_udf_as_replacement_characters(spark):
    invalid_utf8_df = spark.sql("SELECT string(x'61ff62') AS text")
    assert (
        invalid_utf8_df.select(
            words.make_text_udf(pa.Array.to_pylist, pa.string())(words.decodable_text())
        ).first()[0]
        == "a�b"
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes = spark.range(100_000).selectExpr("id", "xxhash64(id) AS hash")
    bloom_filter = bloom.build_bloom_filter(hashes.filter("id < 1000"), "hash")
    matched_indices = bloom_filter.admits(
        hashes.orderBy("id").toArrow()["hash"].to_numpy().view(np.uint64)
    )
    assert list(matched_indices[:1000]) == list(range(1000))
    assert len(matched_indices) < 1050
