"""Stage-by-stage tests for the corpus pipeline. All texts and addresses are synthetic."""

import random

import corpus_pipeline
from laborlake.scaling.reuse import materialize
from tests.builders import make_df, write_table
from tests.llm.corpus import (
    BENCHMARK_SCHEMA,
    DOCUMENTS_SCHEMA,
    generate_text,
    with_conflicting_columns,
)


def test_each_stage_takes_effect_and_preserves_clean_documents(spark, tmp_path):
    rng = random.Random(0)
    benchmark_text = generate_text(rng, 20)
    long_text = generate_text(rng, 100_000)
    texts = {doc_id: generate_text(rng, rng.randint(80, 120)) for doc_id in range(30)}
    texts |= {
        30: None,
        31: "",
        32: "1234 !!",
        33: texts[0],
        34: f"{texts[1]} more",
        35: f"{generate_text(rng, 90)} {benchmark_text}",
    }
    texts |= {
        36: f"{generate_text(rng, 50)} ida@mail.example",
        37: long_text,
        None: generate_text(rng, 40),
    }
    rows = [
        (
            doc_id,
            text,
            None if doc_id == 2 else "xx",
            ["a", "b", None][(doc_id or 0) % 3],
            text and len(text) or None,
        )
        for doc_id, text in texts.items()
    ]
    write_table(tmp_path / "benchmark.parquet", [(1, benchmark_text)], BENCHMARK_SCHEMA)
    docs = with_conflicting_columns(make_df(spark, [*rows, rows[3]], DOCUMENTS_SCHEMA))
    input_columns, rows_by_stage = docs.columns, {}
    for stage_name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, str(tmp_path)))
        assert docs.columns == input_columns + ["epoch"] * (stage_name == "source_mix")
        rows_by_stage[stage_name] = docs.collect()

    def get_doc_ids(stage_name):
        return sorted(
            -1 if row.doc_id is None else row.doc_id
            for row in rows_by_stage[stage_name]
        )

    assert get_doc_ids("language_id") == sorted([*range(-1, 30), 3, 33, 34, 35, 36, 37])
    assert get_doc_ids("near_duplicates") == [*range(-1, 30), 35, 36, 37]
    assert (
        get_doc_ids("decontamination")
        == get_doc_ids("personal_data")
        == [*range(-1, 30), 36, 37]
    )
    for row in rows_by_stage["personal_data"] + rows_by_stage["source_mix"]:
        assert (row.text, row.n_chars) == (
            texts[row.doc_id].replace("ida@mail.example", "[EMAIL]"),
            len(row.text),
        )
    assert {get_doc_ids("source_mix").count(doc_id) for doc_id in range(0, 30, 3)} == {
        3
    }


def test_empty_input_returns_no_rows(spark, tmp_path):
    write_table(tmp_path / "documents.parquet", [], DOCUMENTS_SCHEMA)
    write_table(tmp_path / "benchmark.parquet", [], BENCHMARK_SCHEMA)
    mixed_docs = corpus_pipeline.run(spark, str(tmp_path))
    assert mixed_docs.columns == [*DOCUMENTS_SCHEMA, "epoch"]
    assert mixed_docs.isEmpty()
