"""From raw documents to a training mix: identify languages, deduplicate, decontaminate, sanitize and mix.

Each stage takes a SparkSession, the previous stage's output, and the snapshot directory. It preserves
the input schema, including any columns beyond ``doc_id``, ``text``, ``lang``, ``source`` and
``n_chars``; the final stage adds ``epoch``. Empty input produces empty output, and texts are never
truncated. Run the pipeline with ``python corpus_pipeline.py SNAPSHOT OUTPUT``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laborlake import storage
from laborlake.llm import decontamination, jaccard, language, mixing, sanitization
from laborlake.llm.queries import SOURCE_WEIGHTS, read_corpus_table
from laborlake.scaling.reuse import materialize
from laborlake.session import build_session


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on the input labels and drop documents scoring below 0.5 for every language.

    Texts that are null, contain no letters or use an unknown script are dropped. Rows with a null ``lang`` are
    excluded from training but still scored. Labels are unchanged, and duplicate rows are kept or dropped together.
    """
    return language.filter_by_language(docs, language.fit_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents at 80% Jaccard similarity of five-word shingles and keep the lowest ID per cluster.

    Duplicate rows are reduced to one. Documents with no words or a null ID are never matched and are retained.
    """
    return jaccard.drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated by an item from the snapshot's benchmark.

    Null and empty texts are retained, and duplicate rows are kept or dropped together.
    """
    leaks = decontamination.find_leaks(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )
    return decontamination.drop_contaminated(docs, leaks)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal identifiers and the terms that reveal them, then recompute ``n_chars``.

    All rows are retained, including duplicates. A null text remains null and has a null length.
    """
    return sanitization.sanitize(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents so per-source word counts follow cyclic weights of 5, 2, 1, with at most three epochs.

    The null source sorts last. Null and empty texts count as zero words, and duplicate rows are sampled identically.
    """
    return mixing.mix_sources(docs, mixing.cyclic_weights(docs, SOURCE_WEIGHTS))


STAGES = [
    ("language_id", identify_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to a snapshot's documents, materializing each stage's output to shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    with storage.temporary_folder(spark) as temp_dir:
        for name, stage in upstream_stages:
            docs = materialize(stage(spark, docs, sf_dir), f"{temp_dir}/{name}")
        return materialize(final_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "snapshot", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new Parquet folder for the mix")
    given = parser.parse_args()
    run(build_session(), given.snapshot).write.parquet(given.output)
