"""Queries that run the training-data operators on the full corpus tables of a snapshot."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from laborlake.llm import (
    chat,
    decontamination,
    jaccard,
    language,
    licenses,
    mixing,
    quality_rules,
    sanitization,
    wrappers,
)
from laborlake.snapshot import table_path

SOURCE_WEIGHTS = (5, 2, 1)
STANDARD_KINDS = ("email", "ip", "card", "phone")


def read_corpus_table(spark: SparkSession, snapshot: str, table_name: str) -> DataFrame:
    """Read a snapshot's ``documents``, ``pages``, ``conversations`` or ``benchmark`` table."""
    return spark.read.parquet(table_path(snapshot, table_name))


def _sorted_set(values: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(values)), ",")


def license_report(spark: SparkSession, snapshot: str) -> DataFrame:
    """Report the positions of exact matches on common license names, and all detected notice labels, per document."""
    scans = licenses.scan_licenses(read_corpus_table(spark, snapshot, "documents"))
    license_names = [notice.wording for notice in licenses.LICENSE_NAMES]
    name_matches = F.filter(
        "matches", lambda match: match["wording"].isin(license_names)
    )
    return scans.select(
        "doc_id",
        "n_words",
        F.size(name_matches).cast("long").alias("n_base"),
        F.array_min(name_matches["word"]).alias("first_word"),
        F.array_max(name_matches["word"]).alias("last_word"),
        _sorted_set(name_matches["label"]).alias("base_labels"),
        _sorted_set(F.col("matches.label")).alias("labels"),
        F.coalesce(F.array_max("matches.similarity"), F.lit(0.0)).alias("score"),
        F.expr(
            "array_join(transform(matches, m -> concat_ws(':', m.label, m.start, m.end)), ',')"
        ).alias("spans"),
    )


def near_copy_groups(spark: SparkSession, snapshot: str) -> DataFrame:
    """Group near-duplicate documents into connected components at 90% Jaccard similarity of three-word shingles."""
    joined = jaccard.jaccard_join(
        read_corpus_table(spark, snapshot, "documents"), shingle_words=3, threshold=0.9
    )
    return joined.members.select("doc_id", "n_shingles", "component_id")


def source_mix(spark: SparkSession, snapshot: str) -> DataFrame:
    """Plan how many words each document contributes to a corpus-sized mix, cycling source weights through 5, 2, 1."""
    docs = read_corpus_table(spark, snapshot, "documents")
    return mixing.plan_mix(docs, mixing.cyclic_weights(docs, SOURCE_WEIGHTS))


def page_main_texts(spark: SparkSession, snapshot: str) -> DataFrame:
    """Extract the main text of each web page, along with its character count."""
    texts = wrappers.extract_main_text(read_corpus_table(spark, snapshot, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def benchmark_contamination(spark: SparkSession, snapshot: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with different numbers, names and units."""
    docs = read_corpus_table(spark, snapshot, "documents")
    leaks = decontamination.find_leaks(
        docs, read_corpus_table(spark, snapshot, "benchmark")
    )
    return decontamination.flag_contaminated(docs, leaks)


def predicted_languages(spark: SparkSession, snapshot: str) -> DataFrame:
    """Predict each document's language, holding out one third of the documents from model training."""
    docs = read_corpus_table(spark, snapshot, "documents")
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    predictions = language.identify_languages(
        docs, language.fit_language_model(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def quality_verdicts(spark: SparkSession, snapshot: str) -> DataFrame:
    """Report each document's main quality metrics, the rules it fails, and whether it is kept."""
    evaluated = quality_rules.evaluate_quality(
        read_corpus_table(spark, snapshot, "documents")
    )
    base_failed = F.arrays_overlap(
        "failed_rules", F.lit([rule.name for rule in quality_rules.BASE_RULES])
    )
    return evaluated.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def personal_data_report(spark: SparkSession, snapshot: str) -> DataFrame:
    """Report identifier counts by standard kind, a digest of their spans, and all masked spans, per document."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return sanitization.find_personal_data(
        read_corpus_table(spark, snapshot, "documents")
    ).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in STANDARD_KINDS
        ),
        F.sha2(format_spans(filter_spans(*STANDARD_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def conversation_digests(
    turns: DataFrame, template: chat.ChatTemplate = chat.ChatTemplate()
) -> DataFrame:
    """Format conversations, parse them back and hash the result, to verify that the round trip is lossless.

    SHA-256 cannot be combined from partial results, so this query alone requires each conversation to fit in one row.
    """
    segments = F.col("segments")
    parsed = chat.join_parts(chat.format_conversations(turns, template)).select(
        "conv_id",
        "problem",
        chat.parse_turns(chat.formatted_text(segments), template).alias("turns"),
        chat.extract_training_text(segments, template).alias("trained"),
        F.length(chat.formatted_text(segments)).cast("long").alias("formatted_chars"),
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
        F.isnull("problem").alias("valid"),
        "problem",
    )
