"""Threshold-based text quality rules, compiled into a single expression of built-in Spark functions."""

from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laborlake.llm.words import WORD, decodable_text


class Rule(NamedTuple):
    """Requires the metric ``count``, divided by the metric ``per`` if set, to be between ``low`` and ``high``.

    Ratios are unreliable over a few words or lines, so the rule applies only when ``per`` is at least ``min_per``.
    """

    name: str
    count: str
    per: str | None = None
    low: float | None = None
    high: float | None = None
    min_per: int = 1


# Text that fails one of these rules is too short or too repetitive for any use.
BASE_RULES = (
    Rule("too_short", "n_words", low=10),
    Rule("repeated_phrases", "n_repeat_words", "n_words", high=0.2),
)

RULES = (
    *BASE_RULES,
    Rule("word_length", "word_chars", "n_words", low=2.5, high=12),
    Rule("symbols", "n_symbols", "n_words", high=0.1),
    Rule("capitals", "n_capitals", "word_chars", high=0.4),
    Rule("few_letters", "n_letters", "word_chars", low=0.5),
    Rule("few_stop_words", "n_stop_words", "n_words", low=0.02, min_per=50),
    Rule("repeated_lines", "n_dup_lines", "n_lines", high=0.5),
    Rule("bullet_lines", "n_bullet_lines", "n_lines", high=0.9, min_per=5),
    Rule("cut_off_lines", "n_ellipsis_lines", "n_lines", high=0.3, min_per=5),
    Rule("few_sentences", "n_sentence_lines", "n_lines", low=0.1, min_per=10),
)

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    the of and to a in is that it for was on with as by be are this at from have
    der die und den von zu das mit sich des auf für ist im dem nicht ein eine als
    de la le et les en un du une que est pour qui dans par pas au sur avec
    el y los se del las por con no una su para es al lo como
    """.split())

REPEAT_WINDOW = 5


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row no matter how often ``body`` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _covered_by_repeats(windows: Column) -> Column:
    """Count the words covered by duplicate n-grams. ``windows`` must be sorted so that duplicates are adjacent."""

    def is_duplicate(window: Column, index: Column) -> Column:
        return window["words"].isin(
            F.get(windows, index - 1)["words"], F.get(windows, index + 1)["words"]
        )

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    return _let(
        F.sort_array(F.filter(windows, is_duplicate)["start"]), count_covered_words
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words in n-grams that occur more than once. Sorting keeps this efficient for long texts."""
    num_ngrams = F.size(words) - (REPEAT_WINDOW - 1)
    starts = F.sequence(F.lit(0), num_ngrams - 1)

    def count_covered_words(ngrams: Column) -> Column:
        windows = F.arrays_zip(ngrams, starts).cast(
            "array<struct<words: string, start: int>>"
        )
        has_duplicates = F.size(F.array_distinct(ngrams)) < num_ngrams
        return F.when(
            has_duplicates, _let(F.sort_array(windows), _covered_by_repeats)
        ).otherwise(0)

    ngrams = F.transform(
        starts, lambda start: F.concat_ws(" ", F.slice(words, start + 1, REPEAT_WINDOW))
    )
    return F.when(num_ngrams > 1, _let(ngrams, count_covered_words)).otherwise(0)


def _compute_metrics(
    text: Column, words: Column, lines: Column, stop_words: Collection[str]
) -> dict[str, Column]:
    def count_matching_lines(pattern: str) -> Column:
        return F.size(F.filter(lines, lambda line: line.rlike(pattern)))

    def count_chars(char_class: str) -> Column:
        return F.length(F.regexp_replace(text, f"[^{char_class}]+", ""))

    stop_word_variants = sorted(
        {
            variant
            for word in stop_words
            for variant in (word, word.capitalize(), word.upper())
        }
    )
    return {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": count_chars("#*$%&|<>"),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_letters": count_chars(r"\p{L}\p{M}"),
        "n_capitals": count_chars(r"\p{Lu}"),
        "n_stop_words": F.size(
            F.filter(words, lambda word: word.isin(stop_word_variants))
        ),
        "n_lines": F.size(lines),
        "n_bullet_lines": count_matching_lines(r"\A\s*+[-*•·‣◦]\s"),
        "n_ellipsis_lines": count_matching_lines(r"(?s)\A(?>.*\S)(?<=\.\.\.|…)"),
        "n_sentence_lines": count_matching_lines(r"""(?s)\A(?>.*\S)(?<=[.!?"'”»。])"""),
    }


def _violates_rule(rule: Rule, metrics: Column) -> Column:
    denominator = metrics[rule.per] if rule.per else F.lit(1)
    value = F.try_divide(metrics[rule.count], denominator)
    return (denominator >= rule.min_per) & (
        (value < F.lit(rule.low)) | (value > F.lit(rule.high))
    )


def compile_rules(
    rules: Sequence[Rule] = RULES, stop_words: Collection[str] = STOP_WORDS
) -> Column:
    """Compile the rules into a struct expression over ``text`` with all metrics, ``failed_rules`` and ``kept``."""

    def tokenize(text: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
        words = F.regexp_extract_all(text, F.lit(WORD), 0)
        return F.struct(text.alias("text"), words.alias("words"), lines.alias("lines"))

    def evaluate(tokenized: Column) -> Column:
        metrics = _compute_metrics(
            tokenized["text"], tokenized["words"], tokenized["lines"], stop_words
        )
        if (
            unknown_metrics := {
                name for rule in rules for name in (rule.count, rule.per) if name
            }
            - metrics.keys()
        ):
            raise ValueError(
                f"unknown measures {sorted(unknown_metrics)}; there are {list(metrics)}"
            )

        def apply_rules(metric_values: Column) -> Column:
            violations = F.array(
                *(
                    F.when(_violates_rule(rule, metric_values), rule.name)
                    for rule in rules
                )
            )
            failed_rules = F.array_compact(violations.cast("array<string>"))
            metric_cols = (metric_values[name].alias(name) for name in metrics)
            return F.struct(
                *metric_cols,
                failed_rules.alias("failed_rules"),
                (F.size(failed_rules) == 0).alias("kept"),
            )

        return _let(
            F.struct(
                *(value.cast("long").alias(name) for name, value in metrics.items())
            ),
            apply_rules,
        )

    return _let(_let(decodable_text(), tokenize), evaluate)


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Evaluate the quality rules for each row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, the metrics, ``failed_rules`` and ``kept``.

    Words are delimited by ASCII whitespace, and blank lines are ignored. ``n_dup_lines`` counts lines that
    duplicate an earlier one. ``n_repeat_words`` counts the words in 5-grams that occur more than once,
    including the first occurrence. A value exactly on a threshold passes.

    All metrics are zero for null or empty text, and long text is not truncated. Duplicate rows and null ids
    are evaluated normally, other columns are ignored, and empty input gives empty output. No shuffle is required.
    """
    return docs.select(
        "doc_id", compile_rules(rules, stop_words).alias("verdict")
    ).select("doc_id", "verdict.*")


def filter_by_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Keep rows that pass every rule, preserving all columns. See :func:`evaluate_quality`."""
    return docs.filter(compile_rules(rules, stop_words)["kept"])
