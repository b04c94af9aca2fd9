"""Weighted source mixing that meets word targets exactly whenever whole documents can sum to them.

Each source is repeated for as many full epochs as fit its target. For the remainder, its documents are
stratified by exact length, a bounded knapsack sets the sample size per stratum, and a seeded hash picks the rows.
The result is one hash cutoff per source and length, which any task can apply without shuffling the texts.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laborlake import storage
from laborlake.llm.words import WORD, decodable_text
from laborlake.scaling.ranking import (
    SLICE_COLUMN,
    add_global_row_numbers,
    add_group_row_numbers,
)
from laborlake.scaling.reuse import materialize, materialize_lookup

# The knapsack allocates the last this many words of a budget; the rest is spread proportionally over all lengths.
KNAPSACK_WORDS = 100_000

_STRATUM_KEY = ["source_key", "size"]


def _source_key() -> Column:
    """Return a null-safe join key for the ``source`` column."""
    return F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))


def _word_count() -> Column:
    return F.regexp_count(decodable_text(), F.lit(WORD)).cast("long")


def _sampling_hash(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "doc_id", F.when(F.isnull("doc_id"), F.col("text")))


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return ``source`` and ``weight``, assigning ``cycle`` round-robin to sources in code point order, nulls last."""
    sources_df = add_global_row_numbers(
        docs.select(F.col("source").cast("string")).distinct(),
        [F.asc_nulls_last("source")],
    )
    weight = F.lit([float(weight) for weight in cycle])[
        (F.col("position") - 1) % len(cycle)
    ]
    return sources_df.select("source", weight.alias("weight"))


def _allocate_budget(
    sources_df: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Allocate the budget by weight, iteratively redistributing any excess over a source's cap (water-filling)."""
    budget = budget_share * (sources_df.agg(F.sum("source_size")).first()[0] or 0)
    cap = F.col("source_size") * max_epochs
    weight = F.col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = cap <= weight * words_per_weight
        capped_words, uncapped_weight = sources_df.agg(
            F.sum(F.when(is_capped, cap)), F.sum(F.when(~is_capped, weight))
        ).first()
        next_words_per_weight = (
            (budget - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else words_per_weight
        )
        if next_words_per_weight <= words_per_weight:
            return sources_df.withColumn(
                "target", F.least(cap.cast("double"), weight * words_per_weight)
            )
        words_per_weight = next_words_per_weight


def _binary_split(count: int) -> Iterator[int]:
    """Yield chunk sizes 1, 2, 4, ... and a remainder, whose subset sums cover every integer from 0 to ``count``."""
    chunk_size = 1
    while count:
        yield min(chunk_size, count)
        count -= min(chunk_size, count)
        chunk_size *= 2


def _bounded_knapsack(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the document counts per length whose word total is closest to ``budget``. Ties go to the lower total."""
    max_counts = np.minimum(counts, 2 * budget // lengths)
    items = rng.permutation(
        [
            (i, chunk_size)
            for i, count in enumerate(max_counts)
            for chunk_size in _binary_split(count)
        ]
    )
    reachable = np.arange(2 * budget + 1) == 0
    last_item = np.zeros(len(reachable), np.int32)
    for item_index, (i, chunk_size) in enumerate(items):
        if reachable[budget]:
            break
        item_words = lengths[i] * chunk_size
        new_sums = item_words + np.flatnonzero(
            reachable[:-item_words] & ~reachable[item_words:]
        )
        reachable[new_sums], last_item[new_sums] = True, item_index
    sums = np.flatnonzero(reachable)
    total = sums[np.abs(sums - budget).argmin()]
    sample_counts = np.zeros_like(counts)
    while total:
        i, chunk_size = items[last_item[total]]
        sample_counts[i] += chunk_size
        total -= lengths[i] * chunk_size
    return sample_counts


def fit_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int = 0
) -> np.ndarray:
    """Return the number of documents to sample per length so that their word total matches ``budget``.

    ``lengths`` must be positive and ascending. For budgets up to ``KNAPSACK_WORDS`` the total is the closest
    possible. Larger budgets first sample the same fraction of every length, which keeps the knapsack table
    small and avoids length bias; the total is then the closest that the remaining documents allow.
    """
    rng = np.random.default_rng(seed)
    sample_counts = np.zeros_like(counts)
    bulk_budget = max(0, budget - KNAPSACK_WORDS)
    remaining_words = int(lengths @ counts)
    for i in reversed(range(len(lengths))):
        length, count = int(lengths[i]), int(counts[i])
        sample_counts[i] = min(
            count,
            bulk_budget // length,
            int(count * bulk_budget / remaining_words + rng.random()),
        )
        bulk_budget -= length * int(sample_counts[i])
        remaining_words -= length * count
    return sample_counts + _bounded_knapsack(
        lengths, counts - sample_counts, budget - int(lengths @ sample_counts), rng
    )


def _fit_source_budget(seed: int, histogram: pa.Table) -> pa.Table:
    """Add the sample count per length, ``chosen``, to one source's histogram.

    The histogram has one row per distinct length, so fewer than sqrt(2n) rows for a source of n words.
    """
    histogram = histogram.sort_by("size")
    lengths = histogram["size"].to_numpy()
    counts = histogram["documents"].to_numpy()
    sample_counts = np.zeros_like(counts)
    sample_counts[lengths > 0] = fit_budget(
        lengths[lengths > 0], counts[lengths > 0], histogram["rest"][0].as_py(), seed
    )
    return histogram.append_column("chosen", pa.array(sample_counts))


def _choose_counts(histogram: DataFrame, targets_df: DataFrame, seed: int) -> DataFrame:
    target_words = F.round("target").cast("long")
    epoch_words = F.greatest("source_size", F.lit(1))
    budgets_df = targets_df.withColumns(
        {
            "epochs": F.call_function("div", target_words, epoch_words),
            "rest": target_words % epoch_words,
        }
    )
    strata_df = histogram.join(budgets_df, "source_key")
    schema = strata_df.withColumn("chosen", F.col("documents")).schema.toNullable()
    fit = partial(_fit_source_budget, seed)
    return strata_df.groupBy("source_key").applyInArrow(
        lambda table: fit(table), schema
    )


def _compute_sampling_cutoffs(
    doc_sizes_df: DataFrame, strata_df: DataFrame, temp_dir: str
) -> DataFrame:
    """Return the largest selected hash of each partially sampled stratum. Large strata are ranked in hash ranges."""
    partial_strata_df = strata_df.filter("chosen > 0 AND chosen < documents").select(
        *_STRATUM_KEY, "documents", "chosen"
    )
    candidates_df = doc_sizes_df.join(
        materialize_lookup(partial_strata_df, f"{temp_dir}/partly"), _STRATUM_KEY
    )
    num_slices = F.ceil(F.sqrt("documents") / 8)
    sliced_df = candidates_df.withColumn(
        SLICE_COLUMN, F.floor((F.col("draw") / 2.0**64 + 0.5) * num_slices)
    )
    ranked_df = add_group_row_numbers(sliced_df, _STRATUM_KEY, ["draw"])
    return ranked_df.filter("position = chosen").select(
        *_STRATUM_KEY, F.col("draw").alias("cut_off")
    )


def _build_sampling_plan(
    docs: DataFrame, weights: DataFrame, budget_share: float, max_epochs: int, seed: int
) -> DataFrame:
    """Compute, per source and length, the number of full ``epochs`` and the hash ``cut_off`` for one extra copy."""
    if budget_share < 0 or max_epochs < 1:
        raise ValueError("a mix needs a budget of zero or more and at least one epoch")
    max_weight = F.max(F.col("weight").cast("double")).alias("weight")
    weights = weights.groupBy(_source_key().alias("source_key")).agg(max_weight)
    with storage.temporary_folder(docs.sparkSession) as temp_dir:
        doc_sizes_df = docs.select(
            _source_key().alias("source_key"),
            _word_count().alias("size"),
            _sampling_hash(seed).alias("draw"),
        )
        doc_sizes_df = materialize(doc_sizes_df, f"{temp_dir}/sized")
        histogram = materialize(
            doc_sizes_df.groupBy(*_STRATUM_KEY).agg(F.count("*").alias("documents")),
            f"{temp_dir}/histogram",
        )
        sources_df = (
            histogram.groupBy("source_key")
            .agg(F.sum(F.col("size") * F.col("documents")).alias("source_size"))
            .join(weights, "source_key", "left")
            .withColumn("weight", F.greatest(F.nanvl("weight", F.lit(0.0)), F.lit(0.0)))
        )
        targets_df = _allocate_budget(
            materialize(sources_df, f"{temp_dir}/sources"), budget_share, max_epochs
        )
        strata_df = materialize(
            _choose_counts(histogram, targets_df, seed), f"{temp_dir}/cells"
        )
        cutoff = F.when(F.col("chosen") == F.col("documents"), 2**63 - 1).otherwise(
            F.col("cut_off")
        )
        plan_df = strata_df.join(
            _compute_sampling_cutoffs(doc_sizes_df, strata_df, temp_dir),
            _STRATUM_KEY,
            "left",
        )
        plan_df = plan_df.select(
            *_STRATUM_KEY, "source_size", "target", "epochs", cutoff.alias("cut_off")
        )
        return materialize_lookup(plan_df)


def _with_copy_counts(
    docs: DataFrame, weights: DataFrame, budget_share: float, max_epochs: int, seed: int
) -> DataFrame:
    """Nest each row in a ``doc`` struct, join its stratum's sampling plan, and add its number of ``copies``."""
    keyed_df = docs.select(
        F.struct("*").alias("doc"),
        _source_key().alias("source_key"),
        _word_count().alias("size"),
        _sampling_hash(seed).alias("draw"),
    )
    joined_df = keyed_df.join(
        _build_sampling_plan(docs, weights, budget_share, max_epochs, seed),
        _STRATUM_KEY,
        "left",
    )
    return joined_df.withColumn(
        "copies",
        F.col("epochs") + F.when(F.col("draw") <= F.col("cut_off"), 1).otherwise(0),
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each row of ``docs`` (``doc_id``, ``text``, ``source``) the mix contains.

    The budget is ``budget_share`` times the total word count, allocated by ``weights`` (``source``, ``weight``).
    Each target is capped at ``max_epochs`` times its source's size, and the excess goes to the other sources.
    Returns ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` (``size`` times ``copies``),
    ``copies`` and ``source``. The result is deterministic for a given seed, regardless of partitioning.

    Null is treated as its own source. Sources without a positive weight are excluded, and a source with
    several weights uses the maximum. Null or empty text has size 0 and appears only in its source's full
    epochs; long text is never split. Duplicate rows all count, and because they share a sampling hash
    they are selected together, which may overshoot the target by those duplicates. Rows with a null id are
    hashed by text. Other columns are ignored, and empty input gives empty output.
    """
    return _with_copy_counts(docs, weights, budget_share, max_epochs, seed).selectExpr(
        "doc.doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "doc.source",
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Build the mix described by :func:`plan_mix`, with one row per copy and all columns preserved.

    Adds ``epoch``, the zero-based copy index, replacing any existing column of that name.
    """
    copy_counts_df = _with_copy_counts(docs, weights, budget_share, max_epochs, seed)
    exploded_df = copy_counts_df.select(
        "doc", F.posexplode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    )
    return exploded_df.select(
        F.col("doc").withField("epoch", F.col("pos")).alias("doc")
    ).select("doc.*")
