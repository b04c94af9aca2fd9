"""Skew-aware joins and windows for data in which a few keys may hold a large share of the rows.

Adaptive query execution splits neither a skewed window nor a skewed join whose other side is an
aggregate, and most lookups here are aggregates. Hot keys are therefore detected by sampling and salted.
The sample only affects the query plan: results are the same whichever keys it finds.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laborlake.session import get_shuffle_partitions

SAMPLE_FRACTION = 0.01
HOT_KEY_MIN_ROWS = 4_000
# Any key excluded by this limit holds less than 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 1_000
MIN_SALTS = 64
# A task can sort this many rows of a few hundred bytes each without spilling.
SORTED_ROWS_PER_TASK = 500_000

_SALT_COLUMN = "_salt"
_PREFIX_COLUMN = "_prefix"


def _key_hash_expr(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(f'`{key}`' for key in keys)})"


def _sample_hot_keys(
    rows: DataFrame, keys: Sequence[str], with_total: bool = False
) -> dict[int | None, int]:
    """Estimate the row count of each hot key, by key hash. ``with_total`` counts all rows as an extra key, None."""
    sampled = (
        rows.select(*keys)
        .sample(SAMPLE_FRACTION, seed=0)
        .select(F.expr(_key_hash_expr(keys)).alias("fingerprint"))
    )
    counts = (sampled.rollup if with_total else sampled.groupBy)("fingerprint").count()
    hot_keys = counts.filter(
        F.col("count") >= HOT_KEY_MIN_ROWS * SAMPLE_FRACTION
    ).orderBy(F.desc("count"))
    return {
        key_hash: round(count / SAMPLE_FRACTION)
        for key_hash, count in hot_keys.take(MAX_HOT_KEYS + with_total)
    }


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], key_hashes: Collection[int] | None = None
) -> Column | None:
    """Return a predicate matching keys with about ``HOT_KEY_MIN_ROWS`` rows or more, or None if there are none.

    Runs one small job over the key columns, unless previously sampled ``key_hashes`` are given.
    Null counts as a key, and the predicate never evaluates to null.
    """
    hot_hashes = _sample_hot_keys(rows, keys) if key_hashes is None else key_hashes
    if not hot_hashes:
        return None
    return F.expr(
        f"{_key_hash_expr(keys)} IN ({', '.join(f'{key_hash}L' for key_hash in hot_hashes)})"
    )


def _salt_count(rows: DataFrame) -> int:
    return max(MIN_SALTS, get_shuffle_partitions(rows.sparkSession))


def _add_salt(rows: DataFrame, is_hot: Column) -> DataFrame:
    # Hashing the partition id spreads even exact duplicates. Unlike a random salt, it does not depend
    # on row order, so a retried task sends every row to the same shuffle partition.
    salt = F.pmod(
        F.hash(F.spark_partition_id(), *rows.columns), F.lit(_salt_count(rows))
    )
    return rows.withColumn(_SALT_COLUMN, F.when(is_hot, salt).otherwise(0))


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join possibly skewed ``rows`` to a ``lookup`` of any size that has few rows per key.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. If ``rows`` is expensive to
    compute, pass a cheaper DataFrame with the same hot keys as ``keys_like`` to sample it instead.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"a {how} join would repeat the unmatched rows of a salted lookup"
        )
    is_hot = find_hot_keys(rows if keys_like is None else keys_like, keys)
    if is_hot is None:
        return rows.join(lookup, list(keys), how)
    salts = F.sequence(F.lit(0), F.when(is_hot, _salt_count(rows) - 1).otherwise(0))
    return (
        _add_salt(rows, is_hot)
        .join(
            lookup.withColumn(_SALT_COLUMN, F.explode(salts)),
            [*keys, _SALT_COLUMN],
            how,
        )
        .drop(_SALT_COLUMN)
    )


def mark_first_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    flag_column: str,
    count: str | None = None,
) -> DataFrame:
    """Keep all rows and set ``flag_column`` on exactly one per key: the first when sorted by ``order_by``.

    Non-skewed rows are shuffled once, range-partitioned by key, so writing them partitioned by the first key needs
    no further shuffle. Hot keys are ranked separately in two stages: within each salt, then across the top row of each.
    ``count`` names an optional column that holds, on each flagged row, the number of rows with its key.
    """
    # Spark's fast sort path compares only an 8-byte prefix. This one distinguishes keys while clustering by the first key.
    sort_prefix = F.shiftleft(F.hash(keys[0]).cast("bigint"), 32).bitwiseOR(
        F.shiftrightunsigned(F.xxhash64(*keys), 32)
    )

    def mark_first(
        df: DataFrame, group_by: Sequence[str], weight: Column | str | None
    ) -> DataFrame:
        rank_window = Window.partitionBy(_PREFIX_COLUMN, *group_by).orderBy(*order_by)
        unbounded_window = rank_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        count_columns = {count: F.sum(weight).over(unbounded_window)} if count else {}
        prefixed = df.withColumn(_PREFIX_COLUMN, sort_prefix)
        return prefixed.withColumns(
            {flag_column: F.row_number().over(rank_window) == 1, **count_columns}
        ).drop(_PREFIX_COLUMN)

    hot_key_counts = _sample_hot_keys(rows, keys, with_total=True)
    total_rows = hot_key_counts.pop(None, 0)
    num_partitions = max(
        rows.sparkSession.sparkContext.defaultParallelism,
        total_rows // SORTED_ROWS_PER_TASK + 1,
    )
    is_hot = find_hot_keys(rows, keys, hot_key_counts)
    if is_hot is None:
        return mark_first(
            rows.repartitionByRange(num_partitions, *keys), keys, F.lit(1)
        )
    non_skewed = mark_first(
        rows.filter(~is_hot).repartitionByRange(num_partitions, *keys), keys, F.lit(1)
    )
    ranked_per_salt = mark_first(
        _add_salt(rows.filter(is_hot), is_hot), [*keys, _SALT_COLUMN], F.lit(1)
    ).drop(_SALT_COLUMN)
    ranked_per_key = mark_first(ranked_per_salt.filter(F.col(flag_column)), keys, count)
    return non_skewed.unionByName(
        ranked_per_salt.filter(~F.col(flag_column))
    ).unionByName(ranked_per_key)
