"""An exact edit-distance join that avoids an all-pairs comparison.

Each name is split into equal segments. Two edits affect at most two segments, so for some pair of
segments all the others appear unchanged in the edited name, at nearly the same offsets. The text
outside each pair is hashed into a signature that serves as the join key. The number of signatures
per name is independent of its length, and only names that share three quarters of their text are
compared. For oversized blocks, the shared text is stripped and the remaining quarter is blocked recursively.
"""

from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laborlake.scaling.reuse import materialize_lookup
from laborlake.session import get_shuffle_partitions

MAX_EDITS = 2
NUM_SEGMENTS = 8
# Above this many names per signature, recursive blocking is cheaper than pairwise comparison.
LARGE_BLOCK_THRESHOLD = 256

# The indices of the two edited segments, followed by the change in length of each.
EditPattern = tuple[int, int, int, int]


def _enumerate_edit_patterns() -> list[EditPattern]:
    nonadjacent_deltas = list(product((-1, 0, 1), repeat=2))
    # For adjacent segments only the total length change matters. This also covers two edits in one segment.
    adjacent_deltas = [(0, delta) for delta in range(-MAX_EDITS, MAX_EDITS + 1)]
    return [
        (first, second, *deltas)
        for first, second in combinations(range(NUM_SEGMENTS), 2)
        for deltas in (adjacent_deltas if second == first + 1 else nonadjacent_deltas)
    ]


def _build_signatures(names: DataFrame, edit_patterns: list[EditPattern]) -> DataFrame:
    """For each name and edit pattern, return the pre-edit signature and the edited segments as ``_rest``."""
    patterns_sql = ", ".join(f"struct{pattern}" for pattern in edit_patterns)
    exploded = (
        # Spark sizes tasks and chooses broadcasts by input size, which does not account for this fan-out.
        names.repartition(get_shuffle_partitions(names.sparkSession), "_id")
        .distinct()
        .withColumn("_length", F.length("_name"))
        .select(
            "*",
            F.expr(
                f"inline(array({patterns_sql})) AS (_first, _second, _first_growth, _second_growth)"
            ),
        )
    )
    first, second = F.col("_first"), F.col("_second")
    original_length = (
        F.col("_length") - F.col("_first_growth") - F.col("_second_growth")
    )

    def get_segment_start(segment: Column) -> Column:
        return (segment * original_length / NUM_SEGMENTS).cast("int")

    def slice_name(start: Column, end: Column) -> Column:
        return F.substr("_name", start + 1, end - start)

    prefix_end = get_segment_start(first)
    suffix_start = F.col("_length") - (original_length - get_segment_start(second + 1))
    middle_start, middle_end = (
        get_segment_start(segment) + F.col("_first_growth")
        for segment in (first + 1, second)
    )
    unchanged_parts = (
        slice_name(F.lit(0), prefix_end),
        slice_name(middle_start, middle_end),
        slice_name(suffix_start, F.col("_length")),
    )
    return exploded.select(
        "_id",
        F.xxhash64("_block", original_length, first, second, *unchanged_parts).alias(
            "_signature"
        ),
        F.concat(
            slice_name(prefix_end, middle_start), slice_name(middle_end, suffix_start)
        ).alias("_rest"),
    )


def _candidates(few: DataFrame, many: DataFrame) -> DataFrame:
    """Return ``_id`` pairs whose ``_name`` values share a signature within a ``_block``. May contain duplicates."""
    identity_patterns = [
        (first, second, 0, 0) for first, second in combinations(range(NUM_SEGMENTS), 2)
    ]
    probes = _build_signatures(few, _enumerate_edit_patterns())
    index = _build_signatures(many, identity_patterns)
    block_sizes = (
        index.filter(F.length("_rest") > MAX_EDITS).groupBy("_signature").count()
    )
    large_blocks = materialize_lookup(
        block_sizes.filter(F.col("count") > LARGE_BLOCK_THRESHOLD).drop("count")
    )

    def join_on_signature(index_rows: DataFrame) -> DataFrame:
        probe_rows = probes.select("_signature", F.col("_id").alias("_few")).hint(
            "merge"
        )
        return probe_rows.join(index_rows, "_signature").select(
            "_few", F.col("_id").alias("_many")
        )

    def strip_shared_text(signatures: DataFrame) -> DataFrame:
        return signatures.join(large_blocks, "_signature").selectExpr(
            "_id", "_signature AS _block", "_rest AS _name"
        )

    if large_blocks.isEmpty():
        return join_on_signature(index)
    return join_on_signature(index.join(large_blocks, "_signature", "left_anti")).union(
        _candidates(strip_shared_text(probes), strip_shared_text(index))
    )


def join_within_two_edits(
    few: DataFrame, many: DataFrame, block: str, name: str
) -> DataFrame:
    """Join rows with the same ``block`` whose ``name`` values differ by at most two edits.

    Returns the other columns of both sides and the ``distance``. Each name in ``few`` generates eight
    times as many signatures as one in ``many``. Only hashed IDs are shuffled with the signatures, so
    both inputs are scanned several times and should be cheap to read.
    """
    signature_inputs = (
        F.xxhash64(block, name).alias("_id"),
        F.xxhash64(block).alias("_block"),
        F.col(name).alias("_name"),
    )
    candidate_pairs = _candidates(
        few.select(*signature_inputs), many.select(*signature_inputs)
    ).distinct()
    right = many.withColumnsRenamed({block: "_block", name: "_name"})
    return (
        few.join(candidate_pairs, F.xxhash64(block, name) == F.col("_few"))
        .join(right, F.xxhash64("_block", "_name") == F.col("_many"))
        .withColumn("distance", F.levenshtein(name, "_name", MAX_EDITS))
        .filter((F.col(block) == F.col("_block")) & (F.col("distance") >= 0))
        .drop("_few", "_many", "_block", "_name", block, name)
    )
