"""Exact n-gram Jaccard self-join using vertical partitioning, with near-duplicate clustering.

N-grams are range-partitioned into fragments by their 63-bit hash. Each fragment computes a pair's
overlap independently, and the partial overlaps are summed per pair (Rong et al.,
"Fast and Scalable Distributed Set Similarity Joins for Big Data Analytics", 2017).

Comparing every pair that shares an n-gram would be quadratic for common passages and duplicate clusters,
so pairs are pruned when they provably cannot meet the threshold or change a connected component:

1. Identical sets are deduplicated to one representative document.
2. The leading fragments count the n-grams exclusive to each set. A set with too many cannot match any other.
3. Two similar sets must share one of their rarest n-grams (prefix filtering). Each set is first compared with
   a single hub among those candidates, which connects a large cluster with one pair per member.
4. The remaining search covers only pairs in different components, nearest first, until no candidates are left.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial, reduce
from itertools import count, pairwise
from operator import add
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laborlake import storage
from laborlake.llm.words import (
    as_list,
    distinct,
    hash_strings,
    hash_windows,
    map_texts,
    lengths_to_offsets,
    run_starts,
    split_words,
    decodable_text,
)
from laborlake.scaling.components import find_component_roots
from laborlake.scaling.reuse import materialize, materialize_lookup
from laborlake.session import get_shuffle_partitions

# Sets that share a rare n-gram are compared in tiles of roughly TILE_SETS x TILE_SETS.
TILE_SETS = 256

_ORDER_BITS = 63
_SIGNATURE_BITS = 10
_SIGNATURE_LONGS = 2**_SIGNATURE_BITS // 64
_MIN_SCREEN_FRAGMENTS = 256
_SCREEN_FRAGMENT_GRAMS = 500_000
_FIRST_PARTNERS = 16
_MULTIPLE_OWNERS = 0
_POSTING_COLUMNS = ["gram", "doc_id", "size", "reach", "signature"]


class JaccardJoin(NamedTuple):
    """Result of :func:`jaccard_join`.

    ``members``: doc_id, n_shingles, component_id, copy_of (minimum id with the same set), n_rows (row count per id).
    ``links``: doc_id, other_id, overlap, jaccard; edges between ``copy_of`` ids.
    """

    members: DataFrame
    links: DataFrame


def _shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    words = split_words(pc.ascii_lower(texts))
    hashes = hash_strings(as_list(words.vocabulary))[words.codes]
    windows = hash_windows(hashes, width)

    def get_shingles(start: int, end: int) -> np.ndarray:
        if end - start >= width:
            return windows[start : end - width + 1]
        return hash_windows(hashes[start:end], max(end - start, 1))

    return [
        distinct((get_shingles(*span) >> np.uint64(1)).view(np.int64))
        for span in pairwise(words.offsets.tolist())
    ]


def _fingerprints(sets: list[np.ndarray]) -> np.ndarray:
    """Return a 128-bit fingerprint per set as two longs. The first is the owner id for the set's n-grams."""
    return np.frombuffer(
        b"".join(xxhash.xxh3_128_digest(grams.tobytes()) for grams in sets), np.int64
    ).reshape(-1, 2)


def _profile_batch(width: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    sets = _shingle_sets(batch["text"], width)
    owner, checksum = _fingerprints(sets).T
    profile_columns = {
        "size": pa.array(map(len, sets), pa.int64()),
        "owner": owner,
        "check": checksum,
    }
    return pa.record_batch(
        {"doc_id": batch["doc_id"], "text_hash": batch["text_hash"], **profile_columns}
    )


def _build_profiles(texts: DataFrame, width: int) -> DataFrame:
    """Return one row per document id with the size and fingerprint of its shingle set."""
    rows = map_texts(
        texts,
        partial(_profile_batch, width),
        "doc_id long, text_hash long, size long, owner long, check long",
    )
    first = F.min(F.struct("text_hash", "size", "owner", "check")).alias("first")
    return (
        rows.groupBy("doc_id")
        .agg(first, F.count("*").alias("n_rows"))
        .select("doc_id", "first.*", "n_rows")
    )


def _resolve_ngram_owners(
    grams: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each distinct n-gram with its sole owner, or ``_MULTIPLE_OWNERS`` if it is shared."""
    order = np.argsort(grams)
    grams, owners = grams[order], owners[order]
    starts = run_starts(grams)
    min_owner = np.minimum.reduceat(owners, starts)
    max_owner = np.maximum.reduceat(owners, starts)
    return grams[starts], np.where(min_owner == max_owner, min_owner, _MULTIPLE_OWNERS)


def _partition_ngrams(
    width: int, end: int, fragments: int, batch: pa.RecordBatch
) -> pa.RecordBatch:
    """Range-partition n-gram hashes up to ``end`` into one row per fragment, emitting each n-gram once per batch."""
    sets = _shingle_sets(batch["text"], width)
    grams = np.concatenate(sets)
    owners = np.repeat(_fingerprints(sets)[:, 0], list(map(len, sets)))
    grams, owners = _resolve_ngram_owners(grams[grams <= end], owners[grams <= end])
    fragment_ids = (grams // (end // fragments + 1)).astype(np.int32)
    starts = run_starts(fragment_ids)
    # Sort by owner within each fragment to improve shuffle compression.
    order = np.lexsort((owners, fragment_ids))
    to_lists = partial(pa.ListArray.from_arrays, np.append(starts, len(grams)))
    columns = {
        "fragment": fragment_ids[starts],
        "grams": to_lists(grams[order]),
        "owners": to_lists(owners[order]),
    }
    return pa.record_batch(columns)


def _count_exclusive_ngrams(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    grams = owners = np.empty(0, np.int64)
    for batch in batches:
        grams, owners = _resolve_ngram_owners(
            np.concatenate([grams, batch["grams"].flatten()]),
            np.concatenate([owners, batch["owners"].flatten()]),
        )
    unique_owners, exclusive_counts = np.unique(
        owners[owners != _MULTIPLE_OWNERS], return_counts=True
    )
    yield pa.record_batch({"owner": unique_owners, "private": exclusive_counts})


def _meets_ratio(part: Column, min_ratio: Fraction, total: Column) -> Column:
    return part * min_ratio.denominator >= total * min_ratio.numerator


def _meets_jaccard_threshold(
    overlap: Column, size: Column, other_size: Column, threshold: Fraction
) -> Column:
    return _meets_ratio(overlap, threshold, size + other_size - overlap)


def _prefilter_representatives(
    texts: DataFrame, unique_sets: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Drop representatives with too many exclusive n-grams in the leading fragments to meet ``threshold``."""
    # Scanning 1 - threshold of the hash range rules out a set with no shared n-grams. The extra margin allows
    # for sampling variance and common phrases.
    scan_fraction = min(1, 1 - threshold + Fraction(3, 20))
    estimated_grams = (unique_sets.agg(F.sum("size")).first()[0] or 0) * scan_fraction
    fragments = max(
        _MIN_SCREEN_FRAGMENTS, math.ceil(estimated_grams / _SCREEN_FRAGMENT_GRAMS)
    )
    partition_batch = partial(
        _partition_ngrams, width, int(scan_fraction * (2**_ORDER_BITS - 1)), fragments
    )
    exclusive_counts = (
        map_texts(
            texts.select("text"),
            partition_batch,
            "fragment int, grams array<long>, owners array<long>",
        )
        .repartitionById(get_shuffle_partitions(texts.sparkSession), "fragment")
        .groupBy("fragment")
        .applyInArrow(_count_exclusive_ngrams, "owner long, private long")
        .groupBy("owner")
        .agg(F.sum("private").alias("private"))
    )
    has_collision = F.count("*").over(Window.partitionBy("owner")) > 1
    may_match = _meets_ratio(
        F.col("size") - F.zeroifnull("private"), threshold, F.col("size")
    )
    flagged = unique_sets.join(exclusive_counts, "owner", "left").withColumn(
        "linkable", may_match | has_collision
    )
    return flagged.filter("linkable").select("doc_id", "text_hash")


def _build_ngram_signatures(width: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    """Return each sorted set with a bitmap signature holding the parity of its n-gram count per hash bucket."""
    sets = _shingle_sets(batch["text"], width)
    sizes = np.array(list(map(len, sets)), np.int64)
    grams = np.concatenate(sets)
    bits = np.repeat(np.arange(len(sets)) << _SIGNATURE_BITS, sizes) + (
        grams >> (_ORDER_BITS - _SIGNATURE_BITS)
    )
    signatures = np.zeros(len(sets) * _SIGNATURE_LONGS, np.int64)
    np.bitwise_xor.at(signatures, bits // 64, np.int64(1) << (bits % 64))
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "size": sizes,
            "grams": pa.ListArray.from_arrays(lengths_to_offsets(sizes), grams),
            "signature": pa.ListArray.from_arrays(
                np.arange(len(sets) + 1) * _SIGNATURE_LONGS, signatures
            ),
        }
    )


def _select_rarest_ngrams(
    sets: DataFrame, threshold: Fraction, folder: str
) -> DataFrame:
    """Select each set's prefix: the ``rarest`` of its ``n_shared`` shared n-grams.

    Prefixes are long enough to overlap for any two sets that meet ``threshold``.
    """
    postings = sets.select("doc_id", F.explode("grams").alias("gram"))
    frequencies = materialize(
        postings.groupBy("gram").count().filter("count > 1"), f"{folder}/frequencies"
    )
    shared_grams = (
        postings.join(frequencies, "gram")
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "gram"))).alias("ranked"),
            F.sum("count").alias("total"),
        )
    )
    min_overlap = F.expr(
        f"(size * {threshold.numerator} + {threshold.denominator - 1}) div {threshold.denominator}"
    )
    overlap_slack = F.size("ranked") - min_overlap
    return (
        shared_grams.join(sets.drop("grams"), "doc_id")
        .filter(overlap_slack >= 0)
        .select(
            "doc_id",
            "size",
            "signature",
            F.size("ranked").cast("long").alias("n_shared"),
            F.slice(F.col("ranked.gram"), 1, (overlap_slack + 1).cast("int")).alias(
                "rarest"
            ),
            (F.col("total") / F.col("size")).alias("typicality"),
        )
    )


def _hub_pairs(prefixes: DataFrame, threshold: Fraction, folder: str) -> DataFrame:
    """Pair each set with at most one hub, the most frequent across its prefix n-grams.

    An n-gram's hub is the set with the highest ``typicality`` among those with it in their prefix.
    """
    postings = prefixes.select(
        "doc_id", "size", "typicality", F.explode("rarest").alias("gram")
    )
    hubs = postings.groupBy("gram").agg(
        F.max(F.struct("typicality", "doc_id", "size")).alias("hub"),
        F.count("*").alias("holders"),
    )
    hubs = hubs.filter("holders > 1").selectExpr(
        "gram", "hub.doc_id AS other_id", "hub.size AS other_size"
    )
    passes_length_filter = _meets_ratio(
        F.least("size", "other_size"), threshold, F.greatest("size", "other_size")
    )
    return (
        postings.join(materialize(hubs, f"{folder}/hubs"), "gram")
        .filter(passes_length_filter & (F.col("doc_id") != F.col("other_id")))
        .groupBy("doc_id")
        .agg(F.mode("other_id", deterministic=True).alias("other_id"))
    )


def _with_root(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = df.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.select(*df.columns, F.coalesce("parent", "doc_id").alias("root"))


def _build_postings(prefixes: DataFrame) -> DataFrame:
    """Return one row per set and prefix n-gram. ``reach`` bounds the overlap of pairs sharing no rarer n-gram."""
    exploded = prefixes.select("*", F.posexplode("rarest").alias("at", "gram"))
    return exploded.withColumn("reach", F.col("n_shared") - F.col("at")).select(
        *_POSTING_COLUMNS, "root"
    )


def _store_candidate_postings(
    postings: DataFrame, threshold: Fraction, folder: str
) -> DataFrame:
    """Materialize postings whose n-gram spans multiple components and whose overlap bound can meet ``threshold``."""
    root_stats = postings.groupBy("gram", "root").agg(
        F.count("*").alias("holders"), F.min("size").alias("least_size")
    )
    gram_stats = root_stats.groupBy("gram").agg(
        F.max_by("root", "holders").alias("main_root"),
        F.min("least_size").alias("least_size"),
        F.ceil((F.sum("holders") - F.max("holders")) / TILE_SETS).alias("tile_rows"),
        F.ceil(F.sum("holders") / TILE_SETS).alias("tile_columns"),
    )
    candidates = postings.join(
        materialize_lookup(gram_stats.filter("tile_rows > 0"), f"{folder}/grams"),
        "gram",
    )
    may_match = _meets_jaccard_threshold(
        F.col("reach"), F.col("size"), F.col("least_size"), threshold
    )
    return materialize(candidates.filter(may_match), f"{folder}/entries")


def _find_candidate_pairs(postings: DataFrame, threshold: Fraction) -> DataFrame:
    """Return cross-component pairs that pass the overlap bounds, with the Hamming ``distance`` of their signatures.

    For each n-gram, the largest component is never compared with itself, and the remaining comparisons are tiled.
    """

    def assign_tile(count_column: str) -> Column:
        return F.pmod(F.xxhash64("doc_id"), F.col(count_column))

    def explode_tiles(count_column: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(count_column) - 1))

    columns = [*_POSTING_COLUMNS, "root", "main_root"]
    non_main = postings.filter("root != main_root")
    probes = non_main.select(
        *columns,
        assign_tile("tile_rows").alias("row"),
        explode_tiles("tile_columns").alias("column"),
    )
    targets = postings.select(
        *columns,
        explode_tiles("tile_rows").alias("row"),
        assign_tile("tile_columns").alias("column"),
    )
    size = F.col("a.size")
    other_size = F.col("b.size")
    # The signatures' Hamming distance is a lower bound on the size of the sets' symmetric difference.
    distance = reduce(
        add,
        (
            F.expr(f"bit_count(a.signature[{i}] ^ b.signature[{i}])")
            for i in range(_SIGNATURE_LONGS)
        ),
    )
    return (
        # Force a sort-merge join: a broadcast join would run all tiles in the few tasks that scan the postings.
        probes.alias("a")
        .join(targets.hint("merge").alias("b"), ["gram", "row", "column"])
        .filter("b.root = b.main_root OR b.root < a.root")
        .filter(
            _meets_jaccard_threshold(
                F.least("a.reach", "b.reach"), size, other_size, threshold
            )
        )
        .filter(
            _meets_jaccard_threshold(
                F.shiftright(size + other_size - distance, 1),
                size,
                other_size,
                threshold,
            )
        )
        .select(
            "a.doc_id", F.col("b.doc_id").alias("other_id"), distance.alias("distance")
        )
    )


def _nearest_neighbors(pairs: DataFrame, top_k: int) -> DataFrame:
    """Return each set's ``top_k`` nearest neighbors with their ``rank``. Spark drops the rest before the shuffle."""
    rank = F.dense_rank().over(
        Window.partitionBy("doc_id").orderBy("distance", "other_id")
    )
    return (
        pairs.select("doc_id", "other_id", rank.alias("rank"))
        .filter(F.col("rank") <= top_k)
        .distinct()
    )


def _sum_partial_overlaps(
    pairs: DataFrame, sets: DataFrame, threshold: Fraction, fragments: int
) -> DataFrame:
    """Sum each pair's per-fragment overlaps and return the ``pairs`` that meet ``threshold``."""
    fragment_width = 2**_ORDER_BITS // fragments + 1
    segments = F.array(
        *(
            F.expr(f"filter(grams, gram -> gram div {fragment_width} = {i})")
            for i in range(fragments)
        )
    )

    def explode_segments(end: str) -> DataFrame:
        paired_sets = sets.join(
            pairs.select(F.col(end).alias("doc_id")), "doc_id", "left_semi"
        )
        exploded = paired_sets.select(
            "doc_id", "size", F.posexplode(segments).alias("fragment", "segment")
        )
        return exploded.filter(F.size("segment") > 0)

    other_segments = explode_segments("other_id").toDF(
        "other_id", "other_size", "fragment", "other_segment"
    )
    overlap = F.col("overlap")
    size = F.col("size")
    other_size = F.col("other_size")
    return (
        explode_segments("doc_id")
        .join(pairs, "doc_id")
        .join(other_segments, ["other_id", "fragment"])
        .groupBy("doc_id", "other_id", "size", "other_size")
        .agg(
            F.sum(F.size(F.array_intersect("segment", "other_segment"))).alias(
                "overlap"
            )
        )
        .filter(_meets_jaccard_threshold(overlap, size, other_size, threshold))
        .select(
            "doc_id",
            "other_id",
            "overlap",
            (overlap / (size + other_size - overlap)).alias("jaccard"),
        )
    )


def _find_connected_components(
    sets: DataFrame, threshold: Fraction, fragments: int, all_links: bool, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Return the verified links and a mapping from each linked ``node`` to its component's minimum id (``parent``)."""

    def verify_pairs(pairs: DataFrame, output_folder: str) -> DataFrame:
        return materialize(
            _sum_partial_overlaps(pairs, sets, threshold, fragments),
            f"{output_folder}/links",
        )

    def orient_edges(links: DataFrame) -> DataFrame:
        return links.selectExpr(
            "greatest(doc_id, other_id) AS node", "least(doc_id, other_id) AS parent"
        )

    prefixes = materialize(
        _select_rarest_ngrams(sets, threshold, folder), f"{folder}/rarest"
    )
    if all_links:
        postings = _store_candidate_postings(
            _build_postings(prefixes.withColumn("root", F.col("doc_id"))),
            threshold,
            folder,
        )
        pairs = orient_edges(_find_candidate_pairs(postings, threshold)).distinct()
        links = verify_pairs(
            materialize_lookup(pairs.toDF("doc_id", "other_id"), f"{folder}/pairs"),
            folder,
        )
        return links, find_component_roots(orient_edges(links), f"{folder}/roots")
    links = verify_pairs(
        materialize_lookup(_hub_pairs(prefixes, threshold, folder), f"{folder}/pairs"),
        folder,
    )
    roots = find_component_roots(orient_edges(links), f"{folder}/roots")
    postings = _build_postings(_with_root(prefixes, roots))
    for iteration in count(1):
        step_folder = f"{folder}/step-{iteration}"
        top_k = _FIRST_PARTNERS**iteration
        postings = _store_candidate_postings(postings, threshold, step_folder)
        pairs = materialize_lookup(
            _nearest_neighbors(_find_candidate_pairs(postings, threshold), top_k),
            f"{step_folder}/pairs",
        )
        max_rank = pairs.agg(F.max("rank")).first()[0] or 0
        if max_rank and not (new_links := verify_pairs(pairs, step_folder)).isEmpty():
            links = links.unionByName(new_links)
            roots = find_component_roots(
                roots.unionByName(orient_edges(new_links)), f"{step_folder}/roots"
            )
        if max_rank < top_k:
            return links, roots
        postings = _with_root(postings.select(*_POSTING_COLUMNS), roots)


def jaccard_join(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    fragments: int = 8,
    all_links: bool = False,
) -> JaccardJoin:
    """Cluster documents (``doc_id``, ``text``) into connected components by Jaccard similarity >= ``threshold``.

    Each document is represented by its distinct shingles of ``shingle_words`` words, after ASCII lowercasing.
    A shorter document is a single shingle. The threshold is compared exactly, as a fraction with up to six
    decimal places. ``component_id`` is the minimum id in the component. By default, the returned links are
    sufficient to span every component. With ``all_links``, every link between distinct sets is returned, which
    can be quadratic in component size.

    Null, empty or blank texts have an empty set and form singleton components. Long texts are not truncated.
    Each id produces one result row; if it has several different texts, the one with the lowest hash is used.
    A null id has no links and a null component. Other columns are ignored, and empty input returns no rows.
    """
    if shingle_words < 1 or fragments < 2 or not 0 < threshold <= 1:
        raise ValueError(
            "a join needs shingles of a word or more, two fragments or more, and a threshold in (0, 1]"
        )
    exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
    texts = docs.select(
        F.col("doc_id").cast("long"),
        decodable_text().alias("text"),
        F.xxhash64("text").alias("text_hash"),
    )
    with storage.temporary_folder(docs.sparkSession) as folder:
        profiles = materialize(_build_profiles(texts, shingle_words))
        first = F.min(F.struct("doc_id", "text_hash", "size")).alias("first")
        unique_sets = profiles.filter("size > 0 AND doc_id IS NOT NULL").groupBy(
            "owner", "check"
        )
        unique_sets = unique_sets.agg(first, F.count("*").alias("copies")).select(
            "owner", "check", "copies", "first.*"
        )
        unique_sets = materialize(unique_sets, f"{folder}/classes")

        candidates = materialize_lookup(
            _prefilter_representatives(
                texts, unique_sets, shingle_words, exact_threshold
            ),
            f"{folder}/linkable",
        )
        candidate_texts = texts.join(
            candidates, ["doc_id", "text_hash"], "left_semi"
        ).dropDuplicates(["doc_id"])
        schema = "doc_id long, size long, grams array<long>, signature array<long>"
        sets = materialize(
            map_texts(
                candidate_texts, partial(_build_ngram_signatures, shingle_words), schema
            ),
            f"{folder}/sets",
        )
        links, roots = _find_connected_components(
            sets, exact_threshold, fragments, all_links, folder
        )

        duplicated_sets = unique_sets.filter("copies > 1").select(
            "owner", "check", F.col("doc_id").alias("copy_of")
        )
        members = (
            profiles.join(
                materialize_lookup(duplicated_sets), ["owner", "check"], "left"
            )
            .withColumn(
                "copy_of",
                F.when(F.col("doc_id").isNotNull(), F.coalesce("copy_of", "doc_id")),
            )
            .join(
                materialize_lookup(roots.withColumnRenamed("node", "copy_of")),
                "copy_of",
                "left",
            )
            .withColumn("component_id", F.coalesce("parent", "copy_of"))
            .select(
                "doc_id",
                F.col("size").alias("n_shingles"),
                "component_id",
                "copy_of",
                "n_rows",
            )
        )
        return JaccardJoin(members, materialize(links))


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the minimum id in each :func:`jaccard_join` component, preserving all columns.

    Rows sharing that id are deduplicated to one. Documents with no words and rows with a null id are all kept.
    """
    members = jaccard_join(docs, shingle_words, threshold).members
    duplicates = members.filter("doc_id != component_id OR n_rows > 1").select(
        "doc_id", "component_id"
    )
    duplicates = materialize_lookup(duplicates)
    deduped = docs.join(duplicates, "doc_id", "left_anti")
    repeated_roots = duplicates.filter("doc_id = component_id")
    if not repeated_roots.isEmpty():
        first = F.min_by(F.struct("*"), F.xxhash64("text")).alias("first")
        deduped = deduped.union(
            docs.join(repeated_roots, "doc_id", "left_semi")
            .groupBy("doc_id")
            .agg(first)
            .select("first.*")
        )
    return deduped.select(*(F.col(f"`{name}`") for name in docs.columns))
