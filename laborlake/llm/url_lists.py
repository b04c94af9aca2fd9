"""Classify crawl captures against the blocklist and allowlist entries in effect at fetch time.

Timestamped entries are converted to validity intervals and matched to captures with an as-of join on fetch
time, using only built-in Spark functions. The join has two levels: first the era (a pattern's changes within
one time bucket), then the interval within that era. This way, a pattern with a very long history is neither
sorted in a single task nor fully scanned for each capture.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laborlake.llm.urls import url_host, url_path_segments
from laborlake.scaling.reuse import materialize_lookup

# Ordered from lowest to highest precedence, to break ties between entries with the same pattern and timestamp.
ACTIONS = ("remove", "allow", "block")

_ALWAYS, _NEVER = -(2**62), 2**62
_MICROS_PER_DAY = 86_400_000_000


def _pattern(host: Column, segments: Column) -> Column:
    return F.concat_ws("/", host, segments)


def _deduplicate_entries(entries: DataFrame, era_days: int) -> DataFrame:
    """Keep the highest-precedence entry for each canonical pattern and timestamp."""
    pattern = F.regexp_replace("pattern", r"^\s*\*\.", "")
    action = F.lower(F.trim("action"))
    parsed = entries.select(
        url_host(pattern).alias("host"),
        url_path_segments(pattern).alias("segments"),
        F.coalesce(
            F.unix_micros(F.col("effective_at").cast("timestamp")), F.lit(_ALWAYS)
        ).alias("start"),
        F.struct(
            F.array_position(F.lit(list(ACTIONS)), action).alias("rank"),
            action.alias("action"),
            F.col("category").cast("string").alias("category"),
        ).alias("entry"),
    )
    return (
        parsed.filter("host IS NOT NULL AND entry.rank > 0")
        .groupBy(
            _pattern(F.col("host"), F.col("segments")).alias("pattern"),
            F.size(F.split("host", r"\.")).alias("labels"),
            F.size("segments").alias("depth"),
            "start",
        )
        .agg(F.max("entry").alias("entry"))
        .withColumn("era", F.expr(f"start div {era_days * _MICROS_PER_DAY}"))
    )


def _next_start(*partition_keys: str) -> Column:
    return F.lead("start", default=_NEVER).over(
        Window.partitionBy(*partition_keys).orderBy("start")
    )


def _build_interval_index(
    entries: DataFrame, era_days: int
) -> tuple[DataFrame, DataFrame]:
    """Materialize each pattern's eras and intervals as lookup tables. The last interval of each era is open-ended."""
    if era_days < 1:
        raise ValueError("an era must span at least a day")
    intervals = _deduplicate_entries(entries, era_days).withColumn(
        "end", _next_start("pattern", "era")
    )
    intervals = intervals.select(
        "pattern",
        "era",
        "start",
        "end",
        "labels",
        "depth",
        "entry.action",
        "entry.category",
    )
    intervals = materialize_lookup(intervals)
    eras = intervals.groupBy("pattern", "era").agg(F.min("start").alias("start"))
    eras = eras.select(
        "pattern",
        "era",
        F.col("start").alias("era_start"),
        _next_start("pattern").alias("era_end"),
    )
    return materialize_lookup(eras), intervals.filter("action != 'remove'")


def _validity_columns() -> list[Column]:
    return [
        F.timestamp_micros(F.nullif(F.col("start"), F.lit(_ALWAYS))).alias(
            "valid_from"
        ),
        F.timestamp_micros(F.nullif(F.least("end", "era_end"), F.lit(_NEVER))).alias(
            "valid_to"
        ),
    ]


def validity_intervals(entries: DataFrame, era_days: int = 30) -> DataFrame:
    """Compute the validity interval of each block or allow entry.

    Returns ``pattern``, ``action``, ``category``, ``valid_from`` and ``valid_to`` (exclusive).

    ``entries`` has ``pattern`` (a domain with an optional path), ``action`` (one of ``ACTIONS``), ``category``
    and ``effective_at``. An entry is valid until the next entry for its pattern; null means unbounded. Entries
    with no host or an unknown action are ignored, and duplicates are dropped. For equal timestamps, ``block``
    takes precedence over ``allow``, and ``allow`` over ``remove``. ``era_days`` only affects the query plan.
    """
    eras, intervals = _build_interval_index(entries, era_days)
    return intervals.join(eras, ["pattern", "era"]).select(
        "pattern", "action", "category", *_validity_columns()
    )


def _expand_candidate_patterns(
    captures: DataFrame, max_labels: int, max_depth: int
) -> DataFrame:
    """Explode each capture into its host suffix and path prefix combinations, up to ``max_labels`` and ``max_depth``."""
    url_parts = captures.select(
        "capture",
        F.split(url_host("capture.url"), r"\.").alias("names"),
        F.slice(url_path_segments("capture.url"), 1, max_depth).alias("segments"),
    )
    label_count = F.size("names")
    is_ip_address = F.element_at("names", -1).rlike(r"^[0-9]+$|\]$")
    min_labels = F.when(is_ip_address, label_count).otherwise(1)
    suffix_lengths = F.sequence(
        min_labels, F.greatest(min_labels, F.least(label_count, F.lit(max_labels)))
    )
    domains = F.transform(
        suffix_lengths,
        lambda length: F.array_join(F.slice("names", -length, length), "."),
    )
    with_domains = url_parts.select(
        "capture", "segments", F.explode(domains).alias("domain")
    )
    patterns = F.transform(
        F.sequence(F.lit(0), F.size("segments")),
        lambda depth: _pattern(F.col("domain"), F.slice("segments", 1, depth)),
    )
    return with_domains.select("capture", F.explode(patterns).alias("pattern"))


def classify_captures(
    captures: DataFrame, entries: DataFrame, era_days: int = 30
) -> DataFrame:
    """Classify ``captures`` (``page_id``, ``url``, ``fetched_at``) against the ``entries`` in effect at fetch time.

    A pattern matches its domain and all subdomains, and its path and all subpaths. Among the matching entries
    in effect (see :func:`validity_intervals`), the longest domain takes precedence, then the longest path.
    Returns the three input columns, ``verdict``, ``kept``, and the best match's ``pattern``, ``category``,
    ``valid_from`` and ``valid_to``. The verdict is ``block``, ``allow``, ``unlisted``, or ``invalid`` for a URL
    that is null, empty or has no host; ``kept`` is false for ``block`` and ``invalid``.

    An entry's start time is inclusive. Captures with a null fetch time are classified using the latest entries.
    URLs are never truncated, duplicate rows are preserved, and other columns are ignored. With no entries,
    every valid URL is unlisted; with no captures, the output is empty.
    """
    eras, intervals = _build_interval_index(entries, era_days)
    max_labels, max_depth = (
        intervals.agg(F.max("labels"), F.max("depth")).fillna(0).first()
    )
    capture = F.struct("page_id", "url", "fetched_at").cast(
        "struct<page_id: long, url: string, fetched_at: timestamp>"
    )
    captures = captures.select(capture.alias("capture"))
    fetch_time = F.coalesce(F.unix_micros("capture.fetched_at"), F.lit(_NEVER - 1))
    best_matches = (
        _expand_candidate_patterns(captures, max_labels, max_depth)
        .join(eras, "pattern")
        .filter((F.col("era_start") <= fetch_time) & (fetch_time < F.col("era_end")))
        .join(intervals, ["pattern", "era"])
        .filter((F.col("start") <= fetch_time) & (fetch_time < F.col("end")))
        .groupBy("capture")
        .agg(
            F.max(
                F.struct(
                    "labels",
                    "depth",
                    "action",
                    "pattern",
                    "category",
                    *_validity_columns(),
                )
            ).alias("entry")
        )
    )
    verdict = F.coalesce(
        "entry.action",
        F.when(F.isnull(url_host("capture.url")), "invalid").otherwise("unlisted"),
    )
    return captures.join(best_matches, "capture", "left").select(
        "capture.*",
        verdict.alias("verdict"),
        verdict.isin("allow", "unlisted").alias("kept"),
        *(
            f"entry.{name}"
            for name in ("pattern", "category", "valid_from", "valid_to")
        ),
    )
