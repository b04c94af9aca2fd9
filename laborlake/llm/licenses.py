"""Detection of short license notices in text, tolerant of typos and OCR errors.

A notice that allows k edits is split into k + 1 seeds, at least one of which must match exactly.
A single Aho-Corasick pass finds all seeds, and fuzzy matching runs only on the window around each one.
Text is normalized to words separated by single spaces, so punctuation and line breaks do not count as edits.
"""

import re
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import accumulate, pairwise
from typing import Any, NamedTuple

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from laborlake.llm.words import make_text_udf, decodable_text


class Notice(NamedTuple):
    """A phrase that indicates a license. With ``max_edits=0`` it must match on word boundaries."""

    label: str
    wording: str
    max_edits: int = 0


# Names of the three most common software licenses. These require an exact match.
LICENSE_NAMES = (
    Notice("mit", "mit license"),
    Notice("apache", "apache license"),
    Notice("gpl", "general public license"),
)

# Phrases prescribed by the licenses themselves or commonly used with them.
NOTICES = (
    *LICENSE_NAMES,
    Notice("mit", "under the MIT License", 2),
    Notice("mit", "Permission is hereby granted, free of charge, to any person", 4),
    Notice("mit", "SPDX-License-Identifier: MIT"),
    Notice("apache", "under the Apache License", 2),
    Notice("apache", "Apache License, Version 2.0", 3),
    Notice("apache", "SPDX-License-Identifier: Apache"),
    Notice("gpl", "GNU General Public License", 3),
    Notice("gpl", "SPDX-License-Identifier: GPL"),
    Notice("lgpl", "GNU Lesser General Public License", 3),
    Notice("agpl", "GNU Affero General Public License", 3),
    Notice("gfdl", "GNU Free Documentation License", 3),
    Notice("mpl", "Mozilla Public License", 2),
    Notice("epl", "Eclipse Public License", 2),
    Notice("bsd", "Redistribution and use in source and binary forms", 4),
    Notice("bsd", "SPDX-License-Identifier: BSD"),
    Notice("bsd", "BSD License"),
    Notice(
        "isc", "Permission to use, copy, modify, and/or distribute this software", 4
    ),
    Notice(
        "unlicense", "free and unencumbered software released into the public domain", 4
    ),
    Notice("cc0", "CC0 1.0 Universal", 1),
    Notice("cc-by", "licensed under CC BY", 1),
    Notice("cc-by", "Creative Commons Attribution", 3),
    Notice("cc-by-sa", "licensed under CC BY-SA", 2),
    Notice("cc-by-sa", "Creative Commons Attribution-ShareAlike", 3),
    Notice("cc-by-nc", "licensed under CC BY-NC", 2),
    Notice("cc-by-nc", "Creative Commons Attribution-NonCommercial", 3),
    Notice("cc-by-nd", "licensed under CC BY-ND", 2),
    Notice("cc-by-nd", "Creative Commons Attribution-NoDerivatives", 3),
    Notice("all-rights-reserved", "All rights reserved", 2),
)

MIN_SEED_CHARS = 4

_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_LOWER_OR_SPACE = bytes(
    byte if _WORD.match(chr(byte)) else ord(" ") for byte in range(256)
).lower()
# Penalty per edit, in matching characters, when ranking overlapping hits.
_EDIT_COST = 4

_MATCH_TYPE = pa.struct(
    {
        "label": pa.string(),
        "wording": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "word": pa.int64(),
        "edits": pa.int64(),
        "similarity": pa.float64(),
    }
)
_SCAN_RESULT_TYPE = pa.struct({"n_words": pa.int64(), "matches": pa.list_(_MATCH_TYPE)})


class _Pattern(NamedTuple):
    notice: Notice
    length: int
    matcher: Any


class _Hit(NamedTuple):
    start: int
    end: int
    edits: int
    pattern: _Pattern

    def strength(self) -> int:
        return self.pattern.length - _EDIT_COST * self.edits


def _normalize_words(text: str) -> list[bytes]:
    return text.encode().translate(_LOWER_OR_SPACE).split()


def _compile_notices(
    notices: Sequence[Notice],
) -> tuple[list[_Pattern], dict[str, list[tuple[int, int]]]]:
    """Compile the notices into patterns and a map from each seed to its (pattern index, offset) occurrences."""
    patterns, seeds = [], {}
    for pattern_index, notice in enumerate(dict.fromkeys(notices)):
        normalized, num_seeds = (
            b" ".join(_normalize_words(notice.wording)).decode(),
            notice.max_edits + 1,
        )
        if len(normalized) < MIN_SEED_CHARS * num_seeds:
            raise ValueError(
                f"{notice.wording!r} is too short to be found with {notice.max_edits} edits"
            )
        for start, end in pairwise(
            len(normalized) * i // num_seeds for i in range(num_seeds + 1)
        ):
            seeds.setdefault(normalized[start:end], []).append((pattern_index, start))
        fuzzy = f"(?b)(?:{normalized}){{e<={notice.max_edits}}}"
        exact = f"(?<![^ ]){normalized}(?![^ ])"
        patterns.append(
            _Pattern(
                notice,
                len(normalized),
                regex.compile(fuzzy if notice.max_edits else exact),
            )
        )
    return patterns, seeds


def _find_verified_hits(
    normalized: str, patterns: list[_Pattern], automaton: ahocorasick.Automaton
) -> Iterator[_Hit]:
    candidates = {
        (end_index + 1 - seed_length - offset, pattern_index)
        for end_index, (seed_length, occurrences) in automaton.iter(normalized)
        for pattern_index, offset in occurrences
    }
    for start, pattern_index in sorted(candidates):
        pattern = patterns[pattern_index]
        margin = pattern.notice.max_edits + 1
        window_start = max(0, start - margin)
        if match := pattern.matcher.search(
            normalized[window_start : start + pattern.length + margin]
        ):
            match_start = window_start + match.end() - len(match[0].lstrip(" "))
            yield _Hit(
                match_start,
                match_start + len(match[0].strip(" ")),
                sum(match.fuzzy_counts),
                pattern,
            )


def _resolve_overlapping_hits(hits: list[_Hit], text_length: int) -> list[_Hit]:
    """Keep all hits of exact notices. Where hits of fuzzy notices mostly overlap, keep the highest-scoring one."""
    covered = bytearray(text_length)
    selected_hits = []
    for hit in sorted(dict.fromkeys(hits), key=_Hit.strength, reverse=True):
        if not hit.pattern.notice.max_edits:
            selected_hits.append(hit)
        elif 2 * covered.count(1, hit.start, hit.end) < hit.end - hit.start:
            covered[hit.start : hit.end] = b"\1" * (hit.end - hit.start)
            selected_hits.append(hit)
    return sorted(selected_hits, key=lambda hit: (hit.start, hit.end))


def _map_to_original_offsets(text: str, hits: list[_Hit]) -> Iterator[tuple]:
    """Yield a match record per hit, mapping offsets in the normalized text back to the original text."""
    spans = [word.span() for word in _WORD.finditer(text)]
    normalized_starts = list(
        accumulate((end - start + 1 for start, end in spans), initial=0)
    )
    for start, end, edits, (notice, length, _) in hits:
        first = bisect_right(normalized_starts, start) - 1
        last = bisect_right(normalized_starts, end - 1) - 1
        span = (
            spans[first][0] + start - normalized_starts[first],
            spans[last][0] + end - normalized_starts[last],
        )
        yield notice.label, notice.wording, *span, first, edits, 1 - edits / length


def _scan(patterns: list[_Pattern], seeds: dict, texts: pa.Array) -> list[tuple]:
    automaton = ahocorasick.Automaton()
    for seed, occurrences in seeds.items():
        automaton.add_word(seed, (len(seed), occurrences))
    automaton.make_automaton()
    results = []
    for text in texts.to_pylist():
        words = _normalize_words(text)
        normalized = b" ".join(words).decode()
        hits = list(_find_verified_hits(normalized, patterns, automaton))
        results.append(
            (
                len(words),
                (
                    list(
                        _map_to_original_offsets(
                            text, _resolve_overlapping_hits(hits, len(normalized))
                        )
                    )
                    if hits
                    else []
                ),
            )
        )
    return results


def scan_licenses(docs: DataFrame, notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """Scan each row of ``docs`` (``doc_id``, ``text``) for license notices.

    Returns ``doc_id``, ``n_words`` and all ``matches`` in text order.

    Words are runs of ASCII letters, digits and non-ASCII characters; only ASCII letters are case-insensitive.
    Each match has its notice's ``label`` and ``wording``, its ``start`` and ``end`` offsets in code points
    (zero-based, end exclusive), the zero-based index of its first ``word``, its number of ``edits``, and a
    ``similarity`` of 1 - edits / length. When fuzzy notices overlap, the best match is reported, with ties
    broken by leftmost position and then by order in ``notices``.

    Null or empty text has no words and no matches, and long text is not truncated. Duplicate rows
    and null ids are scanned normally, other columns are ignored, and empty input gives empty output.
    No shuffle is required.
    """
    if not notices:
        raise ValueError("there is no notice to look for")
    scan_udf = make_text_udf(
        partial(_scan, *_compile_notices(notices)), _SCAN_RESULT_TYPE
    )
    return docs.select("doc_id", scan_udf(decodable_text()).alias("scan")).select(
        "doc_id", "scan.*"
    )
