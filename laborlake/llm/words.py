"""Pass texts to Python workers in size-bounded slices, and tokenize each slice with vectorized operations."""

from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from laborlake.session import limit_arrow_batch_size

# One or more characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"

SLICE_BYTES = 2 * 1024 * 1024
PLAIN_WORD_LETTERS = 48

# The golden ratio as a 64-bit fraction, the standard odd multiplier for hash mixing.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def decodable_text(column: str = "text") -> Column:
    """Return the column as valid UTF-8, replacing nulls with empty strings and invalid bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def _slices(texts: pa.Array) -> Iterator[slice]:
    """Group consecutive texts into slices of about ``SLICE_BYTES`` bytes. A text is never split, even if longer."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // SLICE_BYTES, prepend=-1)
    )
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    )


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    combine: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]] = iter,
) -> DataFrame:
    """Apply ``func`` to non-empty slices of ``df``. The ``text`` column must not contain nulls.

    ``combine`` can pre-aggregate a task's results before they are returned to the JVM.
    """

    def map_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from combine(
            func(batch[row_slice])
            for batch in batches
            for row_slice in _slices(batch["text"])
        )
        pa.default_memory_pool().release_unused()

    limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(map_slices, schema)


def make_text_udf(
    func: Callable[..., Sequence], return_type: pa.DataType
) -> Callable[..., Column]:
    """Wrap ``func`` as an Arrow UDF.

    ``func`` receives a slice of non-null texts and of any additional columns, and returns one value per text.
    """

    def apply_to_slices(*columns: pa.Array) -> pa.Array:
        results = [
            pa.array(func(*(column[row_slice] for column in columns)), return_type)
            for row_slice in _slices(columns[0])
        ]
        return pa.concat_arrays(results or [pa.array([], return_type)])

    limit_arrow_batch_size(SparkSession.active())
    return F.arrow_udf(apply_to_slices, from_arrow_type(return_type))


def hash_strings(strings: Iterable[str]) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string, deterministic across processes."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, map(str.encode, strings)), np.uint64
    )


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return one hash per sliding window of ``width`` consecutive ``hashes``, indexed by start position."""
    window_count = max(0, len(hashes) - width + 1)
    window_hashes = np.full(window_count, width, np.uint64)
    for offset in range(width):
        window_hashes += hashes[offset : offset + window_count]
        window_hashes *= _MULTIPLIER
    return window_hashes ^ (window_hashes >> np.uint64(32))


def run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values in a sorted array."""
    return np.flatnonzero(
        np.concatenate([[True], sorted_values[1:] != sorted_values[:-1]])[
            : len(sorted_values)
        ]
    )


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    return sorted_values[run_starts(sorted_values)]


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def as_list(strings: pa.Array) -> list[str]:
    """Like ``to_pylist``, but several times faster for many short strings."""
    return strings.to_numpy(zero_copy_only=False).tolist()


class Words(NamedTuple):
    """Dictionary-encoded words of several texts: ``codes[offsets[i]:offsets[i + 1]]`` encodes text ``i``.

    Codes index into ``vocabulary``, so expensive operations run once per distinct word, not once per occurrence.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def text_numbers(self) -> np.ndarray:
        """Return the text index of each word occurrence."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def refine(
        self,
        tokenize: Callable[[str], Sequence[str]],
        special_words: Collection[str] = (),
    ) -> "Words":
        """Replace each word with the zero or more words that ``tokenize`` returns for it.

        Most words are at most ``PLAIN_WORD_LETTERS`` letters, optionally followed by periods or commas. A fast path
        reduces these to their letters without calling ``tokenize``, unless ``special_words`` lists them in lowercase.
        """
        stripped = pc.ascii_rtrim(self.vocabulary, ".,")
        is_special = pc.or_(
            pc.invert(pc.utf8_is_alpha(stripped)),
            pc.greater(pc.utf8_length(stripped), PLAIN_WORD_LETTERS),
        )
        if special_words:
            is_special = pc.or_(
                is_special,
                pc.is_in(
                    pc.utf8_lower(stripped),
                    pa.array(list(special_words), stripped.type),
                ),
            )
        replacements = pa.array(
            [
                " ".join(tokenize(word))
                for word in as_list(self.vocabulary.filter(is_special))
            ],
            stripped.type,
        )
        tokens = split_words(pc.replace_with_mask(stripped, is_special, replacements))
        token_counts = np.diff(tokens.offsets)[self.codes]
        new_offsets = lengths_to_offsets(token_counts)
        indices = np.repeat(
            tokens.offsets[self.codes] - new_offsets[:-1], token_counts
        ) + np.arange(new_offsets[-1])
        return tokens._replace(
            codes=tokens.codes[indices], offsets=new_offsets[self.offsets]
        )

    def lower(self) -> "Words":
        """Return the words converted to lowercase."""
        encoded = pc.utf8_lower(self.vocabulary).dictionary_encode()
        return self._replace(
            vocabulary=encoded.dictionary, codes=encoded.indices.to_numpy()[self.codes]
        )


def split_words(texts: pa.Array) -> Words:
    """Split non-null texts on ASCII whitespace, equivalent to matching ``WORD``."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    encoded = tokens.values.filter(is_word).dictionary_encode()
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        lengths_to_offsets(is_word)[tokens.offsets.to_numpy()],
    )
