"""Language identification with one unigram model per language over a fixed public vocabulary.

A word's probability is the sum over all its segmentations into vocabulary pieces, computed with the forward
algorithm. Each language's piece probabilities are fitted by expectation maximization, as in
Kudo, "Subword Regularization" (2018). The vocabulary itself is never changed.
"""

import os
from collections.abc import Collection, Iterator, Sequence
from functools import partial
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laborlake.llm.words import (
    PLAIN_WORD_LETTERS,
    Words,
    as_list,
    map_texts,
    run_starts,
    split_words,
    make_text_udf,
    decodable_text,
)
from laborlake.scaling.reuse import materialized

UNDETERMINED = "und"
VOCABULARY_FILE = "piece_bpe_32k.model"
MAX_LANGUAGES = 500

# Letter sequences over the length limit, as in scripts without spaces, are split into multiple words.
_LETTERS = regex.compile(rf"\p{{L}}[\p{{L}}\p{{M}}]{{0,{PLAIN_WORD_LETTERS - 1}}}")
_LATTICE_CELLS = 50_000
_SMOOTHING = 0.1


class Vocabulary(NamedTuple):
    """A trie over the pieces' UTF-8 bytes. Node ``i + 1`` is reached by ``edges[i]``, which is 256 * parent + byte."""

    pieces: list[bytes]
    edges: np.ndarray
    piece_at: np.ndarray


class LanguageModel(NamedTuple):
    """Per-language unigram model parameters.

    ``log_pieces`` has shape (pieces, languages). ``alphabet`` holds the letters seen in training.
    """

    vocabulary: Vocabulary
    languages: list[str]
    log_priors: np.ndarray
    log_pieces: np.ndarray
    alphabet: str = ""


class _Lattice(NamedTuple):
    """Segmentation lattice for a batch of words, with one arc per piece match. A step has at most one arc per word."""

    first_nodes: np.ndarray
    last_nodes: np.ndarray
    steps: list[tuple[np.ndarray, np.ndarray, np.ndarray]]


def build_vocabulary(pieces: Collection[str]) -> Vocabulary:
    """Build a vocabulary from ``pieces``, where a leading space marks the start of a word.

    All single bytes are added as a fallback so that any word can be segmented.
    """
    encoded_pieces = sorted(
        {piece.encode() for piece in pieces if piece}
        | {bytes([byte]) for byte in range(256)}
    )
    prefixes = sorted(
        {piece[:end] for piece in encoded_pieces for end in range(len(piece) + 1)},
        key=lambda p: (len(p), p),
    )
    node_ids = {prefix: node_id for node_id, prefix in enumerate(prefixes)}
    piece_at = np.full(len(node_ids), -1, np.int32)
    piece_at[[node_ids[piece] for piece in encoded_pieces]] = np.arange(
        len(encoded_pieces)
    )
    return Vocabulary(
        encoded_pieces,
        np.array([256 * node_ids[prefix[:-1]] + prefix[-1] for prefix in prefixes[1:]]),
        piece_at,
    )


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load the vocabulary of a SentencePiece model. Defaults to ``VOCABULARY_FILE`` in ``$TOKENIZER_DIR``."""
    model = sentencepiece.SentencePieceProcessor(
        model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )
    regular_ids = (
        i
        for i in range(len(model))
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
    )
    return build_vocabulary(
        [model.id_to_piece(i).replace("▁", " ") for i in regular_ids]
    )


def _tokenize_words(texts: pa.Array) -> Words:
    return split_words(texts).refine(_LETTERS.findall).lower()


def _build_lattice(vocabulary: Vocabulary, words: Sequence[str]) -> _Lattice:
    """Build the lattice with a vectorized trie traversal from every byte offset.

    Pieces never cross the newline that terminates each word.
    """
    data = np.frombuffer("".join(f" {word}\n" for word in words).encode(), np.uint8)
    last_nodes = np.flatnonzero(data == ord("\n"))
    first_nodes = np.append(0, last_nodes[:-1] + 1)
    offset_in_word = (
        np.arange(len(data)) - np.repeat(first_nodes, last_nodes - first_nodes + 1)
    ).astype(np.uint8)
    starts = np.argsort(offset_in_word, kind="stable")
    trie_nodes = np.zeros(len(data), np.int64)
    steps = {}
    for length in count(1):
        next_bytes = data[starts + length - 1]
        edge_keys = 256 * trie_nodes + next_bytes
        edge_indices = np.minimum(
            np.searchsorted(vocabulary.edges, edge_keys), len(vocabulary.edges) - 1
        )
        has_transition = (vocabulary.edges[edge_indices] == edge_keys) & (
            next_bytes != ord("\n")
        )
        starts = starts[has_transition]
        trie_nodes = edge_indices[has_transition] + 1
        if not len(starts):
            return _Lattice(
                first_nodes, last_nodes, [steps[key] for key in sorted(steps)]
            )
        pieces = vocabulary.piece_at[trie_nodes]
        sources = starts[pieces >= 0]
        pieces = pieces[pieces >= 0]
        offsets = offset_in_word[sources]
        for begin, end in pairwise([*run_starts(offsets), len(offsets)]):
            steps[offsets[begin], length] = (
                sources[begin:end],
                sources[begin:end] + length,
                pieces[begin:end],
            )


def _sum_paths(
    start_nodes: np.ndarray,
    num_nodes: int,
    steps: Sequence[tuple],
    log_pieces: np.ndarray,
) -> np.ndarray:
    """Return, for each node, the log of the total probability of all paths from its word's start node."""
    sums = np.full((num_nodes, *log_pieces.shape[1:]), -np.inf)
    sums[start_nodes] = 0
    for sources, targets, pieces in steps:
        sums[targets] = np.logaddexp(
            sums.take(targets, 0), sums.take(sources, 0) + log_pieces.take(pieces, 0)
        )
    return sums


def word_log_probabilities(model: LanguageModel, words: Sequence[str]) -> np.ndarray:
    """Compute each word's log probability per language, marginalized over segmentations (forward algorithm)."""
    chunk_size = _LATTICE_CELLS // len(model.languages)
    scores = np.empty((len(words), len(model.languages)))
    for start in range(0, len(words), chunk_size):
        first, last, steps = _build_lattice(
            model.vocabulary, words[start : start + chunk_size]
        )
        scores[start : start + chunk_size] = _sum_paths(
            first, last[-1] + 1, steps, model.log_pieces
        )[last]
    return scores


def _expected_piece_counts(
    lattice: _Lattice, word_counts: np.ndarray, log_pieces: np.ndarray
) -> np.ndarray:
    """Compute the expected count of each piece for one language with the forward-backward algorithm."""
    first, last, steps = lattice
    forward = _sum_paths(first, last[-1] + 1, steps, log_pieces)
    backward = _sum_paths(
        last,
        last[-1] + 1,
        [(end, start, piece) for start, end, piece in steps[::-1]],
        log_pieces,
    )
    forward += np.repeat(np.log(word_counts) - forward[last], last - first + 1)
    sources, targets, pieces = map(np.concatenate, zip(*steps))
    return np.bincount(
        pieces,
        np.exp(forward[sources] + log_pieces[pieces] + backward[targets]),
        len(log_pieces),
    )


def _expectation_step(
    model: LanguageModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    piece_counts = np.zeros_like(model.log_pieces)
    for batch in batches:
        for language in batch["language"].unique().to_pylist():
            language_batch = batch.filter(batch["language"].to_numpy() == language)
            lattice = _build_lattice(model.vocabulary, as_list(language_batch["word"]))
            piece_counts[:, language] += _expected_piece_counts(
                lattice,
                language_batch["count"].to_numpy(),
                model.log_pieces[:, language],
            )
    piece, language = np.nonzero(piece_counts)
    yield pa.record_batch(
        {"piece": piece, "language": language, "uses": piece_counts[piece, language]}
    )


def _count_words(batch: pa.RecordBatch) -> pa.RecordBatch:
    words = _tokenize_words(batch["text"])
    keys = (
        words.codes.astype(np.int64) * MAX_LANGUAGES
        + batch["language"].to_numpy()[words.text_numbers()]
    )
    keys, counts = np.unique(keys, return_counts=True)
    decoded_words = words.vocabulary.take(keys // MAX_LANGUAGES)
    return pa.record_batch(
        {"language": keys % MAX_LANGUAGES, "word": decoded_words, "count": counts}
    )


def fit_language_model(
    labelled_df: DataFrame,
    vocabulary: Vocabulary | None = None,
    sample_documents: int = 4_000,
    iterations: int = 4,
) -> LanguageModel:
    """Fit a model on rows of ``doc_id``, ``text`` and ``lang``, ignoring rows with a null ``lang``.

    To bound the training cost, a language with more than ``sample_documents`` rows is downsampled to about
    that many by a hash of ``doc_id``. Priors are computed from all rows. Only the alphabet and one sum per
    piece and language are collected to the driver. If no row is labelled, the model has no languages.
    """
    vocabulary = vocabulary or load_vocabulary()
    labelled_df = labelled_df.select(
        "doc_id", "text", F.col("lang").cast("string")
    ).filter("lang IS NOT NULL")
    docs_per_language = dict(
        sorted(labelled_df.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    )
    if len(docs_per_language) > MAX_LANGUAGES:
        raise ValueError(
            f"the lang column has more than {MAX_LANGUAGES} different values"
        )
    doc_counts = np.array(list(docs_per_language.values()), float)
    uniform = np.full(
        (len(vocabulary.pieces), len(docs_per_language)),
        -np.log(len(vocabulary.pieces)),
    )
    model = LanguageModel(
        vocabulary,
        list(docs_per_language),
        np.log(doc_counts / doc_counts.sum()),
        uniform,
    )
    if not docs_per_language:
        return model

    language_index = F.array_position(F.lit(model.languages), F.col("lang")) - 1
    sample_fraction = F.lit((sample_documents / doc_counts).tolist())[language_index]
    sample_df = labelled_df.filter(
        F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / 2**53 < sample_fraction
    )
    sample_df = sample_df.select(
        language_index.alias("language"), decodable_text().alias("text")
    )
    batch_counts_df = map_texts(
        sample_df, _count_words, "language long, word string, count long"
    )
    with materialized(
        batch_counts_df.groupBy("language", "word").agg(F.sum("count").alias("count"))
    ) as word_counts_df:
        letters = (
            word_counts_df.select(F.explode(F.array_distinct(F.split("word", ""))))
            .distinct()
            .collect()
        )
        model = model._replace(
            alphabet="".join(sorted(letter for (letter,) in letters))
        )
        for _ in range(iterations):
            expected_counts_df = word_counts_df.mapInArrow(
                partial(_expectation_step, model),
                "piece long, language long, uses double",
            )
            totals = (
                expected_counts_df.groupBy("piece", "language")
                .agg(F.sum("uses").alias("uses"))
                .toArrow()
            )
            piece_counts = np.full_like(uniform, _SMOOTHING)
            piece_counts[
                totals["piece"].to_numpy(), totals["language"].to_numpy()
            ] += totals["uses"].to_numpy()
            model = model._replace(
                log_pieces=np.log(piece_counts / piece_counts.sum(axis=0))
            )
    return model


def _predict(model: LanguageModel, texts: pa.Array) -> list[tuple[str, float]]:
    if not model.languages:
        return [(UNDETERMINED, 0.0)] * len(texts)
    words = _tokenize_words(texts)
    text_indices = words.text_numbers()
    word_log_probs = word_log_probabilities(model, as_list(words.vocabulary))
    text_log_probs = np.column_stack(
        [
            np.bincount(text_indices, scores[words.codes], len(texts))
            for scores in word_log_probs.T
        ]
    )
    log_joint = text_log_probs + model.log_priors
    posteriors = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(
        axis=1
    )
    initials = pc.utf8_slice_codeunits(words.vocabulary, 0, 1)
    in_alphabet = pc.is_in(
        initials, pa.array(list(model.alphabet), initials.type)
    ).to_numpy(zero_copy_only=False)
    in_alphabet_counts = np.bincount(text_indices, in_alphabet[words.codes], len(texts))
    return [
        (
            (model.languages[best_index], round(float(weight / n_words), 6))
            if n_words
            else (UNDETERMINED, 0.0)
        )
        for best_index, weight, n_words in zip(
            log_joint.argmax(axis=1),
            posteriors * in_alphabet_counts,
            np.diff(words.offsets),
        )
    ]


def _prediction_column(model: LanguageModel) -> Column:
    predict_udf = make_text_udf(
        partial(_predict, model),
        pa.struct({"lang_pred": pa.string(), "score": pa.float64()}),
    )
    return predict_udf(decodable_text())


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of each row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``lang_pred`` and ``score``. The score is the language's posterior probability times
    the fraction of words that begin with a letter seen in training, so text in an unseen script scores 0.

    All letter sequences are lowercased and scored, with no truncation. Null text, text without letters,
    and any text scored by a model with no languages yield ``und`` with score 0. Ties are broken by
    language sort order. Duplicate rows and null ids are scored normally, other columns are ignored,
    and empty input gives empty output. No shuffle is required.
    """
    return docs.select("doc_id", _prediction_column(model).alias("prediction")).select(
        "doc_id", "prediction.*"
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Keep rows predicted to be in one of ``languages`` with a score of at least ``min_score``.

    All columns are preserved. ``languages`` defaults to all of the model's languages; if the model has
    none, the default is to drop only texts without letters.
    """
    if languages is None and not model.languages:
        return docs.filter(decodable_text().rlike(r"\p{L}"))
    allowed_languages = sorted(
        set(model.languages if languages is None else languages) - {UNDETERMINED}
    )
    prediction = _prediction_column(model)
    return docs.filter(
        prediction["lang_pred"].isin(allowed_languages)
        & (prediction["score"] >= min_score)
    )
