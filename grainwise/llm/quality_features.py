"""Feature extraction for the quality model: hashed words, structural statistics, and metadata."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from grainwise.llm.factorisation import SparseRows
from grainwise.llm.tasks import sizes_to_bounds, text_bytes
from grainwise.llm.words import HashedWords, hash_words, hash_whitespace_words

NUM_WORD_FEATURES = 1 << 13
NUM_METADATA_FEATURES = 1 << 9

_SENTENCE_PUNCTUATION = ".,;:'\"()-"
_BYTE_CLASSES = [
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    _SENTENCE_PUNCTUATION.encode(),
    bytes(set(string.punctuation.encode()) - set(_SENTENCE_PUNCTUATION.encode())),
    b"\n",
    bytes(range(128, 256)),
]
_NUM_STATISTICS = len(_BYTE_CLASSES) + 7
_NUM_BINS = 12

NUM_FEATURES = (
    NUM_WORD_FEATURES + NUM_METADATA_FEATURES + _NUM_STATISTICS * (1 + _NUM_BINS)
)


def _count_keys_per_text(
    text_indices: np.ndarray, keys: np.ndarray, key_bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct (text index, key) pairs and their counts, using the low `key_bits` of each key."""
    mask = (1 << key_bits) - 1
    pairs, counts = np.unique(
        text_indices << key_bits | keys.view(np.int64) & mask, return_counts=True
    )
    return pairs >> key_bits, pairs & mask, counts


def _duplicate_ratio(
    text_indices: np.ndarray, hashes: np.ndarray, num_texts: int
) -> np.ndarray:
    """Return the fraction of each text's hashes that duplicate an earlier one."""
    total, distinct = (
        np.bincount(indices, minlength=num_texts)
        for indices in (text_indices, _count_keys_per_text(text_indices, hashes, 40)[0])
    )
    return (total - distinct) / np.maximum(total, 1)


def _byte_class_ratios(texts: pa.Array) -> np.ndarray:
    """Return the fraction of each text's bytes in each byte class."""
    data, bounds = text_bytes(texts)
    byte_counts = np.array(
        [np.bincount(text, minlength=256) for text in np.split(data, bounds[1:-1])]
    )
    class_counts = np.column_stack(
        [byte_counts[:, list(byte_class)].sum(axis=1) for byte_class in _BYTE_CLASSES]
    )
    return class_counts / np.maximum(np.diff(bounds), 1)[:, None]


def _compute_text_statistics(
    texts: pa.Array, words: HashedWords, max_term_freq: np.ndarray
) -> np.ndarray:
    num_texts = len(texts)
    text_indices = words.texts
    num_words = np.maximum(words.counts, 1)
    is_same_text = text_indices[1:] == text_indices[:-1]
    bigram_hashes = (words.hashes[:-1] * np.uint64(3) + words.hashes[1:])[is_same_text]
    lines = hash_words(pc.split_pattern(texts, "\n"))
    columns = [
        np.sqrt(_byte_class_ratios(texts)),
        np.log1p(words.counts) / 12,
        np.bincount(text_indices, words.sizes, num_texts) / num_words / 16,
        np.bincount(text_indices, words.sizes <= 3, num_texts) / num_words,
        np.sqrt(max_term_freq),
        _duplicate_ratio(text_indices, words.hashes, num_texts),
        _duplicate_ratio(text_indices[1:][is_same_text], bigram_hashes, num_texts),
        _duplicate_ratio(lines.texts, lines.hashes, num_texts),
    ]
    return np.column_stack(columns).clip(0, 1)


def extract_features(texts: pa.Array, metadata_hashes: np.ndarray) -> SparseRows:
    """Return one sparse feature row per full text. `metadata_hashes` has one row per text.

    Words are weighted by the square root of their relative term frequency, so long and short texts have the
    same norm. Each statistic is in [0, 1] and is encoded both as a continuous value and as a one-hot bin.
    """
    num_texts = len(texts)
    words = hash_whitespace_words(texts)
    word_rows, word_features, term_counts = _count_keys_per_text(
        words.texts, words.hashes, NUM_WORD_FEATURES.bit_length() - 1
    )
    term_freqs = term_counts / words.counts[word_rows]
    max_term_freq = np.zeros(num_texts)
    np.maximum.at(max_term_freq, word_rows, term_freqs)
    statistics = _compute_text_statistics(texts, words, max_term_freq)

    continuous_features = np.tile(
        NUM_WORD_FEATURES
        + NUM_METADATA_FEATURES
        + (1 + _NUM_BINS) * np.arange(_NUM_STATISTICS),
        (num_texts, 1),
    )
    bin_features = (
        continuous_features
        + 1
        + np.minimum(statistics * _NUM_BINS, _NUM_BINS - 1).astype(np.int64)
    )
    features = np.hstack(
        [
            continuous_features,
            bin_features,
            NUM_WORD_FEATURES + metadata_hashes % NUM_METADATA_FEATURES,
        ]
    )
    values = np.ones(features.shape)
    values[:, :_NUM_STATISTICS] = statistics

    word_feature_counts = np.bincount(word_rows, minlength=num_texts)
    insert_positions = np.repeat(
        sizes_to_bounds(word_feature_counts)[1:], features.shape[1]
    )
    return SparseRows(
        np.insert(word_features, insert_positions, features.ravel()).astype(np.int16),
        np.insert(np.sqrt(term_freqs), insert_positions, values.ravel()).astype(
            np.float32
        ),
        sizes_to_bounds(word_feature_counts + features.shape[1]),
    )
