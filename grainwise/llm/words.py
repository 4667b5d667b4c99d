"""Vectorised word splitting and hashing for batches of texts."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from grainwise.llm.tasks import sizes_to_bounds, strings_from_bytes, text_bytes

_ASCII_SYMBOLS_TO_SPACE = np.array(
    [byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)], np.uint8
)


class HashedWords(NamedTuple):
    """The hash and byte length of each word. The words of text `i` are at `bounds[i]:bounds[i + 1]`."""

    hashes: np.ndarray
    sizes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def texts(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


def hash_words(word_lists: pa.ListArray) -> HashedWords:
    """Hash the non-empty strings in each list. Each distinct string is hashed only once."""
    encoded = word_lists.flatten().dictionary_encode()
    distinct_words = encoded.dictionary.cast(pa.large_binary())
    hashes = np.fromiter(
        map(xxh3_64_intdigest, distinct_words.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(distinct_words),
    )
    codes = encoded.indices.to_numpy()
    sizes = pc.binary_length(distinct_words).to_numpy()[codes]
    non_empty_indices = np.flatnonzero(sizes)
    offsets = np.searchsorted(
        non_empty_indices, sizes_to_bounds(word_lists.value_lengths().to_numpy())
    )
    return HashedWords(
        hashes[codes[non_empty_indices]], sizes[non_empty_indices], offsets
    )


def hash_whitespace_words(texts: pa.Array) -> HashedWords:
    """Split texts on ASCII whitespace and hash the words without normalising them."""
    return hash_words(pc.ascii_split_whitespace(texts))


def hash_alphanumeric_words(texts: pa.Array) -> HashedWords:
    """Lowercase texts and hash each run of letters and digits."""
    data, offsets = text_bytes(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pN\pM]", " ")
    )
    return hash_whitespace_words(
        strings_from_bytes(_ASCII_SYMBOLS_TO_SPACE.take(data), offsets)
    )
