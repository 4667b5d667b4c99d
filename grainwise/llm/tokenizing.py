"""Batch tokenisation that produces exactly the same token ids as the underlying tokenizer library.

Texts are split into pre-tokens at boundaries that the vocabulary guarantees no token can span. The
library then merges each distinct pre-token once, and the result is stored in a size-bounded cache.
"""

from __future__ import annotations

import codecs
import functools
import json
import os
import re
import string
from abc import ABC, abstractmethod
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from grainwise.llm.tasks import strings_from_bytes, text_bytes

CACHE_BYTES = 32 << 20

_MERGE_BATCH_SIZE = 2048
_SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"


class TokenizerFile(NamedTuple):
    """The contents of a tokenizer file. It is shipped with the job, so executors need no local copy."""

    suffix: str
    content: bytes

    @classmethod
    def read(cls, path: str) -> TokenizerFile:
        """Read a `.json` or `.model` file. A bare file name is resolved against `$TOKENIZER_DIR`."""
        file = (
            Path(path)
            if os.path.dirname(path)
            else Path(os.environ["TOKENIZER_DIR"], path)
        )
        if file.suffix not in (".json", ".model"):
            raise ValueError(
                f"{path} is neither a tokenizers .json nor a sentencepiece .model file"
            )
        return cls(file.suffix, file.read_bytes())


class PreTokens(NamedTuple):
    """Dictionary-encoded pre-tokens: text `i` consists of `distinct[codes[bounds[i]:bounds[i + 1]]]`."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


class Tokenizer(ABC):
    """Base class for tokenizers that apply no special tokens, truncation or padding."""

    vocabulary_size: int

    def __init__(self) -> None:
        self._known = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.list_(pa.uint32()))
        self._uses = np.zeros(0, np.int32)

    @abstractmethod
    def vocabulary(self) -> list[str]:
        """Return the decoded text of each token."""

    @abstractmethod
    def _merge(self, pre_tokens: list[str]) -> list[list[int]]:
        """Encode each pre-token to token ids with the underlying library."""

    @abstractmethod
    def _cuts(self, data: np.ndarray, is_text_start: np.ndarray) -> np.ndarray:
        """Return a mask of the bytes where a pre-token may start. `is_text_start` marks each text's first byte."""

    def _prepared(self, texts: pa.Array) -> pa.Array:
        return texts

    def split(self, texts: pa.Array) -> PreTokens:
        """Split texts into pre-tokens. `texts` must not contain nulls."""
        data, text_offsets = text_bytes(self._prepared(texts))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        if len(data):
            is_boundary[:-1] |= self._cuts(data, is_boundary[:-1])
        boundaries = np.flatnonzero(is_boundary)
        encoded = strings_from_bytes(data, boundaries).dictionary_encode()
        return PreTokens(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(boundaries, text_offsets),
        )

    def merge(self, pre_tokens: pa.Array) -> pa.ListArray:
        """Return the token ids of each pre-token, calling the underlying library in batches."""
        batches = (
            pre_tokens[start : start + _MERGE_BATCH_SIZE]
            for start in range(0, len(pre_tokens), _MERGE_BATCH_SIZE)
        )
        merged = (
            pa.array(self._merge(batch.to_pylist()), self._ids.type)
            for batch in batches
        )
        return pa.concat_arrays([self._ids[:0], *merged])

    def merge_cached(self, distinct: pa.Array) -> pa.ListArray:
        """Like `merge`, but call the library only for cache misses. The pre-tokens must be distinct."""
        input_indices = (
            pc.index_in(self._known, value_set=distinct).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(distinct), -1)
        cache_indices[input_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._known) + np.arange(len(misses))

        new_keys = distinct.take(misses)
        ids = pa.concat_arrays([self._ids, self.merge(new_keys)])
        keys = pa.concat_arrays([self._known, new_keys])
        use_counts = np.concatenate([self._uses, np.zeros(len(misses), np.int32)])
        use_counts[cache_indices] += 1
        result = ids.take(cache_indices)
        while keys.nbytes + ids.nbytes > CACHE_BYTES:
            most_used = np.sort(
                np.argsort(-use_counts, kind="stable")[: len(use_counts) * 2 // 3]
            )
            keys = keys.take(most_used)
            ids = ids.take(most_used)
            use_counts = (use_counts[most_used] + 1) // 2
        self._known, self._ids, self._uses = keys, ids, use_counts
        return result

    def encode(self, texts: pa.Array, eos_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, each terminated by `eos_id`, and the per-text offsets."""
        distinct, codes, offsets = self.split(texts)
        merged = self.merge_cached(distinct).take(codes)
        offsets = merged.offsets.to_numpy()[offsets].astype(np.int64)
        return np.insert(
            merged.flatten().to_numpy(), offsets[1:], eos_id
        ), offsets + np.arange(len(offsets))


def _byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


def _byte_pair_indices(data: np.ndarray) -> np.ndarray:
    """Map each pair of adjacent bytes to an index into a flattened 256x256 lookup table."""
    return data[:-1].astype(np.uint16) << 8 | data[1:]


def _byte_level_alphabet() -> str:
    """Return the byte-level BPE alphabet: visible bytes map to themselves, the rest to code points from 256 up."""
    unused_code_points = iter(range(256, 512))
    return "".join(
        chr(
            byte if byte != 32 and chr(byte).isprintable() else next(unused_code_points)
        )
        for byte in range(256)
    )


class JsonTokenizer(Tokenizer):
    """Tokenizer backed by a Hugging Face `tokenizers` model.

    Texts are only split for models that use the standard ByteLevel pre-tokenizer regex. Any other model
    treats each text as a single pre-token, which is slower but still exact.
    """

    # UTF-8 lead bytes of all non-ASCII whitespace characters.
    _WIDE_SPACE_LEADS = b"\xc2\xe1\xe2\xe3"
    # Latin, Greek and Cyrillic ranges that are classified as letters in every Unicode version.
    _PLAIN_WORD = re.compile(
        r" ?[A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u024f\u03a3-\u03ce\u0400-\u0481]+"
    )
    _BYTE_LETTERS = _byte_level_alphabet()

    def __init__(self, content: bytes) -> None:
        super().__init__()
        self._library = tokenizers.Tokenizer.from_buffer(content)
        self._library.no_truncation()
        self._library.no_padding()
        self.vocabulary_size = max(self._library.get_vocab().values()) + 1

        config = json.loads(content)
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        whitespace, punctuation = " \t\n\r", ".,;:!?"
        self._may_cut = (
            (
                pre_tokenizer.get("type"),
                pre_tokenizer.get("use_regex"),
                pre_tokenizer.get("add_prefix_space"),
            )
            == ("ByteLevel", True, False)
            and config["normalizer"] is None
            and not any(
                token["lstrip"] or token["rstrip"] or token["single_word"]
                for token in added_tokens
            )
            and not any(
                token["content"].isalpha()
                or set(token["content"]) & set(whitespace + punctuation)
                for token in added_tokens
            )
        )
        added_lead_bytes = b"".join(
            token["content"].encode()[:1] for token in added_tokens
        )
        is_regular_byte = ~_byte_mask(
            bytes(range(33)) + self._WIDE_SPACE_LEADS + added_lead_bytes
        )
        self._ends_space = np.outer(
            _byte_mask(whitespace.encode()), is_regular_byte
        ).ravel()
        self._ends_word = np.outer(
            _byte_mask(string.ascii_letters.encode()), _byte_mask(punctuation.encode())
        ).ravel()

    def vocabulary(self) -> list[str]:
        return [
            self._library.decode([token_id], skip_special_tokens=False)
            for token_id in range(self.vocabulary_size)
        ]

    def _merge(self, pre_tokens: list[str]) -> list[list[int]]:
        # Plain words need no further splitting, and calling the model directly is several times faster than the pipeline.
        tokenize = self._library.model.tokenize
        encode = self._library.encode
        return [
            (
                [
                    token.id
                    for token in tokenize(
                        codecs.charmap_decode(
                            text.encode(), "strict", self._BYTE_LETTERS
                        )[0]
                    )
                ]
                if self._may_cut and self._PLAIN_WORD.fullmatch(text)
                else encode(text, add_special_tokens=False).ids
            )
            for text in pre_tokens
        ]

    def _cuts(self, data: np.ndarray, is_text_start: np.ndarray) -> np.ndarray:
        # The regex splits off the last character of a whitespace run followed by other text. A space attaches to
        # that text; any other whitespace becomes its own pre-token. It also splits between letters and punctuation.
        is_boundary = np.zeros(len(data), bool)
        if self._may_cut:
            byte_pairs = _byte_pair_indices(data)
            is_boundary[:-1] = self._ends_space[byte_pairs] & ~is_text_start[1:]
            is_boundary[1:] |= (
                is_boundary[:-1] & (data[:-1] != ord(" "))
            ) | self._ends_word[byte_pairs]
        return is_boundary


class SentencePieceTokenizer(Tokenizer):
    """Tokenizer backed by a SentencePiece model with byte fallback and no normalisation beyond escaping spaces.

    Texts are split at every character boundary where the two adjacent bytes never occur as a pair in any piece.
    """

    def __init__(self, content: bytes) -> None:
        super().__init__()
        self._library = processor = sentencepiece.SentencePieceProcessor(
            model_proto=content
        )
        self.vocabulary_size = processor.get_piece_size()
        self._adds_blank = processor.normalize("a") == f"{_SPACE_MARKER}a"
        probe = " A  \N{LATIN SMALL LIGATURE FI}\te\N{COMBINING ACUTE ACCENT}\n "
        expected = (" " * self._adds_blank + probe).replace(" ", _SPACE_MARKER)
        if processor.normalize(probe) != expected or not processor.is_byte(
            processor.piece_to_id("<0x00>")
        ):
            raise ValueError(
                "the model must have byte fallback and must not normalise text"
            )

        self._separable = np.tile(~_byte_mask(bytes(range(0x80, 0xC0))), 256)
        data, offsets = text_bytes(pa.array(self.vocabulary()))
        self._separable[np.delete(_byte_pair_indices(data), offsets[1:-1] - 1)] = False
        # A sentinel that occurs in no piece. Prepending it isolates a pre-token from SentencePiece's dummy prefix space.
        self._shield = chr(np.setdiff1d(np.arange(1, 128), data)[0])

    def vocabulary(self) -> list[str]:
        processor = self._library
        return [
            processor.id_to_piece(piece_id).replace(_SPACE_MARKER, " ")
            for piece_id in range(self.vocabulary_size)
            if not (
                processor.is_byte(piece_id)
                or processor.is_control(piece_id)
                or processor.is_unknown(piece_id)
            )
        ]

    def _prepared(self, texts: pa.Array) -> pa.Array:
        texts = pc.replace_substring(texts, _SPACE_MARKER, " ")
        if not self._adds_blank:
            return texts
        return pc.if_else(
            pc.equal(pc.binary_length(texts), 0),
            texts,
            pc.binary_replace_slice(texts, 0, 0, " "),
        )

    def _merge(self, pre_tokens: list[str]) -> list[list[int]]:
        prefix_length = len(self._library.encode(self._shield))
        prefixed_ids = self._library.encode(
            [self._shield + pre_token for pre_token in pre_tokens], num_threads=1
        )
        return [ids[prefix_length:] for ids in prefixed_ids]

    def _cuts(self, data: np.ndarray, is_text_start: np.ndarray) -> np.ndarray:
        return np.concatenate([[True], self._separable[_byte_pair_indices(data)]])


@functools.lru_cache(maxsize=1)
def open_tokenizer(file: TokenizerFile) -> Tokenizer:
    """Load the tokenizer for `file`. Each worker reuses the most recent one, and its merge cache, across tasks."""
    return (
        JsonTokenizer(file.content)
        if file.suffix == ".json"
        else SentencePieceTokenizer(file.content)
    )
