"""Exact token counts with a fast path for single-token words.

Most words in a corpus are single tokens. The vocabulary strings that encode to exactly one token are
precomputed before the corpus is read. Pre-tokens in that set count as one token and skip the merge step.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from grainwise.llm.tasks import BatchColumns, sizes_to_bounds, map_texts, select_texts
from grainwise.llm.tokenizing import Tokenizer, TokenizerFile, open_tokenizer


def find_single_token_strings(tokenizer: Tokenizer) -> pa.Array:
    """Return the vocabulary strings that encode to exactly one token in isolation.

    Vocabulary membership is not sufficient, since the merge order can make an entry unreachable. Each
    string is therefore checked against the tokenizer.
    """
    strings = pa.array(tokenizer.vocabulary(), pa.large_string()).unique()
    return strings.filter(pc.equal(tokenizer.merge(strings).value_lengths(), 1))


def count_tokens_per_text(
    tokenizer: Tokenizer, single_token_strings: pa.Array, texts: pa.Array
) -> np.ndarray:
    """Return the token count of each text, merging only pre-tokens that are not in `single_token_strings`."""
    distinct, codes, offsets = tokenizer.split(texts)
    merge_indices = np.flatnonzero(
        ~pc.is_in(distinct, value_set=single_token_strings).to_numpy(
            zero_copy_only=False
        )
    )
    token_counts = np.ones(len(distinct), np.int32)
    token_counts[merge_indices] = (
        tokenizer.merge_cached(distinct.take(merge_indices)).value_lengths().to_numpy()
    )
    return np.diff(sizes_to_bounds(token_counts[codes])[offsets])


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return `doc_id`, `n_bytes` (UTF-8) and `n_tokens` for every row of `docs`, in one pass without a shuffle.

    Counts match the underlying tokenizer library on the full `text`, with no BOS or EOS token and with the
    library's default handling of special tokens. Null text is treated as empty and has zero tokens.
    Duplicate rows and rows with a null `doc_id` are counted like any other.
    """
    tokenizer_file = TokenizerFile.read(tokenizer_path)
    # Safe to broadcast: the vocabulary size does not depend on the corpus size.
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        (tokenizer_file, find_single_token_strings(open_tokenizer(tokenizer_file)))
    )

    def count_batch(batch: pa.RecordBatch) -> BatchColumns:
        broadcast_file, single_token_strings = tokenizer_broadcast.value
        counts = count_tokens_per_text(
            open_tokenizer(broadcast_file), single_token_strings, batch["text"]
        )
        return batch["doc_id"], pc.binary_length(batch["text"]), counts

    return map_texts(
        select_texts(docs),
        count_batch,
        "doc_id bigint, n_bytes bigint, n_tokens bigint",
    )
