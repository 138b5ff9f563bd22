"""Token counting with a byte-level BPE vocabulary."""

import base64
import os
from collections.abc import Iterator
from contextlib import suppress
from functools import cached_property

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from tallyhouse.llm.support.arrays import (
    to_large_binary_array,
    pack_leading_bytes,
    lengths_to_offsets,
    to_byte_buffer,
    splitmix64,
    iter_text_slices,
)
from tallyhouse.sources.files import read_text

VOCABULARY_SETTING = "spark.tallyhouse.vocabulary"
DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

# Pre-tokenizer regex for the GPT-2 family of vocabularies.
PRE_TOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Match whitespace in chunks, since a run of a million characters would overflow the regex stack.
_CHUNKED_PRE_TOKENIZER_PATTERN = PRE_TOKENIZER_PATTERN.replace(
    r"\s+(?!\S)", r"(?:\s{256})*\s{1,256}(?!\S)"
)

_REMEMBERED_WORDS = 1 << 21
# The longest word that fits in two 64-bit cache keys along with its length byte.
_MAX_CACHED_WORD_BYTES = 15


def load_ranks(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Load and broadcast the BPE merge ranks from a `.tiktoken` file.

    The path defaults to the `VOCABULARY_SETTING` config value, falling back to
    `DEFAULT_VOCABULARY` in `$TOKENIZER_DIR`.
    """
    path = path or spark.conf.get(VOCABULARY_SETTING, None)
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                f"Set {VOCABULARY_SETTING} to a .tiktoken file, or the environment variable"
                f" TOKENIZER_DIR to a folder with {DEFAULT_VOCABULARY}."
            )
        path = f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{DEFAULT_VOCABULARY}"
    entries = map(str.split, read_text(spark, path).splitlines())
    return spark.sparkContext.broadcast(
        MergeRanks((base64.b64decode(token), int(rank)) for token, rank in entries)
    )


class MergeRanks(dict):
    """Mapping from token to merge rank. Each worker reuses its broadcast copy across tasks."""

    @cached_property
    def counter(self) -> "TokenCounter":
        """Return a token counter whose word cache persists for the lifetime of this copy."""
        return TokenCounter(self)


class TokenCounter:
    """Counts tokens inside a Spark task. Special tokens are treated as ordinary text."""

    def __init__(self, ranks: dict[bytes, int]):
        self._encode = tiktoken.Encoding(
            "counter",
            pat_str=_CHUNKED_PRE_TOKENIZER_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        ).encode_ordinary
        self._token_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
        self._token_bytes[list(ranks.values())] = list(map(len, ranks))
        # Direct-mapped cache: each slot holds both keys and the token count of its latest word.
        self._known = np.zeros((_REMEMBERED_WORDS, 3), np.uint64)

    def count(self, text: str) -> int:
        """Return the number of tokens in a single text."""
        return len(self._encode(text))

    def count_all(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text, encoding only the words that miss the cache.

        No pre-token spans a visible ASCII character and a following space, so texts can be split
        there without changing their tokenization.
        """
        data, offsets = to_byte_buffer(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (data[1:] == ord(" ")) & _is_visible_ascii(data[:-1])
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        starts = boundaries[:-1]
        lengths = np.minimum(np.diff(boundaries), _MAX_CACHED_WORD_BYTES + 1)
        head = pack_leading_bytes(data, starts, lengths)
        tail = pack_leading_bytes(data, starts + 8, lengths - 8) << 8 | lengths.view(
            np.uint64
        )
        slots = (
            splitmix64(splitmix64(head) + tail).view(np.int64) & _REMEMBERED_WORDS - 1
        )
        cached_head, cached_tail, counts = self._known.take(slots, axis=0).T

        misses = np.flatnonzero((cached_head != head) | (cached_tail != tail))
        words = to_large_binary_array(data, boundaries).take(misses).dictionary_encode()
        counts[misses] = self._count_words(words.dictionary)[words.indices.to_numpy()]
        cacheable = misses[lengths[misses] <= _MAX_CACHED_WORD_BYTES]
        self._known[slots[cacheable]] = np.stack(
            [head[cacheable], tail[cacheable], counts[cacheable]], axis=1
        )
        return np.diff(lengths_to_offsets(counts)[np.searchsorted(boundaries, offsets)])

    def _count_words(self, words: pa.Array) -> np.ndarray:
        """Count tokens per word, encoding in one call the words that can be safely concatenated."""
        data, offsets = to_byte_buffer(words)
        is_batchable = (data[offsets[:-1]] == ord(" ")) & _is_visible_ascii(
            data[offsets[1:] - 1]
        )
        batch_data, batch_offsets = to_byte_buffer(words.filter(is_batchable))
        counts = np.zeros(len(words), np.int64)
        with suppress(UnicodeDecodeError):
            token_ends = self._token_bytes[
                self._encode(batch_data.tobytes().decode())
            ].cumsum()
            counts[is_batchable] = np.diff(
                np.searchsorted(token_ends, batch_offsets, "right")
            )
        remaining_words = words.filter(counts == 0).to_pylist()
        counts[counts == 0] = [
            self.count(word.decode(errors="replace")) for word in remaining_words
        ]
        return counts


def _is_visible_ascii(data: np.ndarray) -> np.ndarray:
    return (data > ord(" ")) & (data <= ord("~"))


def token_count(text: Column | str, ranks: Broadcast) -> Column:
    """Return a column with the number of tokens in `text`, or 0 if it is null."""

    @arrow_udf("bigint")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = ranks.value.counter
        for texts in iter_text_slices(batches):
            yield pa.array(counter.count_all(texts))

    return count_tokens(text)
