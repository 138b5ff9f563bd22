"""Sets of word shingles, and the bounds that a Jaccard threshold puts on them."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallyhouse.llm.support import arrays

_LONG_WORD_BYTES = 32


@dataclass(frozen=True)
class Similarity:
    """Two texts link if they share `percent` or more of their distinct `words`-word shingles.

    The tests use integers only, and work on columns, arrays and numbers alike.
    """

    words: int = 5
    percent: int = 75

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "words must be positive, and percent above 0 and at most 100."
            )

    def is_enough(self, overlap, size, other_size):
        """Whether sets of these sizes link if they have `overlap` shingles in common."""
        return (100 + self.percent) * overlap >= self.percent * (size + other_size)

    def may_be_enough(self, overlap, size):
        """Whether a set links to any other at all with only `overlap` shingles in common."""
        return 100 * overlap >= self.percent * size

    def needed(self, size, other_size):
        """The least overlap with which sets of these sizes link; not for columns."""
        return -(-self.percent * (size + other_size) // (100 + self.percent))


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The row and 64-bit hash of each text's distinct shingles, by row.

    A text of fewer than `width` words has its whole sequence as its one shingle.
    """
    rows, words = _word_hashes(texts)
    lengths = np.bincount(rows, minlength=len(texts))
    to_end = arrays.lengths_to_offsets(lengths)[1:][rows] - np.arange(len(words))
    shingles = words
    for ahead in range(1, width):
        longer = arrays.splitmix64(shingles) + np.roll(words, -ahead)
        shingles = np.where(to_end > ahead, longer, shingles)
    is_whole = to_end >= np.minimum(lengths, width)[rows]
    rows = rows[is_whole]
    shingles = arrays.splitmix64(shingles[is_whole])
    for own in np.split(shingles, np.flatnonzero(arrays.is_run_start(rows))):
        own.sort()
    distinct = arrays.is_run_start(rows) | arrays.is_run_start(shingles)
    return rows[distinct], shingles[distinct]


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The row and hash of every word. All but the longest are hashed where they lie."""
    data, offsets = arrays.to_byte_buffer(pc.ascii_lower(texts))
    in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    is_cut = np.zeros(len(data) + 1, bool)
    is_cut[1:-1] = in_word[1:] != in_word[:-1]
    is_cut[offsets] = True
    starts = np.flatnonzero(is_cut[:-1] & in_word)
    lengths = np.flatnonzero(is_cut[1:] & in_word) + 1 - starts

    hashes = arrays.splitmix64(
        arrays.pack_leading_bytes(data, starts, lengths)
    ) + lengths.view(np.uint64)
    for done in range(8, _LONG_WORD_BYTES, 8):
        more = np.flatnonzero(lengths > done)
        further = arrays.pack_leading_bytes(
            data, starts[more] + done, lengths[more] - done
        )
        hashes[more] = arrays.splitmix64(hashes[more]) + further
    for word in np.flatnonzero(lengths > _LONG_WORD_BYTES).tolist():
        hashes[word] = xxhash.xxh3_64_intdigest(
            data[starts[word] : starts[word] + lengths[word]]
        )
    return arrays.offsets_to_row_ids(np.searchsorted(starts, offsets)), hashes
