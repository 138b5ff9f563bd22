"""Utilities for processing Arrow columns as NumPy arrays inside Spark tasks."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 1 << 21
SLICE_ROWS = 4096

# Start-of-text and end-of-text sentinels. These byte values never occur in valid UTF-8.
BEFORE_TEXT, END_OF_TEXT = 0xFE, 0xFF
_WINDOW_BYTES = 1 << 18
_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def plain(texts: pa.Array | pa.ChunkedArray) -> pa.LargeStringArray:
    """Return the texts as one contiguous array, with nulls replaced by empty strings.

    Offsets are rebased to 0 because some Arrow kernels misread a cast slice that starts elsewhere.
    """
    return to_large_binary_array(*to_byte_buffer(pc.fill_null(texts, ""))).view(
        pa.large_string()
    )


def to_byte_buffer(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array, and its zero-based offsets."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if len(values) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_large_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Split `data` at `offsets` into a large binary array, without copying the data."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Like `to_large_binary_array`, but cast to the type Spark expects for a binary column."""
    return to_large_binary_array(values, offsets).cast(pa.binary())


def iter_row_ranges(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices of at most `max_bytes`. An oversized text gets its own slice."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy()
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(texts):
        max_end = int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        end = min(max(max_end, start + 1), start + SLICE_ROWS)
        yield slice(start, end)
        start = end


def iter_text_slices(
    batches: Iterable[pa.Array], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield the texts in slices that bound task memory, with nulls replaced by empty strings."""
    for texts in batches:
        for row_range in iter_row_ranges(texts, max_bytes):
            yield plain(texts[row_range])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element, given the row offsets."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def to_list_array(
    row_ids: np.ndarray, values: pa.Array | np.ndarray, row_count: int
) -> pa.ListArray:
    """Group values into one list per row. The values must be sorted by row index."""
    offsets = lengths_to_offsets(np.bincount(row_ids, minlength=row_count))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask of the elements that start a run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values, using the SplitMix64 constants."""
    shifted = values >> np.uint64(30)
    values = values ^ shifted
    for factor, shift in ((0xBF58476D1CE4E5B9, 27), (0x94D049BB133111EB, 31)):
        values *= np.uint64(factor)
        values ^= np.right_shift(values, np.uint64(shift), out=shifted)
    return values


def pack_leading_bytes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Pack up to eight bytes from each start offset into a uint64, zeroing any past the length."""
    padded = np.concatenate([data, np.zeros(16, np.uint8)])
    sliding_windows = np.ndarray(len(data) + 9, "<u8", padded, 0, (1,))
    return sliding_windows[starts] & _BYTE_MASKS.take(lengths, mode="clip")


def hash_values(values: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string or binary value."""
    blobs = values.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, blobs), np.uint64, len(blobs))


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Split on ASCII whitespace and return row indices and dictionary-encoded words, in order."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    row_ids = word_lists.value_parent_indices().to_numpy()[is_word]
    return row_ids, words.dictionary_encode().filter(is_word)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase A-Z, split on ASCII whitespace and return row indices and word hashes, in order."""
    row_ids, words = split_words(pc.ascii_lower(texts))
    return row_ids, hash_values(words.dictionary)[words.indices.to_numpy()]


def iter_byte_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row index and n-gram for every byte and end-of-text marker, in bounded chunks.

    Each n-gram is a uint64 with the current byte in its highest eight bits, followed by the seven
    preceding bytes.
    """
    prefix, suffix, separator = (
        pa.scalar(bytes(part), pa.large_binary())
        for part in ([BEFORE_TEXT] * 7, [END_OF_TEXT], [])
    )
    data, offsets = to_byte_buffer(
        pc.binary_join_element_wise(
            prefix, texts.cast(pa.large_binary()), suffix, separator
        )
    )
    for start in range(7, len(data), _WINDOW_BYTES):
        stop = min(start + _WINDOW_BYTES, len(data))
        ngrams = np.ndarray(stop - start, "<u8", data, start - 7, (1,))
        not_padding = data[start:stop] != BEFORE_TEXT
        yield offsets_to_row_ids(offsets.clip(start, stop))[not_padding], ngrams.copy()[
            not_padding
        ]


def truncate_ngrams(ngrams: np.ndarray, byte_count: int) -> np.ndarray:
    """Truncate n-grams from `iter_byte_ngrams` to their most recent `byte_count` bytes."""
    return ngrams >> np.uint64(64 - 8 * byte_count)
