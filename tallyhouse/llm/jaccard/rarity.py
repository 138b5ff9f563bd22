"""Sort shingles by ascending document frequency for texts that may have a near duplicate.

A token is a shingle hash prefixed with seven bits of log-scaled document frequency, so rare tokens
sort first. As in the `census` module, shingles are shuffled in packed binary form instead of as
rows. Each slice of sets sends its distinct shingles and their counts to hash buckets, so a common
shingle is sent only once per slice. The buckets respond with tokens for the shingles that occur in
more than one set.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.jaccard.shingles import Similarity
from tallyhouse.llm.support import arrays

CLASSES_PER_DOUBLING = 3

_HASH_BITS = 56
_SHINGLES_PER_BUCKET = 1 << 20
_MAX_PARTITIONS = 1 << 16


def sort_tokens_by_frequency(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Return `node`, `size` and sorted `tokens` for each set with enough shared shingles to match.

    Shingles that occur in only one set are omitted.

    Args:
        sets: Materialized DataFrame with `node`, `size`, `shingles` (packed 64-bit hashes) and a
            `slice` id that groups adjacent rows into chunks of bounded total size.
        similarity: Similarity settings that define a match.
    """
    buckets = 1 + (sets.agg(F.sum("size")).first()[0] or 0) // _SHINGLES_PER_BUCKET

    def emit_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts = np.flatnonzero(
                arrays.is_run_start(batch["slice"].to_numpy())
            ).tolist()
            for start, end in zip(starts, [*starts[1:], len(batch)]):
                yield _build_token_requests(batch[start:end], buckets)

    def sort_slice_tokens(slice_sets: pa.Table, responses: pa.Table) -> pa.Table:
        return _ordered(slice_sets, responses, similarity)

    responses = (
        sets.select("slice", "shingles")
        .mapInArrow(
            emit_requests, "bucket int, asker bigint, hashes binary, counts binary"
        )
        .repartitionById(min(buckets, _MAX_PARTITIONS), "bucket")
        .groupBy("bucket")
        .applyInArrow(_build_token_responses, "asker bigint, tokens binary")
    )
    return (
        sets.select("slice", "node", "size", "shingles")
        .groupBy("slice")
        .cogroup(responses.groupBy("asker"))
        .applyInArrow(
            sort_slice_tokens, "node bigint, size bigint, tokens array<bigint>"
        )
    )


def _extract_hashes(sets: pa.Table | pa.RecordBatch) -> np.ndarray:
    packed = arrays.to_byte_buffer(sets["shingles"])[0].view(np.uint64)
    return (packed >> np.uint64(64 - _HASH_BITS)).view(np.int64)


def _build_token_requests(sets: pa.RecordBatch, buckets: int) -> pa.RecordBatch:
    hashes, counts = np.unique(_extract_hashes(sets), return_counts=True)
    bucket_ids = (hashes >> _HASH_BITS - 28) * buckets >> 28
    starts = np.flatnonzero(arrays.is_run_start(bucket_ids))
    offsets = np.append(starts, len(hashes))
    return pa.record_batch(
        {
            "bucket": bucket_ids[starts].astype(np.int32),
            "asker": pa.repeat(sets["slice"][0], len(starts)),
            "hashes": arrays.to_binary_array(hashes, offsets),
            "counts": arrays.to_binary_array(counts.astype(np.uint32), offsets),
        }
    )


def _build_token_responses(questions: pa.Table) -> pa.Table:
    packed, byte_offsets = arrays.to_byte_buffer(questions["hashes"])
    hashes = packed.view(np.int64)
    counts = arrays.to_byte_buffer(questions["counts"])[0].view(np.uint32)
    hash_indices = pa.array(hashes).dictionary_encode().indices.to_numpy()
    doc_freqs = np.bincount(hash_indices, counts)[hash_indices]
    is_shared = doc_freqs > 1
    freq_classes = np.minimum(
        np.log2(doc_freqs[is_shared]) * CLASSES_PER_DOUBLING, 127
    ).astype(np.int64)
    tokens = freq_classes << _HASH_BITS | hashes[is_shared]
    offsets = arrays.lengths_to_offsets(is_shared)[byte_offsets // 8]
    return pa.table(
        {"asker": questions["asker"], "tokens": arrays.to_binary_array(tokens, offsets)}
    )


def _ordered(sets: pa.Table, responses: pa.Table, similarity: Similarity) -> pa.Table:
    shared_tokens = arrays.to_byte_buffer(responses["tokens"])[0].view(np.int64)
    token_indices = pc.index_in(
        _extract_hashes(sets), value_set=pa.array(shared_tokens & (1 << _HASH_BITS) - 1)
    )
    sizes = sets["size"].to_numpy()
    row_ids = arrays.offsets_to_row_ids(arrays.lengths_to_offsets(sizes))[
        token_indices.is_valid().to_numpy(False)
    ]
    tokens = shared_tokens[token_indices.drop_null().to_numpy()]
    for row_tokens in np.split(tokens, np.flatnonzero(arrays.is_run_start(row_ids))):
        row_tokens.sort()
    token_lists = arrays.to_list_array(row_ids, tokens, len(sets))
    can_match = similarity.may_be_enough(
        np.bincount(row_ids, minlength=len(sets)), sizes
    ) & (sizes > 0)
    return (
        sets.select(["node", "size"])
        .append_column("tokens", token_lists)
        .filter(can_match)
    )
