"""The first step of the rare-first order: which shingles occur in a single document only.

Those come first in every prefix and can match nothing. A text whose whole prefix consists of them
has no candidates, and most texts of a corpus are like that. Finding them takes a count of all
shingles, so shingles travel packed, six bytes each, rather than as rows:

1. Each slice of documents sends its distinct shingles to hash buckets, as short codes together
   with their owner in the slice. A shingle that is common goes only once per slice.
2. Each bucket answers every slice with the owners of the codes that it saw only once.
3. The answers are tallied against the slice's roster, which has travelled along.

Two shingles with the same code, or an answer that misses its slice after a retry, can only make a
text look less unique than it is. It then takes part in the join, so no link is ever lost.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm.jaccard.shingles import Similarity, shingle_sets
from tallyhouse.llm.support import arrays

_SLICE_BYTES = 1 << 22
_TEXT_BYTES_PER_BUCKET = 1 << 24
# Beyond this many, a task takes several buckets, one after the other.
_MAX_PARTITIONS = 1 << 16
_MULTIPLE_OWNERS = 0xFFFF
_MESSAGE_SCHEMA = pa.schema(
    {
        "bucket": pa.int32(),
        "slice": pa.binary(),
        "codes": pa.binary(),
        "owners": pa.binary(),
        "roster": pa.binary(),
    }
)
_ROSTER_DTYPE = np.dtype([("owner", "<u2"), ("size", "<i8"), ("fingerprint", "V16")])


def find_isolated_texts(
    texts: DataFrame, text_bytes: int, similarity: Similarity
) -> DataFrame:
    """The `fingerprint` and `size` of texts whose prefix holds no shingle of another document.

    Args:
        texts: `text` and its 16-byte `fingerprint`, for every document.
        text_bytes: Their total length, which sets the number of buckets.
        similarity: What counts as a link.
    """
    buckets = 1 + text_bytes // _TEXT_BYTES_PER_BUCKET
    message = from_arrow_schema(_MESSAGE_SCHEMA)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in arrays.iter_row_ranges(batch["text"], _SLICE_BYTES):
                yield from _messages(batch[rows], buckets, similarity)

    def tally(answers: pa.Table) -> pa.Table:
        return _aggregate_responses(answers, similarity)

    return (
        texts.select("fingerprint", "text")
        .mapInArrow(send, message)
        .repartitionById(min(buckets, _MAX_PARTITIONS), "bucket")
        .groupBy("bucket")
        .applyInArrow(_build_responses, message)
        .groupBy("slice")
        .applyInArrow(tally, "fingerprint binary, size bigint")
        # A retried task may slice its input anew, and so put a text on a second roster.
        .distinct()
    )


def _messages(
    docs: pa.RecordBatch, buckets: int, similarity: Similarity
) -> Iterator[pa.RecordBatch]:
    rows, shingles = shingle_sets(arrays.plain(docs["text"]), similarity.words)
    packed = np.sort(shingles << np.uint64(16) | rows.astype(np.uint64))
    keys = packed >> np.uint64(16)
    owners = packed.astype(np.uint16)
    is_first = arrays.is_run_start(keys)
    is_alone = _is_singleton(keys)

    roster = np.empty(len(docs), _ROSTER_DTYPE)
    roster["owner"] = np.arange(len(docs))
    roster["size"] = np.bincount(rows, minlength=len(docs))
    roster["fingerprint"] = arrays.to_byte_buffer(docs["fingerprint"])[0].view("V16")
    name = xxhash.xxh3_128_digest(roster.tobytes())
    shared = np.bincount(owners[~is_alone], minlength=len(docs))
    hopeful = roster[~similarity.may_be_enough(shared, roster["size"])]
    if len(hopeful):
        home = int.from_bytes(name) % buckets
        yield pa.record_batch(
            [[home], [name], [b""], [b""], [hopeful.tobytes()]], _MESSAGE_SCHEMA
        )

    owners[~is_alone] = _MULTIPLE_OWNERS
    keys, owners = keys[is_first], owners[is_first]
    bucket = ((keys >> np.uint64(20)).astype(np.int64) * buckets) >> 28
    starts = np.flatnonzero(arrays.is_run_start(bucket))
    cuts = np.append(starts, len(keys))
    codes = arrays.to_binary_array(keys.astype(np.uint32), cuts)
    owners = arrays.to_binary_array(owners, cuts)
    names, no_roster = (pa.repeat(value, len(starts)) for value in (name, b""))
    addresses = bucket[starts].astype(np.int32)
    yield pa.record_batch([addresses, names, codes, owners, no_roster], _MESSAGE_SCHEMA)


def _build_responses(messages: pa.Table) -> pa.Table:
    codes = arrays.to_byte_buffer(messages["codes"])[0].view(np.uint32)
    owner_bytes, byte_offsets = arrays.to_byte_buffer(messages["owners"])
    owners = owner_bytes.view(np.uint16)
    packed = codes.astype(np.uint64) << np.uint64(32) | np.arange(
        len(codes), dtype=np.uint64
    )
    packed.sort()
    is_unique = np.zeros(len(codes), bool)
    is_unique[packed.astype(np.uint32)] = _is_singleton(packed >> np.uint64(32))
    is_unique &= owners != _MULTIPLE_OWNERS
    found = arrays.to_binary_array(
        owners[is_unique], arrays.lengths_to_offsets(is_unique)[byte_offsets // 2]
    )
    no_codes = pa.repeat(b"", len(messages))
    answers = pa.table(
        [messages["bucket"], messages["slice"], no_codes, found, messages["roster"]],
        schema=_MESSAGE_SCHEMA,
    )
    return answers.filter((pc.field("owners") != b"") | (pc.field("roster") != b""))


def _aggregate_responses(answers: pa.Table, similarity: Similarity) -> pa.Table:
    roster = np.unique(arrays.to_byte_buffer(answers["roster"])[0].view(_ROSTER_DTYPE))
    owners = arrays.to_byte_buffer(answers["owners"])[0].view(np.uint16)
    unique = np.bincount(owners, minlength=arrays.SLICE_ROWS)[roster["owner"]]
    isolated = roster[
        ~similarity.may_be_enough(roster["size"] - unique, roster["size"])
    ]
    fingerprints = pa.array(isolated["fingerprint"].tolist(), pa.binary())
    return pa.table({"fingerprint": fingerprints, "size": isolated["size"].copy()})


def _is_singleton(ordered: np.ndarray) -> np.ndarray:
    starts = arrays.is_run_start(ordered)
    return starts & np.roll(starts, -1)
