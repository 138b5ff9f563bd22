"""Token counts that follow edits without encoding the whole text again.

A text is held as segments, each a run of whole pre-tokens, at the leaves of a tree that sums their
characters and tokens. An edit finds its segments by the character sums. Only those are encoded
again, together with the segments that hold the character on either side, and then the sums above
them are updated.

Counts are exact. Segments are cut only between two characters that no pre-token spans, whatever
stands around them, so an edit cannot change the tokens beyond the next such cut.
"""

import re
from collections.abc import Callable, Iterator
from itertools import accumulate, pairwise, zip_longest

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, struct, transform
from pyspark.sql.pandas.types import from_arrow_type

from tallyhouse.llm.support.arrays import iter_row_ranges
from tallyhouse.llm.support.frames import expand_struct
from tallyhouse.llm.support.tokenizer import TokenCounter, load_ranks

EDITS_SCHEMA = "array<struct<start bigint, length bigint, replacement string>>"

# A pre-token always ends before white space, and between a letter or digit and punctuation.
_SAFE_SPLIT_PATTERN = r"\S(?=[ \t\n])|[^\W_](?=[.,;:!?/()\-。，、])"
_SUMS_TYPE = pa.list_(pa.int32())
_TREE_TYPE = pa.struct(
    {"checksum": pa.int64(), "chars": _SUMS_TYPE, "tokens": _SUMS_TYPE}
)
_COUNT_RESULT_TYPE = pa.struct(
    {
        "text": pa.string(),
        "n_tokens": pa.int64(),
        "token_tree": _TREE_TYPE,
        "n_tokens_before": pa.int64(),
        "n_edits": pa.int64(),
        "n_chars_reencoded": pa.int64(),
    }
)


def count_tokens(
    docs: DataFrame, *, vocabulary: str | None = None, segment_chars: int = 128
) -> DataFrame:
    """`docs` with the `n_tokens` of their `text`, and the `token_tree` to keep for later edits."""
    counted = _build_count_column(
        docs, lit(None).cast(EDITS_SCHEMA), None, vocabulary, segment_chars
    )
    return expand_struct(
        docs,
        counted.dropFields(*set(_COUNT_RESULT_TYPE.names) - {"n_tokens", "token_tree"}),
    )


def apply_edits(
    docs: DataFrame,
    edits: Column | str = "edits",
    *,
    tree: str | None = None,
    vocabulary: str | None = None,
    segment_chars: int = 128,
) -> DataFrame:
    """Edit every `text` and bring its token count up to date, without a shuffle.

    Args:
        docs: The documents.
        edits: A list of `EDITS`, applied in turn. Each replaces `length` characters from `start`
            on, counted from 0 in the text as the earlier edits left it. A range is cut to fit the
            text, a null length or replacement is empty, and an edit without a start is skipped.
        tree: The column with each text's stored tree. A tree is built afresh if it is missing, or
            was made for another text or vocabulary.
        vocabulary: The path of a `.tiktoken` file; see `load_ranks` for the default.
        segment_chars: The usual length of a segment.

    Returns:
        `docs` with the new `text`, `n_tokens` and `token_tree`, and with `n_tokens_before`,
        `n_edits` and `n_chars_reencoded`. A null text counts as empty, and stays null unless
        something is inserted.
    """
    ordered = transform(
        edits, lambda edit: struct(edit.start, edit.length, edit.replacement)
    )
    return expand_struct(
        docs,
        _build_count_column(
            docs, ordered.cast(EDITS_SCHEMA), tree, vocabulary, segment_chars
        ),
    )


class SegmentTree:
    """The segments of one text. Node 1 is the root, and node i has the children 2i and 2i + 1."""

    def __init__(self, segments: list[str], chars: list[int], tokens: list[int]):
        self.segments = segments
        self.chars = chars
        self.tokens = tokens

    @classmethod
    def over(cls, segments: list[str], counts: list[int]) -> "SegmentTree":
        """A tree over segments with known token counts, filled up with empty ones."""
        spare = (1 << max(len(segments) - 1, 0).bit_length()) - len(segments)
        segments = segments + [""] * spare
        return cls(
            segments,
            _build_sum_tree([*map(len, segments)]),
            _build_sum_tree(counts + [0] * spare),
        )

    @classmethod
    def restored(cls, text: str, chars: list[int], tokens: list[int]) -> "SegmentTree":
        """The tree of a text, from its stored sums."""
        borders = pairwise(accumulate(chars[len(chars) // 2 :], initial=0))
        return cls([text[start:end] for start, end in borders], chars, tokens)

    def replace(
        self,
        start: int,
        end: int,
        replacement: str,
        cut: Callable[[str], list[str]],
        count: Callable[[str], int],
    ) -> int:
        """Replace a range of the text, and return the number of characters encoded for it."""
        start = min(max(start, 0), self.chars[1])
        end = min(max(end, start), self.chars[1])
        (first, offset), (last, _) = self._locate(start - 1), self._locate(end)
        old = "".join(self.segments[first : last + 1])
        new = old[: start - offset] + replacement + old[end - offset :]
        segments = cut(new)
        if len(segments) <= last + 1 - first:
            for leaf, segment in zip_longest(
                range(first, last + 1), segments, fillvalue=""
            ):
                self._set(leaf, segment, count(segment))
        else:
            counts = self.tokens[len(self.segments) :]
            counts[first : last + 1] = map(count, segments)
            self.segments[first : last + 1] = segments
            grown = self.over([*filter(None, self.segments)], [*filter(None, counts)])
            self.segments, self.chars, self.tokens = (
                grown.segments,
                grown.chars,
                grown.tokens,
            )
        return len(new)

    def _locate(self, position: int) -> tuple[int, int]:
        """The leaf with the character at `position`, or the nearest one, and where it starts."""
        position = max(0, min(position, self.chars[1] - 1))
        node, offset = 1, 0
        while node < len(self.segments):
            node *= 2
            if offset + self.chars[node] <= position:
                offset, node = offset + self.chars[node], node + 1
        return node - len(self.segments), offset

    def _set(self, leaf: int, segment: str, tokens: int) -> None:
        node = len(self.segments) + leaf
        more_chars = len(segment) - self.chars[node]
        more_tokens = tokens - self.tokens[node]
        self.segments[leaf] = segment
        while node:
            self.chars[node] += more_chars
            self.tokens[node] += more_tokens
            node //= 2


def _build_sum_tree(leaves: list[int]) -> list[int]:
    sums = [0] * len(leaves) + leaves
    for node in range(len(leaves) - 1, 0, -1):
        sums[node] = sums[2 * node] + sums[2 * node + 1]
    return sums


def _build_count_column(
    docs: DataFrame,
    edits: Column,
    tree: str | None,
    vocabulary: str | None,
    segment_chars: int,
) -> Column:
    if segment_chars < 1:
        raise ValueError("segment_chars must be positive.")
    ranks = load_ranks(docs.sparkSession, vocabulary)

    @arrow_udf(from_arrow_type(_COUNT_RESULT_TYPE))
    def edit_and_count(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        editor = _TokenTreeEditor(ranks.value, segment_chars)
        for texts, trees, edit_lists in batches:
            for rows in iter_row_ranges(texts):
                yield editor.apply(
                    *(part[rows].to_pylist() for part in (texts, trees, edit_lists))
                )

    trees = col(tree) if tree else lit(None).cast(from_arrow_type(_TREE_TYPE))
    return edit_and_count("text", trees, edits)


class _TokenTreeEditor:
    """Builds, restores and edits the trees of one task."""

    def __init__(self, ranks: dict[bytes, int], segment_chars: int):
        self._counter = TokenCounter(ranks)
        self._seed = xxhash.xxh3_64_intdigest(b"".join(ranks))
        # A short rest stays with the segment before it, so that a small insertion adds no leaf.
        rest = segment_chars // 2
        segment = (
            rf".{{{segment_chars - 1},}}?(?:{_SAFE_SPLIT_PATTERN})(?=.{{{rest}}})|.+"
        )
        self._cut = re.compile(segment, re.DOTALL).findall

    def apply(self, texts: list, kept: list, edit_lists: list) -> pa.StructArray:
        trees = self._trees([text or "" for text in texts], kept)
        return pa.array(
            [*map(self._edited, texts, trees, edit_lists)], _COUNT_RESULT_TYPE
        )

    def _checksum(self, text: str) -> int:
        return xxhash.xxh3_64_intdigest(text.encode(), self._seed) >> 1

    def _trees(
        self, texts: list[str], kept: list[dict | None]
    ) -> Iterator[SegmentTree]:
        usable = [
            old and old["checksum"] == self._checksum(text)
            for text, old in zip(texts, kept)
        ]
        fresh = [
            [] if is_usable else self._cut(text)
            for text, is_usable in zip(texts, usable)
        ]
        all_segments = pa.array(
            [part for parts in fresh for part in parts], pa.large_string()
        )
        counts = self._counter.count_all(all_segments).tolist()
        done = 0
        for text, old, is_usable, segments in zip(texts, kept, usable, fresh):
            if is_usable:
                yield SegmentTree.restored(text, old["chars"], old["tokens"])
            else:
                yield SegmentTree.over(segments, counts[done : done + len(segments)])
                done += len(segments)

    def _edited(self, text: str | None, tree: SegmentTree, edits: list | None) -> tuple:
        before, encoded = tree.tokens[1], 0
        edits = [edit for edit in edits or () if edit and edit["start"] is not None]
        for edit in edits:
            start = edit["start"]
            end = edit["start"] + (edit["length"] or 0)
            replacement = edit["replacement"] or ""
            encoded += tree.replace(
                start, end, replacement, self._cut, self._counter.count
            )
        edited = "".join(tree.segments)
        sums = self._checksum(edited), tree.chars, tree.tokens
        stays_null = text is None and not edited
        return (
            None if stays_null else edited,
            tree.tokens[1],
            sums,
            before,
            len(edits),
            encoded,
        )
