"""Incremental token counts that are updated after edits without re-encoding whole documents.

Each document has a segment tree. A leaf is a sequence of pre-tokens whose boundaries no token
crosses. Every node stores the character and token counts of its subtree, so the root holds the
document totals. An edit locates the affected leaves, re-encodes them and updates their ancestors.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm import arrays
from tillstream.llm.documents import map_texts
from tillstream.llm.tokenizer import broadcast_tokenizer, cut_words, encode_words
from tillstream.operators.joins import LookupTable, can_broadcast

_TREE_SCHEMA = (
    "packed_text binary, char_sums array<int>, token_sums array<int>, "
    "n_tokens bigint, encoded_chars bigint"
)
_MAX_CACHED_WORDS = 2**19
_MAX_CACHED_WORD_BYTES = 64


@dataclass
class SegmentTree:
    """Character and token sums in heap order: node `i` has children `2i` and `2i + 1`."""

    chars: list[int]
    tokens: list[int]

    @classmethod
    def over(cls, chars: Sequence[int], tokens: Sequence[int]) -> Self:
        """Build a tree from per-leaf counts, padding with empty leaves to a power of two."""
        width = 1 << max(len(chars) - 1, 0).bit_length()
        padding = [0] * (width - len(chars))
        tree = cls([*[0] * width, *chars, *padding], [*[0] * width, *tokens, *padding])
        tree._add_up(0, width - 1)
        return tree

    @property
    def width(self) -> int:
        """The number of leaves."""
        return len(self.chars) // 2

    def leaf_at(self, position: int) -> tuple[int, int, int]:
        """Return the index, start and end of the leaf at `position`, clamped to the text bounds."""
        position = max(0, min(position, self.chars[1] - 1))
        node, start = 1, 0
        while node < self.width:
            node *= 2
            if position >= start + self.chars[node]:
                start += self.chars[node]
                node += 1
        return node - self.width, start, start + self.chars[node]

    def replace(
        self, first: int, last: int, chars: list[int], tokens: list[int]
    ) -> None:
        """Replace leaves `first` to `last`, inclusive. Earlier leaves keep their indices."""
        width = self.width
        self.chars[width + first : width + last + 1] = chars
        self.tokens[width + first : width + last + 1] = tokens
        if len(chars) == last - first + 1:
            self._add_up(first, last)
            return
        end = width + len(np.trim_zeros(self.chars[width:], "b"))
        rebuilt = self.over(self.chars[width:end], self.tokens[width:end])
        self.chars, self.tokens = rebuilt.chars, rebuilt.tokens

    def _add_up(self, first: int, last: int) -> None:
        low = (self.width + first) // 2
        high = (self.width + last) // 2
        while low:
            for sums in (self.chars, self.tokens):
                for node in range(low, high + 1):
                    sums[node] = sums[2 * node] + sums[2 * node + 1]
            low, high = low // 2, high // 2


class _LeafCounter:
    """Splits texts into leaves and counts their tokens, caching per-word counts within a task."""

    def __init__(self, tokenizer: Broadcast, leaf_words: int):
        self._tokenizer = tokenizer
        self._leaf_words = leaf_words
        self._known: dict[bytes, int] = {}

    def _word_tokens(self, words: pa.Array) -> np.ndarray:
        words, inverse_indices = arrays.distinct(words)
        word_bytes = words.to_numpy(zero_copy_only=False)
        counts = np.array([self._known.get(word, -1) for word in word_bytes], np.int64)
        is_new = counts < 0
        ids = encode_words(self._tokenizer.value, words.filter(is_new))
        counts[is_new] = ids.value_lengths().to_numpy()
        if len(self._known) < _MAX_CACHED_WORDS:
            is_new &= np.diff(arrays.flat(words)[1]) <= _MAX_CACHED_WORD_BYTES
            self._known.update(zip(word_bytes[is_new], counts[is_new].tolist()))
        return counts[inverse_indices]

    def leaves(
        self, texts: pa.Array, min_leaves=1
    ) -> list[tuple[list[int], list[int]]]:
        """Return the per-leaf character and token counts for each UTF-8 text."""
        words, text_offsets = cut_words(texts)
        sizes = np.diff(text_offsets)
        leaf_counts = np.maximum(min_leaves, -(-sizes // self._leaf_words))
        leaf_offsets = arrays.sizes_to_offsets(leaf_counts)
        text_idx = arrays.parent_indices(leaf_offsets)
        leaf_idx = np.arange(len(text_idx)) - leaf_offsets[text_idx]
        leaf_starts = (
            text_offsets[text_idx] + leaf_idx * sizes[text_idx] // leaf_counts[text_idx]
        )
        bounds = np.append(leaf_starts, len(words))

        data, word_offsets = arrays.flat(words)
        is_char_start = (data & 0xC0) != 0x80
        chars = arrays.list_sums(is_char_start, word_offsets[bounds], np.int64).tolist()
        tokens = arrays.list_sums(self._word_tokens(words), bounds).tolist()
        return [
            (chars[start:end], tokens[start:end])
            for start, end in pairwise(leaf_offsets)
        ]


@dataclass
class _EditRegion:
    """A contiguous range of leaves affected by edits, with its offsets in the pre-edit text."""

    first_leaf: int
    start: int
    last_leaf: int = 0
    end: int = 0
    edits: list[tuple[int, int, str]] = field(default_factory=list)


def _splice_edits(
    text: str, start: int, end: int, edits: Sequence[tuple[int, int, str]]
) -> str:
    parts = []
    for edit_start, edit_end, replacement in edits:
        parts += [text[start:edit_start], replacement]
        start = edit_end
    return "".join([*parts, text[start:end]])


def _find_edit_regions(tree: SegmentTree, edits: Sequence[dict]) -> list[_EditRegion]:
    """Group edits into regions of affected leaves.

    Each edit includes one character of context on either side, because a word boundary depends on
    both adjacent characters.
    """
    regions, end, text_length = [], 0, tree.chars[1]
    for edit in edits:
        start = min(max(edit["start"], end), text_length)
        end = min(max(edit["start"] + edit["length"], start), text_length)
        first_leaf, leaf_start, _ = tree.leaf_at(start - 1)
        if not regions or first_leaf > regions[-1].last_leaf:
            regions.append(_EditRegion(first_leaf, leaf_start))
        regions[-1].last_leaf, _, regions[-1].end = tree.leaf_at(end)
        regions[-1].edits.append((start, end, edit["replacement"]))
    return regions


def _tree_rows(
    texts: list[bytes], trees: list[SegmentTree], encoded_chars: Sequence[int]
) -> pa.Array:
    return arrays.struct_array(
        packed_text=arrays.compressed(texts),
        char_sums=pa.array([tree.chars for tree in trees], pa.list_(pa.int32())),
        token_sums=pa.array([tree.tokens for tree in trees], pa.list_(pa.int32())),
        n_tokens=pa.array([tree.tokens[1] for tree in trees], pa.int64()),
        encoded_chars=pa.array(encoded_chars, pa.int64()),
    )


def build_trees(
    documents: DataFrame, tokenizer_path: str, leaf_words: int = 32
) -> DataFrame:
    """Count each document's tokens, without adding special tokens, and build its segment tree.

    The result can be stored as a table for later edits. It contains `doc_id`, `n_tokens`, the
    compressed text, the tree, and `encoded_chars`, the number of characters tokenized in the last
    step. A null or empty text has no tokens. Every row gets a tree, regardless of its id. No
    shuffle is required.
    """
    counter = _LeafCounter(
        broadcast_tokenizer(documents.sparkSession, tokenizer_path), leaf_words
    )

    def build_batch(texts: pa.Array) -> pa.Array:
        trees = [SegmentTree.over(*leaves) for leaves in counter.leaves(texts)]
        return _tree_rows(texts.to_pylist(), trees, [tree.chars[1] for tree in trees])

    tree = map_texts(build_batch, _TREE_SCHEMA, F.make_valid_utf8("text"))
    return documents.select("doc_id", tree.alias("tree")).select("doc_id", "tree.*")


def apply_edits(
    trees: DataFrame, edits: DataFrame, tokenizer_path: str, max_leaf_words: int = 64
) -> DataFrame:
    """Apply a batch of edits to the trees, keeping each previous count as `n_tokens_before`.

    An edit (`doc_id`, `start`, `length`, `replacement`) replaces `length` characters at `start`, a
    zero-based offset into the pre-batch text. Edits are applied in the sort order of these columns,
    and each range is clipped to the text bounds and to exclude overlap with earlier edits. A null
    length is treated as 0 and a null replacement as empty. Edits are deduplicated, and those with a
    null start or a null or unknown id are ignored. An edit applies to every tree with its id.

    The batch is broadcast if it is small enough. Otherwise, trees with a skewed or null id are
    spread across tasks. Trees without edits pass through without being decompressed.
    """
    counter = _LeafCounter(
        broadcast_tokenizer(trees.sparkSession, tokenizer_path), max_leaf_words
    )

    def edit_slice(
        packed: pa.Array, chars: pa.Array, tokens: pa.Array, changes: pa.Array
    ):
        doc_trees = list(map(SegmentTree, chars.to_pylist(), tokens.to_pylist()))
        texts, updates = [], []
        for i, (raw, doc_edits) in enumerate(
            zip(arrays.decompress(packed), changes.to_pylist())
        ):
            text, regions = raw.decode(), _find_edit_regions(
                doc_trees[i], doc_edits or []
            )
            all_edits = [edit for region in regions for edit in region.edits]
            texts.append(_splice_edits(text, 0, len(text), all_edits).encode())
            # Process regions in reverse, since inserting leaves shifts the indices of later ones.
            for region in reversed(regions):
                region_text = _splice_edits(
                    text, region.start, region.end, region.edits
                )
                updates.append((i, region, region_text.encode()))

        region_texts = pa.array(
            [region_text for _, _, region_text in updates], pa.binary()
        )
        leaf_counts = np.array(
            [r.last_leaf - r.first_leaf + 1 for _, r, _ in updates], np.int64
        )
        encoded_chars = [0] * len(doc_trees)
        for (i, region, _), leaves in zip(
            updates, counter.leaves(region_texts, leaf_counts)
        ):
            doc_trees[i].replace(region.first_leaf, region.last_leaf, *leaves)
            encoded_chars[i] += sum(leaves[0])
        return _tree_rows(texts, doc_trees, encoded_chars)

    def edit_batch(rows: pa.Array) -> pa.Array:
        edited = rows.drop_null()
        bounds = arrays.sizes_to_offsets(
            [len(part) for part in arrays.iter_slices(edited.field(0))]
        )
        results = [
            edit_slice(*edited[start:end].flatten()) for start, end in pairwise(bounds)
        ]
        is_edited = rows.is_valid().to_numpy(zero_copy_only=False)
        return pa.concat_arrays(results).take(
            pa.array(is_edited.cumsum() - 1, mask=~is_edited)
        )

    doc_id = F.col("doc_id").cast("long")
    edits = edits.filter(F.isnotnull("doc_id") & F.isnotnull("start")).select(
        doc_id,
        F.col("start").cast("long"),
        F.nvl(F.col("length").cast("long"), F.lit(0)).alias("length"),
        F.make_valid_utf8(F.nvl("replacement", F.lit(""))).alias("replacement"),
    )
    changes = F.sort_array(F.collect_set(F.struct("start", "length", "replacement")))
    edits_by_doc = edits.groupBy("doc_id").agg(changes.alias("changes"))
    state_cols = ("packed_text", "char_sums", "token_sums")
    edited = F.arrow_udf(edit_batch, _TREE_SCHEMA)(
        F.when(F.isnotnull("changes"), F.struct(*state_cols, "changes"))
    )
    unchanged = F.struct(
        *state_cols, "n_tokens", F.lit(0).cast("long").alias("encoded_chars")
    )
    return (
        LookupTable(edits_by_doc, "doc_id", is_small=can_broadcast(edits))
        .join(trees.select(doc_id, "n_tokens", *state_cols), "left")
        .withColumn("tree", F.when(F.isnotnull("changes"), edited).otherwise(unchanged))
        .select("doc_id", "tree.*", F.col("n_tokens").alias("n_tokens_before"))
    )


def current_texts(trees: DataFrame) -> DataFrame:
    """Return `doc_id`, `text` and `n_tokens`, reflecting all edits applied so far."""

    def decompress_texts(packed: pa.Array) -> pa.Array:
        return pa.array(arrays.decompress(packed), pa.string())

    text = F.arrow_udf(decompress_texts, "string")("packed_text")
    return trees.select("doc_id", text.alias("text"), "n_tokens")
