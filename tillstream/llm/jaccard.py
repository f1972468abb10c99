"""Near-duplicate detection by an exact Jaccard self-join of word shingles.

Implements PPJoin+ (Xiao, Wang, Lin and Yu, 2008). With shingles ordered by ascending frequency, two
sets that meet the threshold must share a shingle in their *prefixes* (the first few shingles), so
only prefixes are joined. Length, positional and suffix filters prune most candidate pairs before
verification, with no false negatives. Shingles are compared by hash.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm import arrays
from tillstream.llm.blocks import Blocks, LookupSpec, LookupRequest, hash_within_bucket
from tillstream.llm.components import connected_components
from tillstream.llm.documents import (
    DOCUMENT_KEY,
    materialize_keys,
    text_hash,
    exclude_documents,
)
from tillstream.llm.words import ngram_hashes, split_words
from tillstream.operators.columns import with_computed_columns
from tillstream.operators.joins import LookupTable, salted_join
from tillstream.workspace import checkpointed, materialize_to_parquet

# A shingle's rank packs its quantized log2 frequency (4 steps per doubling) above 56 hash bits.
_STEPS_PER_DOUBLING = 4
_HASH_BITS = 56
_MAX_STEP = 127

_SUFFIX_DEPTH = 2
_POSTINGS_PER_TILE = 256
_MEETINGS_PER_POSTING = 16
_WAVE_GROWTH = 8


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes and the per-text offsets."""
    sets, set_sizes = [], []
    for chunk in arrays.iter_slices(texts):
        words = split_words(chunk)
        counts = np.diff(words.offsets)
        # Zero-pad each text so that one with fewer than `size` words still yields a shingle.
        padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], size - 1), 0)
        starts = words.offsets[:-1] + (size - 1) * np.arange(len(chunk))
        counts = np.maximum(counts - size + 1, counts > 0)
        hashes = ngram_hashes(padded, size)[arrays.concat_ranges(starts, counts)]
        offsets = arrays.sizes_to_offsets(counts)
        for start, end in pairwise(offsets):
            hashes[start:end].sort()
        is_new = hashes != np.roll(hashes, 1)
        is_new[offsets[:-1][counts > 0]] = True
        sets.append(hashes[is_new])
        set_sizes.append(arrays.list_sums(is_new, offsets, np.int64))
    return np.concatenate(sets), arrays.sizes_to_offsets(np.concatenate(set_sizes))


def _split_hash_range(hashes: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the indices for each of eight hash ranges, to reduce peak memory when sorting."""
    top_bits = (hashes >> 8 * hashes.itemsize - 3).astype(np.uint8)
    return (np.flatnonzero(top_bits == range_id) for range_id in range(8))


def _ranked_sets(documents: DataFrame, size: int, threshold: Fraction) -> DataFrame:
    """Compute each row's set size, set `digest` and `shared` shingle ranks, rarest first.

    Shingles unique to one document cannot be in any intersection, so they are only counted. A set
    whose prefix holds only such shingles cannot match any other; its digest and ranks are null.
    """
    blocks = Blocks(documents, ["doc_id", text_hash()])
    num_buckets = blocks.count

    def build_request(texts: pa.Array) -> LookupRequest:
        hashes, offsets = shingle_sets(texts, size)
        distinct = np.empty_like(hashes)
        packed = np.empty_like(hashes)
        num_distinct = 0
        distinct_indices = np.empty(len(hashes), np.int32)
        for idx in _split_hash_range(hashes):
            unique, inverse, counts = np.unique(
                hashes[idx], return_inverse=True, return_counts=True
            )
            span, distinct_indices[idx] = (
                slice(num_distinct, num_distinct + len(unique)),
                num_distinct + inverse,
            )
            # Shingles that collide on bucket and 32-bit key are counted together. This can
            # overestimate a frequency, but the ordering stays consistent across all sets.
            packed[span] = hash_within_bucket(unique, num_buckets) << 32 | counts.view(
                np.uint64
            )
            distinct[span], num_distinct = unique, span.stop

        def rank_shingles(response: pa.Array) -> dict:
            steps = response.to_numpy()[distinct_indices]
            sizes = np.diff(offsets)
            num_shared = arrays.list_sums(steps > 0, offsets, np.int64)
            has_min_shared = (
                num_shared * threshold.denominator >= sizes * threshold.numerator
            )
            is_candidate = has_min_shared & (sizes > 0)
            digests = [None] * len(sizes)
            ranks = [None] * len(sizes)
            for row in np.flatnonzero(is_candidate):
                row_span = slice(offsets[row], offsets[row + 1])
                digests[row] = xxhash.xxh3_128_digest(hashes[row_span].tobytes())
                ranked = (
                    steps[row_span].astype(np.uint64) << _HASH_BITS
                    | hashes[row_span] >> 64 - _HASH_BITS
                )
                ranks[row] = np.sort(ranked)[-num_shared[row] :].view(np.int64)
            return {
                "n_shingles": sizes,
                "digest": pa.array(digests, pa.binary()),
                "shared": pa.array(ranks, pa.list_(pa.int64())),
            }

        return LookupRequest(
            pa.array(packed[:num_distinct]), distinct[:num_distinct], rank_shingles
        )

    def quantize_frequencies(packed: pa.Array) -> pa.Array:
        counts, keys = packed.to_numpy().view("<u4").reshape(-1, 2).T
        steps = np.empty(len(packed), np.uint8)
        for idx in _split_hash_range(keys):
            inverse = np.unique(keys[idx], return_inverse=True)[1]
            log2_counts = np.log2(np.bincount(inverse, counts[idx]))[inverse]
            steps[idx] = np.minimum(log2_counts * _STEPS_PER_DOUBLING, _MAX_STEP)
        return pa.array(steps)

    schema = "n_shingles bigint, digest binary, shared array<bigint>"
    ranked = blocks.consult(
        LookupSpec(build_request, quantize_frequencies, pa.uint64(), pa.uint8(), schema)
    )
    return materialize_to_parquet(
        ranked.withColumn("node", F.monotonically_increasing_id())
    )


def _prefix_postings(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Build an inverted index of the shingles that occur in more than one prefix.

    Each row is one occurrence of a `shingle`. `entry` holds its position and the set's size and
    node. `other` is the entry with the lowest position for that shingle.
    """
    size = F.col("n_shingles")
    num_shared = F.size("shared")
    max_unmatched = F.expr(
        f"n_shingles * {(1 - threshold).numerator} div {(1 - threshold).denominator}"
    )
    prefix = F.slice("shared", 1, (max_unmatched + 1 - (size - num_shared)).cast("int"))
    postings = sets.select(
        "node", size, (size - num_shared).alias("unshared"), F.posexplode(prefix)
    )
    position = (F.col("unshared") + F.col("pos")).alias("position")
    entry = F.struct(position, size.alias("size"), "node")
    postings = materialize_to_parquet(
        postings.select(F.col("col").alias("shingle"), entry.alias("entry"))
    )
    first_entries = (
        postings.groupBy("shingle")
        .agg(F.min("entry").alias("other"), F.count("*").alias("entries"))
        .filter(F.col("entries") > 1)
        .drop("entries")
    )
    return materialize_to_parquet(
        LookupTable(checkpointed(first_entries), "shingle").join(postings)
    )


def _filter_candidate_pairs(candidates: DataFrame, threshold: Fraction) -> DataFrame:
    """Apply the length and positional filters to `entry` and `other`; return distinct node pairs."""
    entry, other = F.col("entry"), F.col("other")
    numerator = threshold.numerator
    denominator = threshold.denominator
    min_size = F.least(entry.size, other.size)
    max_size = F.greatest(entry.size, other.size)
    length_filter = denominator * min_size >= numerator * max_size
    # From the first common shingle, the overlap is bounded by the shorter remaining suffix.
    max_overlap = F.least(entry.size - entry.position, other.size - other.position)
    positional_filter = (numerator + denominator) * max_overlap >= numerator * (
        entry.size + other.size
    )
    filtered = candidates.filter(
        (entry.node != other.node) & length_filter & positional_filter
    )
    low = F.least(entry.node, other.node)
    high = F.greatest(entry.node, other.node)
    return filtered.select(low.alias("low"), high.alias("high")).distinct()


def _hamming_lower_bound(one: np.ndarray, other: np.ndarray, depth: int) -> int:
    """Return a lower bound on the Hamming distance of two sorted rank lists (the suffix filter)."""
    if depth == 0 or not len(one) or not len(other):
        return abs(len(one) - len(other))
    middle = len(one) // 2
    split = int(other.searchsorted(one[middle]))
    found = int(split < len(other) and other[split] == one[middle])
    left_bound = _hamming_lower_bound(one[:middle], other[:split], depth - 1)
    right_bound = _hamming_lower_bound(
        one[middle + 1 :], other[split + found :], depth - 1
    )
    return left_bound + (1 - found) + right_bound


def overlap(one: np.ndarray, other: np.ndarray, needed: int) -> int | None:
    """Return the intersection size of two sorted rank lists, or None if it is below `needed`.

    `needed` must be at least 1.
    """
    if min(len(one), len(other)) < needed:
        return None
    pivot = min(one[-needed], other[-needed])
    split = one.searchsorted(pivot, "right")
    other_split = other.searchsorted(pivot, "right")
    num_shared = len(
        np.intersect1d(one[:split], other[:other_split], assume_unique=True)
    )
    one, other = one[split:], other[other_split:]
    if _hamming_lower_bound(one, other, _SUFFIX_DEPTH) > len(one) + len(other) - 2 * (
        needed - num_shared
    ):
        return None
    num_shared += len(np.intersect1d(one, other, assume_unique=True))
    return num_shared if num_shared >= needed else None


def _verify_pairs(
    pairs: DataFrame, ranked: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the pairs that meet the threshold, with their `jaccard` similarity.

    Only sets that appear in a candidate pair are shuffled.
    """
    numerator = threshold.numerator
    denominator = threshold.numerator + threshold.denominator

    def compute_overlaps(
        size_sums: pa.Array, low_ranks: pa.Array, high_ranks: pa.Array
    ) -> pa.Array:
        min_overlaps = -(-size_sums.to_numpy() * numerator // denominator)
        rank_lists = (
            column.to_numpy(zero_copy_only=False) for column in (low_ranks, high_ranks)
        )
        return pa.array(map(overlap, *rank_lists, min_overlaps.tolist()), pa.int64())

    nodes = pairs.select(F.explode(F.array("low", "high")).alias("node")).distinct()
    sets = ranked.join(materialize_keys(nodes), "node", "left_semi").select(
        "node", "n_shingles", "shared"
    )
    for side in ("low", "high"):
        pairs = salted_join(
            pairs, sets.toDF(side, f"{side}_size", f"{side}_ranks"), [side]
        )
    size_sum = F.col("low_size") + F.col("high_size")
    overlaps = with_computed_columns(
        pairs,
        shared=F.arrow_udf(compute_overlaps, "bigint")(
            size_sum, "low_ranks", "high_ranks"
        ),
    )
    jaccard = F.col("shared") / (size_sum - F.col("shared"))
    return overlaps.filter(F.isnotnull("shared")).select(
        "low", "high", jaccard.alias("jaccard")
    )


def _with_roots(rows: DataFrame, roots: DataFrame) -> DataFrame:
    return rows.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def _cross_component_postings(
    postings: DataFrame, roots: DataFrame
) -> tuple[DataFrame, float]:
    """Return postings for shingles that span components, and an estimated candidate pair count."""
    entries = checkpointed(
        _with_roots(postings.select("shingle", "entry", "entry.node"), roots)
    )
    shingle_stats = checkpointed(
        entries.groupBy("shingle", "root")
        .count()
        .groupBy("shingle")
        .agg(
            F.max(F.struct("count", "root")).root.alias("largest"),
            F.ceil(F.sum("count") / _POSTINGS_PER_TILE).alias("tiles"),
            ((F.sum("count") - F.max("count")) * F.sum("count").cast("double")).alias(
                "meetings"
            ),
        )
        .filter(F.col("meetings") > 0)
    )
    entries = checkpointed(
        LookupTable(shingle_stats.drop("meetings"), "shingle").join(entries)
    )
    return entries, shingle_stats.agg(F.sum("meetings")).first()[0] or 0


def _cross_component_pairs(postings: DataFrame, sample_modulus: int = 1) -> DataFrame:
    """Pair each `entry` with each `other` that has the same shingle in a different component.

    The `entry` side is sampled at one in `sample_modulus` sets. A shingle's largest component is
    never self-joined, and long posting lists are salted into tiles to spread the join across tasks.
    """
    sampled = postings.filter(F.pmod(F.hash("node"), sample_modulus) == 0)
    salted = sampled.withColumn("tile", F.pmod(F.xxhash64("node"), "tiles"))
    replicated = postings.filter(F.col("root") != F.col("largest")).select(
        "shingle",
        F.col("entry").alias("other"),
        F.col("root").alias("other_root"),
        F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("tile"),
    )
    is_canonical_order = (F.col("root") == F.col("largest")) | (
        F.col("root") < F.col("other_root")
    )
    return salted.join(replicated, ["shingle", "tile"]).filter(is_canonical_order)


class JaccardJoin:
    """Jaccard similarity self-join over ranked, prefix-indexed shingle sets.

    ASCII letters are lowercased and text is split on ASCII whitespace. Each document becomes a set
    of shingles; one shorter than the shingle size yields a single shingle. Two documents are
    *linked* if the Jaccard similarity of their sets is at least the threshold. Identical sets are
    deduplicated before the join.

    Null texts and texts without words have empty sets and are never linked. Null ids sort last.
    Rows with the same id are separate documents, ordered by `text_hash`; rows with the same id and
    hash get the same result. Other columns are ignored.
    """

    def __init__(
        self, documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
    ):
        if not 0 < threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        self._threshold = Fraction(threshold).limit_denominator(10_000)
        sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), *DOCUMENT_KEY)
        ranked = _ranked_sets(documents, shingle_words, self._threshold)
        self._rows = ranked.withColumn("seniority", sort_key)
        self._sets = checkpointed(
            self._rows.filter(F.isnotnull("digest"))
            .groupBy("digest")
            .agg(F.min("node"), F.min("seniority"), F.count("*"))
            .toDF("digest", "node", "senior", "members")
        )
        distinct_sets = ranked.join(
            materialize_keys(self._sets.select("node")), "node", "left_semi"
        )
        self._postings = _prefix_postings(distinct_sets, self._threshold)

    def components(self) -> DataFrame:
        """Assign each row to a connected component of near duplicates.

        Returns `doc_id`, `text_hash`, `n_shingles`, `component_id`, `component_size` and `kept`.
        `component_id` is the lowest id in the component, and that document is marked as `kept`.
        """
        sets = checkpointed(_with_roots(self._sets, self._roots()))
        component_stats = sets.groupBy("root").agg(F.min("senior"), F.sum("members"))
        component_stats = checkpointed(
            component_stats.toDF("root", "senior", "members")
        )
        groups = LookupTable(component_stats, "root").join(
            sets.select("digest", "root")
        )
        return self._per_row(checkpointed(groups.drop("root")), "component")

    def copies(self) -> DataFrame:
        """Like `components`, but group only identical sets. `class_id` is the group's lowest id."""
        return self._per_row(self._sets.drop("node"), "class")

    def links(self) -> DataFrame:
        """Return all links between distinct sets as `class_id`, `other_class_id` and `jaccard`.

        `other_class_id` is the higher id. The link count is quadratic in the number of near
        duplicates; `components` needs only a small subset of the links.
        """
        singleton_roots = self._sets.select("node", F.col("node").alias("root"))
        cross_postings, _ = _cross_component_postings(self._postings, singleton_roots)
        pairs = _filter_candidate_pairs(
            _cross_component_pairs(cross_postings), self._threshold
        )
        links = checkpointed(
            _verify_pairs(checkpointed(pairs), self._rows, self._threshold)
        )
        for side in ("low", "high"):
            representatives = self._sets.select("node", "senior").toDF(
                side, f"{side}_senior"
            )
            links = LookupTable(representatives, side).join(links)
        return links.select(
            F.least("low_senior", "high_senior").doc_id.alias("class_id"),
            F.greatest("low_senior", "high_senior").doc_id.alias("other_class_id"),
            "jaccard",
        )

    def _roots(self) -> DataFrame:
        """Find the components of the distinct sets in rounds, skipping already connected pairs.

        Each set is first compared only with the set in which a shared prefix shingle has the lowest
        position, which connects a group of near duplicates with about one comparison per set. If
        too many candidates remain, unconnected sets are compared with progressively larger samples.
        The final round verifies all remaining candidates, so sampling saves work without changing
        the result.
        """
        rows, threshold = self._rows, self._threshold
        checked_pairs = checkpointed(_filter_candidate_pairs(self._postings, threshold))
        roots = connected_components(
            _verify_pairs(checked_pairs, rows, threshold).drop("jaccard")
        )
        cross_postings, estimated_pairs = _cross_component_postings(
            self._postings, roots
        )
        sample_moduli = [1]
        pair_budget = _MEETINGS_PER_POSTING * self._postings.count()
        while estimated_pairs > sample_moduli[-1] * pair_budget:
            sample_moduli.append(sample_moduli[-1] * _WAVE_GROWTH)

        for sample_modulus in reversed(sample_moduli):
            pairs = _filter_candidate_pairs(
                _cross_component_pairs(cross_postings, sample_modulus), threshold
            )
            pairs = checkpointed(
                pairs.join(checked_pairs, ["low", "high"], "left_anti")
            )
            # If a sample yields few pairs, defer them to the next round, which includes them.
            if pairs.count() <= (self._sets.count() if sample_modulus > 1 else 0):
                continue
            links = checkpointed(_verify_pairs(pairs, rows, threshold).drop("jaccard"))
            checked_pairs = checked_pairs.union(pairs)
            if not links.isEmpty():
                roots = connected_components(roots.union(links))
                if sample_modulus > 1:
                    cross_postings, _ = _cross_component_postings(cross_postings, roots)
        return roots

    def _per_row(self, groups: DataFrame, kind: str) -> DataFrame:
        rows = self._rows.drop("shared")
        grouped_rows = LookupTable(groups, "digest").join(
            rows.filter(F.isnotnull("digest"))
        )
        singleton_columns = {"senior": F.col("seniority"), "members": F.lit(1)}
        return grouped_rows.unionByName(
            rows.filter(F.isnull("digest")).withColumns(singleton_columns)
        ).select(
            *DOCUMENT_KEY,
            "n_shingles",
            F.col("senior.doc_id").alias(f"{kind}_id"),
            F.col("members").alias(f"{kind}_size"),
            (F.col("senior") == F.col("seniority")).alias("kept"),
        )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return the documents marked `kept` by `JaccardJoin.components`, preserving all columns."""
    components = JaccardJoin(documents, shingle_words, threshold).components()
    return exclude_documents(documents, components.filter(~F.col("kept")))
