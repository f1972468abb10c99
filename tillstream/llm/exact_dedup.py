"""Exact deduplication with an extendible hash index (Fagin et al., 1979) on shared storage.

A *directory* maps the leading bits of a text's hash to a *bucket*, which is one Parquet file with
an entry per distinct text. A bucket that would exceed its capacity is split in two, and the
directory doubles if the bucket's local depth equals the global depth. Each task owns a range of
buckets. It compares the bytes of texts with the same hash, and resolves collisions by chaining.

All row-level processing uses DataFrame operations; only the directory is held in memory.
"""

import json
from collections import Counter
from collections.abc import Iterable, Sequence
from math import ceil
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstream import files
from tillstream.llm.documents import (
    DOCUMENT_KEY,
    with_document_key,
    materialize_keys,
    text_hash,
    exclude_documents,
)
from tillstream.operators.columns import with_computed_columns
from tillstream.operators.joins import LookupTable, null_safe_join
from tillstream.workspace import checkpointed, resolve_output_dir

# The directory has at most 2**20 slots. Beyond that, buckets grow past their capacity.
_MAX_DEPTH = 20
_SPARE_DEPTH = 3
_ENTRY_OVERHEAD_BYTES = 32
_MAX_BUCKETS_PER_OWNER = 16
_ENTRY_SCHEMA = "hash bigint, key string, keep_id bigint, group_size bigint, link int"


def normalise_text(text: Column) -> Column:
    """Lower-case only A to Z, treating null as empty and replacing invalid UTF-8 with U+FFFD."""
    text = F.make_valid_utf8(F.coalesce(text, F.lit("")))
    # `lower` is much faster than `translate`, and equivalent for ASCII-only text.
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def _entry_bytes(text: Column | str) -> Column:
    return (
        F.zeroifnull(F.octet_length(text)).cast("long") + _ENTRY_OVERHEAD_BYTES
    ).alias("bytes")


def _int_array_literal(values: Sequence[int | None]) -> Column:
    return F.from_json(F.lit(json.dumps(values)), "array<int>")


class BucketDirectory:
    """Maps hash prefixes to buckets. A bucket id is a 1 bit followed by the bucket's prefix."""

    def __init__(self, slots: Sequence[int] = (1,)):
        self.slots = list(slots)

    @property
    def depth(self) -> int:
        """The global depth: the number of hash bits used to select a slot."""
        return len(self.slots).bit_length() - 1

    def split(self, bucket: int) -> tuple[int, int]:
        """Split a bucket in two, doubling the directory if the bucket has only one slot."""
        local_depth = bucket.bit_length() - 1
        if local_depth == self.depth:
            self.slots = [bucket_id for bucket_id in self.slots for _ in range(2)]
        half = 1 << (self.depth - local_depth - 1)
        start = (bucket - (1 << local_depth)) * 2 * half
        self.slots[start : start + 2 * half] = [2 * bucket] * half + [
            2 * bucket + 1
        ] * half
        return 2 * bucket, 2 * bucket + 1


class HashIndex:
    """An index of the distinct texts of all added documents, stored in a folder executors share.

    Each `add` atomically commits a generation with the modified buckets and the new directory;
    other buckets are not rewritten. An existing index is opened at its latest generation, and keeps
    the `hash_bits` it was created with. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        bucket_bytes: int = 32 * 2**20,
        hash_bits: int = 63,
    ):
        self._spark = spark
        self._folder = folder
        self._bucket_bytes = bucket_bytes
        self._hash_bits = hash_bits
        self._generations = len(files.list_folder(spark, folder))
        self.directory = BucketDirectory()
        self.written_in: dict[int, int] = {}
        if self._generations:
            metadata = spark.read.parquet(
                f"{self._path(self._generations - 1)}/directory"
            ).first()
            self._hash_bits = metadata.hash_bits
            self.directory = BucketDirectory(metadata.slots)
            bucket_generations = zip(metadata.slots, metadata.generations)
            self.written_in = {
                bucket: gen for bucket, gen in bucket_generations if gen is not None
            }

    def _path(self, generation: int) -> str:
        return f"{self._folder}/generation-{generation:06}"

    def _keyed(self, documents: DataFrame) -> DataFrame:
        normalised = with_computed_columns(
            documents.select("doc_id", "text"), key=normalise_text(F.col("text"))
        )
        key_hash = F.shiftrightunsigned(F.xxhash64("key"), 64 - self._hash_bits).alias(
            "hash"
        )
        return normalised.select(
            "doc_id", text_hash(), "key", key_hash, _entry_bytes("key")
        )

    def _prefix(self, depth: int) -> Column:
        return F.shiftright("hash", self._hash_bits - depth).cast("int")

    def entries(self, buckets: Iterable[int] | None = None) -> DataFrame:
        """Read one row per distinct text (`key`); `link` is its position in the collision chain."""
        stored = (
            self.written_in.keys()
            if buckets is None
            else self.written_in.keys() & buckets
        )
        paths = [
            f"{self._path(self.written_in[b])}/buckets/bucket={b}"
            for b in sorted(stored)
        ]
        return self._spark.read.schema(_ENTRY_SCHEMA).parquet(*paths)

    def _grown(
        self, sizes: DataFrame, affected_buckets: set[int]
    ) -> tuple[BucketDirectory, set[int]]:
        """Split affected buckets that overflow; return the new directory and the buckets to write."""
        total_bytes = sizes.agg(F.sum("bytes")).first()[0] or 0
        target_depth = (
            self.directory.depth
            + (total_bytes // self._bucket_bytes).bit_length()
            + _SPARE_DEPTH
        )
        depth = min(target_depth, self._hash_bits, _MAX_DEPTH)
        bucket_sizes, hash_counts = Counter(), Counter()
        prefix_stats = sizes.groupBy(self._prefix(depth)).agg(
            F.sum("bytes"), F.count("*")
        )
        for prefix, size, count in prefix_stats.collect():
            for shift in range(depth + 1):
                bucket_sizes[((1 << depth) + prefix) >> shift] += size
                hash_counts[((1 << depth) + prefix) >> shift] += count

        directory = BucketDirectory(self.directory.slots)
        pending = list(affected_buckets)
        output_buckets = set()
        while pending:
            bucket = pending.pop()
            can_split = hash_counts[bucket] > 1 and bucket.bit_length() <= depth
            if can_split and bucket_sizes[bucket] > self._bucket_bytes:
                pending += directory.split(bucket)
            elif hash_counts[bucket]:
                output_buckets.add(bucket)
        return directory, output_buckets

    def _arrivals(self, documents: DataFrame, hash_counts: DataFrame) -> DataFrame:
        """Convert documents to index entries, pre-aggregating hot keys to avoid partition skew."""
        duplicate_bytes = (F.col("count") - 1) * F.col("bytes")
        hot_keys = materialize_keys(
            hash_counts.filter(duplicate_bytes > self._bucket_bytes / 16)
        )
        unskewed = self._keyed(documents).join(hot_keys, ["hash", "bytes"], "left_anti")
        new_entries = unskewed.select("hash", "key", "doc_id", F.lit(1))
        if not hot_keys.isEmpty():
            # Lower-casing preserves length, so filter by length first to skip it for most texts.
            with_size = documents.select(
                "doc_id", "text", _entry_bytes(F.make_valid_utf8("text"))
            )
            candidates = self._keyed(with_size.join(hot_keys, "bytes", "left_semi"))
            hot_groups = candidates.join(
                hot_keys, ["hash", "bytes"], "left_semi"
            ).groupBy("hash", "key")
            new_entries = new_entries.union(
                hot_groups.agg(F.max("doc_id"), F.count("*"))
            )
        return new_entries

    def _merged(
        self, entries: DataFrame, directory: BucketDirectory, buckets: set[int]
    ) -> DataFrame:
        """Repartition entries by bucket owner, merge duplicates and chain hash collisions."""
        ordered_buckets = [
            bucket for bucket in dict.fromkeys(directory.slots) if bucket in buckets
        ]
        buckets_per_owner = len(ordered_buckets) // int(
            self._spark.conf.get("spark.sql.shuffle.partitions")
        )
        buckets_per_owner = min(max(buckets_per_owner, 1), _MAX_BUCKETS_PER_OWNER)
        owner_by_bucket = {
            bucket: i // buckets_per_owner for i, bucket in enumerate(ordered_buckets)
        }
        slot = self._prefix(directory.depth)
        owner = F.get(
            _int_array_literal(
                [owner_by_bucket.get(bucket, 0) for bucket in directory.slots]
            ),
            slot,
        )
        chain_window = Window.partitionBy("bucket", "hash", "owner").orderBy("key")
        return (
            entries.withColumns(
                {
                    "owner": owner,
                    "bucket": F.get(_int_array_literal(directory.slots), slot),
                }
            )
            .repartitionById(ceil(len(ordered_buckets) / buckets_per_owner), "owner")
            .groupBy("bucket", "hash", "owner", "key")
            .agg(
                F.max("keep_id").alias("keep_id"),
                F.sum("group_size").alias("group_size"),
            )
            .withColumn("link", F.row_number().over(chain_window) - 1)
            .drop("owner")
        )

    def add(self, documents: DataFrame) -> None:
        """Add documents to the index. Their texts are shuffled once, with the affected buckets."""
        hash_counts = checkpointed(
            self._keyed(documents).groupBy("hash", "bytes").count()
        )
        slots = (
            hash_counts.select(self._prefix(self.directory.depth)).distinct().collect()
        )
        affected_buckets = {self.directory.slots[slot] for (slot,) in slots}
        if not affected_buckets:
            return
        existing = self.entries(affected_buckets).drop("link")
        sizes = (
            hash_counts.drop("count")
            .union(existing.select("hash", _entry_bytes("key")))
            .distinct()
        )
        directory, output_buckets = self._grown(sizes, affected_buckets)
        merged = self._merged(
            existing.union(self._arrivals(documents, hash_counts)),
            directory,
            output_buckets,
        )
        bucket_generations = {
            bucket: gen
            for bucket, gen in self.written_in.items()
            if bucket not in affected_buckets
        }
        bucket_generations |= dict.fromkeys(output_buckets, self._generations)

        def write_generation(folder: str) -> None:
            merged.write.partitionBy("bucket").parquet(
                f"{folder}/buckets", compression="zstd"
            )
            self._spark.range(0, 1, 1, 1).select(
                F.lit(self._hash_bits).alias("hash_bits"),
                _int_array_literal(directory.slots).alias("slots"),
                _int_array_literal(
                    [bucket_generations.get(b) for b in directory.slots]
                ).alias("generations"),
            ).write.parquet(f"{folder}/directory")

        if not files.write_once(
            self._spark, self._path(self._generations), write_generation
        ):
            raise RuntimeError(
                f"another writer has changed the index in {self._folder}"
            )
        self.directory, self.written_in = directory, bucket_generations
        self._generations += 1

    def groups(self, documents: DataFrame) -> DataFrame:
        """Return the `find_exact_duplicates` result for indexed documents, across the whole index.

        The full text is needed as a join key only for hash collisions, which are rare.
        """
        entries = self.entries()
        collisions = entries.filter(F.col("link") > 0).select("hash", "key", "link")
        members = LookupTable(collisions, "hash", "key").join(
            self._keyed(documents), "left"
        )
        digest = F.sha2("key", 256).alias("text_sha256")
        chain_position = F.coalesce("link", F.lit(0)).alias("link")
        members = checkpointed(
            members.select(*DOCUMENT_KEY, digest, "hash", chain_position)
        )
        matched = LookupTable(entries.drop("key"), "hash", "link").join(members)
        is_kept = F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
        return matched.select(
            "doc_id", "keep_id", "group_size", is_kept, "text_sha256", "text_hash"
        )


def find_exact_duplicates(documents: DataFrame, **index_options) -> DataFrame:
    """Assign each document to its group of exact duplicates.

    Returns `doc_id`, `keep_id`, `group_size`, `kept`, `text_sha256` and `text_hash` per row.

    Texts are duplicates if they are identical after lower-casing A to Z; null counts as empty. The
    highest id in each group is kept, and a null id ranks lowest. Repeated rows are each counted and
    get the same result. Other columns are ignored. A temporary index is built for this call and
    then deleted; use `HashIndex` to persist one across incremental loads.
    """
    spark = documents.sparkSession
    temp_dir = files.WrittenFolder(spark, resolve_output_dir(spark))
    try:
        index = HashIndex(spark, temp_dir.path, **index_options)
        index.add(documents)
        return checkpointed(index.groups(documents))
    finally:
        temp_dir.remove()


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Keep exactly one row per `find_exact_duplicates` group, preserving all columns.

    If several rows share a group's highest id, the one that sorts first as a string is kept.
    """
    duplicates = find_exact_duplicates(documents).filter(F.col("group_size") > 1)
    keep_candidates = duplicates.filter("kept")
    ties = checkpointed(
        keep_candidates.groupBy("text_sha256").count().filter(F.col("count") > 1)
    )
    if ties.isEmpty():
        return exclude_documents(documents, duplicates.filter(~F.col("kept")))

    tied_keys = materialize_keys(
        LookupTable(ties, "text_sha256")
        .join(keep_candidates)
        .select(*DOCUMENT_KEY)
        .distinct()
    )
    resolved_ties = (
        null_safe_join(
            with_document_key(documents), tied_keys, DOCUMENT_KEY, "left_semi"
        )
        .groupBy(normalise_text(F.col("document.text")))
        .agg(F.min_by("document", F.col("document").cast("string")).alias("document"))
    )
    without_ties = exclude_documents(
        documents,
        duplicates.filter(~F.col("kept")).select(*DOCUMENT_KEY).union(tied_keys),
    )
    return without_ties.union(resolved_ties.select("document.*"))
