"""Deduplicate chat logs and render them as training texts.

A service that logs the full history with every request produces a snapshot of a conversation after
each turn. Training on all snapshots would over-represent the opening turns. To avoid this, every
prefix of every conversation gets a rolling hash, and an anti-join removes each conversation whose
hash matches a prefix of a longer one. Only DataFrame operations are used.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstream.operators.joins import LookupTable
from tillstream.operators.ordering import BLOCK_COLUMN, with_running_sums
from tillstream.workspace import checkpointed, materialize_to_parquet

UNKNOWN_ROLE = "unknown"

_LAST_TURN = 2**63 - 1
_MAX_SHUFFLED_REPEATS = 64
_ORDER_COLUMNS = ("turn", "turn_hash")
_PREFIX_COLUMNS = ("n_turns", "hash_low", "hash_high")


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is rendered as `before_role`, its role, `after_role`, its text and `after_text`."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained_role: str = "assistant"


def _prepare_turns(conversations: DataFrame, part_turns: int) -> DataFrame:
    turn = F.coalesce(F.col("turn").cast("long"), F.lit(_LAST_TURN))
    turns = conversations.filter(F.col("conv_id").isNotNull()).select(
        "conv_id",
        turn.alias("turn"),
        F.coalesce("role", F.lit(UNKNOWN_ROLE)).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    turn_hash = F.md5(F.concat_ws(":", F.length("role"), "role", "text"))
    return turns.withColumns(
        {"turn_hash": turn_hash, BLOCK_COLUMN: F.expr(f"turn div {part_turns}")}
    )


def _hash_prefixes(turns: DataFrame) -> DataFrame:
    """Compute each distinct turn's `count`, `_PREFIX_COLUMNS` and previous prefix (`before`).

    A prefix hash is the sum of its turn hashes, each salted with its position, in two 64-bit
    lanes. Running sums carry across blocks, so no task needs a whole conversation.
    """
    distinct_turns = checkpointed(
        turns.groupBy("conv_id", BLOCK_COLUMN, *_ORDER_COLUMNS).count()
    )
    numbered = checkpointed(
        with_running_sums(distinct_turns, ["conv_id"], _ORDER_COLUMNS, n_turns=F.lit(1))
    )
    hash_terms = {
        lane: F.xxhash64(F.lit(lane), "n_turns", "turn_hash").cast("decimal(20, 0)")
        for lane in _PREFIX_COLUMNS[1:]
    }
    deltas = {"n_turns": F.lit(1)} | hash_terms
    previous_prefix = F.struct(
        *((F.col(name) - delta).alias(name) for name, delta in deltas.items())
    )
    prefixes = with_running_sums(numbered, ["conv_id"], _ORDER_COLUMNS, **hash_terms)
    return materialize_to_parquet(
        prefixes.withColumn("before", previous_prefix).drop(BLOCK_COLUMN)
    )


def _filter_maximal(prefixes: DataFrame) -> DataFrame:
    """Keep one copy of each conversation that is not a prefix of a longer one.

    Both sides of the anti-join are deduplicated, so a common greeting does not skew it.
    """
    full_hashes = prefixes.groupBy("conv_id").agg(
        F.max(F.struct(*_PREFIX_COLUMNS)).alias("whole")
    )
    deduplicated = (
        full_hashes.select("conv_id", "whole.*")
        .groupBy(*_PREFIX_COLUMNS)
        .agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies"))
    )
    proper_prefixes = (
        prefixes.filter(F.col("n_turns") > 1).select("before.*").distinct()
    )
    maximal = deduplicated.join(proper_prefixes, list(_PREFIX_COLUMNS), "left_anti")
    return maximal.select("conv_id", "n_turns", "n_copies")


def _deduplicate_skewed_turns(turns: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Deduplicate heavily repeated turns, whose copies would all be shuffled to one task."""
    skewed = prefixes.filter(F.col("count") > _MAX_SHUFFLED_REPEATS)
    if skewed.isEmpty():
        return turns
    join_keys = ("conv_id", *_ORDER_COLUMNS)
    with_counts = LookupTable(skewed.select(*join_keys, "count"), *join_keys).join(
        turns, "left"
    )
    deduplicated = with_counts.filter(F.isnotnull("count")).distinct()
    return with_counts.filter(F.isnull("count")).union(deduplicated).drop("count")


def _get_maximal_turns(turns: DataFrame, part_turns: int) -> DataFrame:
    """Return the distinct turns of the maximal conversations, partitioned by `conv_id` and `part`.

    Few turns fall outside the first part, so the texts are usually shuffled only once.
    """
    prefixes = _hash_prefixes(turns)
    part = F.expr(f"(n_turns - 1) div {part_turns}")
    overflow = prefixes.filter(F.col("n_turns") > part_turns)
    overflow = LookupTable(
        overflow.select("conv_id", *_ORDER_COLUMNS, part.alias("part")),
        "conv_id",
        *_ORDER_COLUMNS,
    )
    part_numbers = F.explode(F.sequence(F.lit(0), part)).alias("part")
    parts = _filter_maximal(prefixes).select("conv_id", part_numbers, "n_copies")
    with_part = overflow.join(
        _deduplicate_skewed_turns(turns, prefixes), "left"
    ).withColumn("part", F.zeroifnull("part"))
    return with_part.join(parts, ["conv_id", "part"]).distinct()


def format_chats(
    conversations: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = 4096,
) -> DataFrame:
    """Render conversations (`conv_id`, `turn`, `role`, `text`), dropping prefixes of longer ones.

    Conversations are compared by their roles and texts in `turn` order. Among duplicates the lowest
    `conv_id` is kept, with the group size as `n_copies`. The result also has `part`, `n_turns`,
    `text` and `trained_spans`: the zero-based `start` and `end` character offsets of the trained
    role's messages, including the end-of-turn marker. A conversation of more than `part_turns`
    turns is split into parts, numbered from 0, whose texts concatenate to the full conversation.

    Rows with a null `conv_id` are dropped. A null turn sorts last, a null role becomes `unknown`
    and a null text becomes empty. Duplicate rows count once; different rows with the same turn are
    all kept, ordered by a hash of role and text. Other columns are ignored, and empty input gives
    an empty result.
    """
    content = F.concat("text", F.lit(template.after_text))
    rendered = F.concat(
        F.lit(template.before_role), "role", F.lit(template.after_role), content
    )
    end_offset = F.sum(F.length(rendered)).over(
        Window.partitionBy("conv_id", "part").orderBy(*_ORDER_COLUMNS)
    )
    span = F.struct((F.col("end") - F.length(content)).alias("start"), "end")
    sorted_turns = F.sort_array(
        F.collect_list(F.struct(*_ORDER_COLUMNS, rendered.alias("text")))
    )
    trained_spans = F.collect_list(F.when(F.col("role") == template.trained_role, span))
    return (
        _get_maximal_turns(_prepare_turns(conversations, part_turns), part_turns)
        .withColumn("end", end_offset)
        .groupBy("conv_id", "part")
        .agg(
            F.count("*").alias("n_turns"),
            F.max("n_copies").alias("n_copies"),
            F.array_join(sorted_turns.text, "").alias("text"),
            F.sort_array(trained_spans).alias("trained_spans"),
        )
    )
