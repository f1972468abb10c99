"""Test chat formatting and prefix deduplication of conversations. All turns are synthetic."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from tests.support import create_large_input_session, assert_same_rows, create_df
from tillstream.llm.chats import ChatTemplate, format_chats

PLAIN_TEMPLATE = ChatTemplate(
    before_role="", after_role=":", after_text=";", trained_role="bot"
)


def create_turns_df(spark, rows):
    df = create_df(spark, rows, "conv_id bigint, turn bigint, role string, text string")
    return df.withColumns(
        dict.fromkeys(["n_turns", "place", "part", "end", "_block"], F.lit(0))
    )


def test_snapshot_deduplication_matches_brute_force(crowded):
    rng = random.Random(0)
    sample_turns = [("user", "hi"), ("user", "ho"), ("bot", "hi"), ("use", "rhi")]
    logs = [tuple(rng.choices(sample_turns, k=rng.randint(1, 5))) for _ in range(300)]
    rows = [
        (n, n % 3 + 2 * i, *turn)
        for n, log in enumerate(logs)
        for i, turn in enumerate(log)
    ]
    rng.shuffle(rows)
    expected = []
    for log, n_copies in Counter(logs).items():
        if not any(
            len(other) > len(log) and other[: len(log)] == log for other in logs
        ):
            for part, start in enumerate(range(0, len(log), 3)):
                texts = [f"{role}:{text};" for role, text in log[start : start + 3]]
                expected.append(
                    (logs.index(log), part, len(texts), n_copies, "".join(texts))
                )
    actual = format_chats(create_turns_df(crowded, rows), PLAIN_TEMPLATE, part_turns=3)
    assert_same_rows(actual.drop("trained_spans"), expected)


def test_trained_spans_cover_assistant_turns(spark):
    long_text = "é" * 300_000
    rows = [
        (1, 0, "user", "🙂?"),
        (1, 1, "assistant", "Yes."),
        (1, 2, "assistant", long_text),
    ]
    (chat,) = format_chats(create_turns_df(spark, rows)).collect()
    assert chat.text.startswith(
        "<|im_start|>user\n🙂?<|im_end|>\n<|im_start|>assistant\nYes."
    )
    spans = [chat.text[start:end] for start, end in chat.trained_spans]
    assert spans == ["Yes.<|im_end|>\n", f"{long_text}<|im_end|>\n"]


def test_handles_nulls_duplicates_and_tied_turns(spark):
    rows = [(None, 0, "user", "lost"), (1, None, "bot", "last"), (1, 0, None, None)]
    rows += [(1, 5, "user", "twice")] * 2
    rows += [
        (2, 0, "user", "a"),
        (2, 0, "user", "b"),
        (3, 0, "user", "b"),
        (3, 0, "user", "a"),
    ]
    edge_case_chat, tied_chat = (
        format_chats(create_turns_df(spark, rows), PLAIN_TEMPLATE)
        .orderBy("conv_id")
        .collect()
    )
    assert (edge_case_chat.conv_id, edge_case_chat.text) == (
        1,
        "unknown:;user:twice;bot:last;",
    )
    assert (tied_chat.conv_id, tied_chat.n_turns, tied_chat.n_copies) == (2, 2, 2)


def test_skewed_duplicate_rows_are_deduplicated_before_shuffle(spark, capsys):
    # Simulate a large log: a single key can be broadcast, but the conversation list cannot.
    session = create_large_input_session(spark)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", 100)
    unique_rows = [(n, 0, "user", str(n)) for n in range(2, 50)]
    rows = [(1, 0, "user", "hi")] * 5000 + [(1, 1, "bot", "ho")] * 2 + unique_rows
    chats = format_chats(create_turns_df(session, rows), PLAIN_TEMPLATE).select(
        "conv_id", "text"
    )
    expected = [(1, "user:hi;bot:ho;"), *((n, f"user:{n};") for n, *_ in unique_rows)]
    assert_same_rows(chats.collect(), expected)
    chats.explain("formatted")
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage .*rowCount=([\d.E+]+)", capsys.readouterr().out
    )
    assert max(map(float, shuffle_row_counts)) < 100


def test_empty_input_returns_no_chats(spark):
    assert format_chats(create_turns_df(spark, [])).isEmpty()
