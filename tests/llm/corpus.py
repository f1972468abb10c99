"""Small synthetic test corpora, including intentionally malformed texts."""

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"

_SYLLABLES = ("ka", "lo", "mi", "ne", "ru", "so", "ta", "vé")

# Column names that the operators use internally, plus one that requires quoting.
COLLIDING_COLUMN_NAMES = (
    *(
        "ids",
        "score",
        "hash",
        "key",
        "row",
        "node",
        "root",
        "bucket",
        "document",
        "text_hash",
    ),
    *(
        "kept",
        "count",
        "bytes",
        "link",
        "tree",
        "position",
        "_task",
        "_block",
        "_packed",
        "a.b",
    ),
)


def generate_text(
    seed: int, n_words: int, syllables: Sequence[str] = _SYLLABLES
) -> str:
    """Generate `n_words` space-separated words, each with one to four random syllables."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "a",
    "A",
    "one two three four",
    "ONE two\tthree\n\nfour ",
    "one two three four five",
    "It's we'RE they'll 1234 ...!? x_y",
    "École ÉCOLE e\u0301cole ΟΔΥΣΣΕΥΣ İstanbul straße \u0301mark",
    "wide\u00a0 \u2003 spaces\u3000\nand\u0085 more\u2028 \x1c\x1f nul\x00byte",
    "漢字かな交じり文 🙂🙂 emoji",
    "before<|endoftext|>after <|startoftext|> <|ENDOFTEXT|>",
    "echo " * 500,
    "z" * 3000,
    generate_text(1, 60_000),
]

# The edge case texts, plus a duplicate row, an id with two texts, null ids and min/max bigint ids.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (7, EDGE_CASE_TEXTS[7]),
    (8, generate_text(2, 30)),
    (None, generate_text(3, 30)),
    (None, EDGE_CASE_TEXTS[5]),
    (None, None),
    (-(2**63), generate_text(4, 30)),
    (2**63 - 1, generate_text(4, 30)),
]


def documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Create a (doc_id, text) DataFrame with an extra column for each colliding column name."""
    df = create_df(spark, rows, "doc_id bigint, text string").coalesce(3)
    return df.select("*", *(F.lit(name).alias(name) for name in COLLIDING_COLUMN_NAMES))
