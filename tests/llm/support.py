"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Document = tuple[int | None, str | None]

# Column names that the operators use internally, plus one that differs from an input column only in case.
CONFLICTING_COLUMN_NAMES = (
    "anchor band block bucket class_id count digest document findings fingerprint grade group hash item kept n_tokens "
    "node number place row score severity shingle spans start text_hash token_ids toxic words _salt _0 TEXT"
).split()

_SYLLABLES = "an be ci do eu fa gö hi jo ka lé mu ni or pa qu ri sa to uv".split()


def generate_text(seed: object, num_words: int) -> str:
    """Generate deterministic pseudo-random text that shares no long passage with text from another seed."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def lines(seed: object, num_lines: int) -> list[str]:
    return [generate_text((seed, i), 6) for i in range(num_lines)]


def make_edge_case_documents(long_words: int = 30_000) -> list[Document]:
    """Return documents with null, empty, blank and very long texts, duplicate rows, and null, extreme and reused IDs."""
    duplicate_text = "\n".join(lines("repeated", 14))
    long_text = generate_text("long", long_words)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n\r\x0b\x0c"),
        (9004, None),
        (None, duplicate_text),
        (None, None),
        (9005, duplicate_text),
        (9005, duplicate_text),
        (9006, duplicate_text),
        (9007, generate_text("one", 70)),
        (9007, generate_text("other", 70)),
        (-(2**63), "😀 漢字\xa0\u2028\x00 " * 40),
        (2**63 - 1, "😀 漢字\xa0\u2028\x00 " * 41),
        (9008, long_text),
        (9009, long_text[len(long_text) // 3 : len(long_text) // 2]),
        (9010, "x" * 3000),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *[
            lit("extra").alias(name)
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        ],
    )


def make_minimal_corpus(
    spark: SparkSession, documents: Sequence[Document]
) -> DataFrame:
    """Create a corpus DataFrame from the documents, with null metadata columns."""
    df = spark.createDataFrame(documents, "doc_id bigint, text string").coalesce(3)
    return df.selectExpr(
        "*", "string(NULL) AS lang", "string(NULL) AS source", "bigint(NULL) AS n_chars"
    )


def corpus(spark: SparkSession, documents: Sequence[Document]) -> DataFrame:
    return with_conflicting_columns(make_minimal_corpus(spark, documents))


def to_multiset(rows: Iterable[Sequence]) -> Counter:
    """Convert rows to a multiset of nested tuples for order-independent comparison."""

    def to_hashable(value: object) -> object:
        return (
            tuple(map(to_hashable, value)) if isinstance(value, list | tuple) else value
        )

    return Counter(map(to_hashable, rows))
