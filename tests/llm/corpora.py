"""Small synthetic corpora and reference implementations for checking results."""

import random
import re
import string
import tracemalloc
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words(ascii_lower(text))


def prose(seed: int, words: int, letters: str = "aeinorstl") -> str:
    """Generate a line of random words. Different seeds are very unlikely to produce duplicates."""
    rng = random.Random(seed)
    return (
        " ".join(
            "".join(rng.choices(letters, k=rng.randint(3, 7))) for _ in range(words)
        )
        + "."
    )


def edited(line: str, index: int, replacement: str = "changed") -> str:
    words = line.split(" ")
    return " ".join([*words[:index], replacement, *words[index + 1 :]])


# Exceeds the chunk size, so it is processed separately from adjacent documents.
LONG_TEXT = "\n".join(prose(seed, 9000) for seed in range(1000, 1021))

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c\n",
    "one",
    "Two  Words",
    "123 456",
    "ÉCOLE École école ß 中文 😀 İ é it's\x00 <|endoftext|>",
    "a b c d e a b c d e f\n\na b c d e a b c d e f\n \n \n#*$ %&|<>\n",
    "x x x x x x",
    LONG_TEXT,
    prose(1, 60),
    prose(1, 60),
]


def make_documents_df(
    spark: SparkSession, rows: list[tuple], id_column: str = "doc_id"
) -> DataFrame:
    """Build a documents DataFrame from ``(id, text)`` pairs."""
    ids = [row[0] for row in rows]
    texts = [row[1] for row in rows]
    return spark.createDataFrame(
        pa.table(
            {id_column: pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
        )
    )


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Build a documents DataFrame with sequential IDs starting at 0."""
    return make_documents_df(spark, list(enumerate(texts)))


def with_conflicting_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Add map-typed columns whose names collide with output and intermediate columns."""
    names = (
        *names,
        "count",
        "document",
        "lines",
        "removed",
        "piece",
        "label",
        "odd.name",
    )
    return docs.withColumns({name: create_map(lit("k"), lit(1)) for name in names})


def with_duplicate_and_null_ids(docs: DataFrame) -> DataFrame:
    """Duplicate every row, then add a null text under an existing ID and a row with a null ID."""
    return docs.union(docs).union(
        make_documents_df(docs.sparkSession, [(3, None), (None, "no id")])
    )


def collect_by_id(df: DataFrame, *columns: str) -> dict:
    """Map each ``doc_id`` to a tuple of ``columns``, or to a scalar for one column. IDs must be unique."""
    rows = df.select("doc_id", *columns).collect()
    assert len(rows) == len({row[0] for row in rows})
    return {row[0]: tuple(row[1:]) if len(columns) > 1 else row[1] for row in rows}


@contextmanager
def peak_memory() -> Iterator[Callable[[], int]]:
    """Yield a function that returns the peak Python and NumPy memory usage within the block, in bytes."""
    tracemalloc.start()
    try:
        yield lambda: tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
