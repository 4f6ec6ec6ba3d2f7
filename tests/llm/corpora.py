"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

Doc = tuple[int | None, str | None]

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wä zé".split()
FUNCTION_WORDS = "the of and to in".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "One",
    "ÉCOLE école K",
    "a\u00a0b\u2003 c\u0085d \u3000 \n\n  e\x1f\x1c f\x00g",
    "emoji 🙂 and 中文 mixed,with.marks! it's  they'll <|endoftext|> done \n",
    "x" * 70_000,
    "same " * 300,
]

# Possible input column names that collide with columns the operators create.
CONFLICTING_COLUMN_NAMES = (
    "row words lines kept failed n_words spans positions score label count block bucket component_id node root pool"
    " prompt ids start length matches host path shape template rule verdict n_removed item_id weight"
).split()


def generate_words(seed: int, length: int) -> list[str]:
    """Generate prose-like words. Outputs for different seeds share no long word sequences."""
    rng = random.Random(seed)
    return [
        (
            rng.choice(FUNCTION_WORDS)
            if index % 4 == 0
            else "".join(rng.choices(SYLLABLES, k=rng.randint(2, 5)))
        )
        for index in range(length)
    ]


def generate_sentence(seed: int, length: int) -> str:
    return " ".join(generate_words(seed, length))


def replace_random_words(words: list[str], seed: int, n_replacements: int) -> list[str]:
    """Return a copy of ``words`` with ``n_replacements`` randomly chosen words replaced."""
    rng = random.Random(seed)
    edited_words = list(words)
    for index in rng.sample(range(len(edited_words)), n_replacements):
        edited_words[index] = f"edit{rng.getrandbits(40)}"
    return edited_words


def assign_doc_ids(texts: Iterable[str | None]) -> list[Doc]:
    """Assign non-contiguous ids to the texts, from a range that includes negative values and exceeds 32 bits."""
    texts = list(texts)
    ids = random.Random(len(texts)).sample(
        range(-len(texts), 3 * len(texts)), len(texts)
    )
    return [(doc_id * 1_000_000_007, text) for doc_id, text in zip(ids, texts)]


def create_documents_df(spark: SparkSession, rows: Iterable[Doc]) -> DataFrame:
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_cols = {
        name: lit(name) for name in CONFLICTING_COLUMN_NAMES if name not in df.columns
    }
    return df.withColumns(
        {
            **extra_cols,
            "tags": create_map(lit("k"), lit(1)),
            "lang": lit(None).cast("string"),
        }
    )


def collect_by_doc_id(df: DataFrame, *columns: str) -> dict:
    """Collect the given columns into a dict keyed by ``doc_id``, asserting that the ids are unique."""
    rows = df.select("doc_id", *columns).collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {
        doc_id: values[0] if len(values) == 1 else tuple(values)
        for doc_id, *values in rows
    }
