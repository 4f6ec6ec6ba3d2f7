"""Corpus table readers and document helpers shared by the operators."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    max_by,
    octet_length,
    regexp_extract_all,
    struct,
    transform,
    zeroifnull,
)

from tillroll.llm.tasks import ROW_BYTES
from tillroll.sources import files

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, corpus_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(
        files.child(files.escape_glob(corpus_dir), f"{table_name}.parquet")
    )


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text``, so other input columns cannot collide with those the operators add."""
    return docs.select(col("doc_id").cast("bigint"), col("text").cast("string"))


def whole_rows(docs: DataFrame) -> DataFrame:
    """Pack each row into a ``row`` struct. ``select("row.*")`` restores it, regardless of columns added since."""
    return docs.select(struct("*").alias("row"))


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, as required by operators that order or compare documents.

    Rows with a null id are dropped. Among rows with the same id, the one whose text sorts last is kept.
    The ids are checked first, so texts are shuffled only if there are duplicates.
    """
    docs_with_id = docs.filter("doc_id IS NOT NULL")
    if docs_with_id.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return docs_with_id
    max_text_row = max_by("row", struct("row.text")).alias("row")
    return (
        whole_rows(docs_with_id).groupBy("row.doc_id").agg(max_text_row).select("row.*")
    )


def estimate_num_partitions(
    docs: DataFrame, partition_bytes: int, text_col: Column | str = "text"
) -> int:
    """Estimate the number of partitions needed for each to hold about ``partition_bytes``."""
    total_bytes = docs.agg(
        F.sum(zeroifnull(octet_length(text_col)) + ROW_BYTES)
    ).first()[0]
    return math.ceil((total_bytes or 1) / partition_bytes)


def split_words(text: Column) -> Column:
    """Split text into an array of words. Null text yields an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it while iterating over an array."""
    return transform(array(value), func)[0]


def optimizer_barrier(**columns: Column) -> Column:
    """Wrap columns for a ``select`` so Catalyst cannot inline them into later filters or higher-order functions."""
    return inline(
        array(struct(*(column.alias(name) for name, column in columns.items())))
    )
