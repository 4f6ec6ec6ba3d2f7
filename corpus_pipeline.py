"""Pipeline that cleans raw documents and packs them into training sequences.

Each stage's output is materialised as Parquet before the next stage reads it. All stages except the last preserve
the input columns. Columns other than ``doc_id`` and ``text`` may have any name and may be null, texts are never
truncated on read, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tillroll.llm.corpus import read_table
from tillroll.llm.decontamination import drop_contaminated
from tillroll.llm.near_duplicates import drop_near_duplicates
from tillroll.llm.quality_rules import filter_by_quality
from tillroll.llm.queries import pack_documents
from tillroll.llm.repeated_passages import deduplicate_passages
from tillroll.session import build_session
from tillroll.sources.scratch import Workspace


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including null and blank texts. Rows are evaluated independently."""
    return filter_by_quality(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate group (Jaccard similarity >= 0.8 on five-word shingles).

    Rows with a null id are dropped and the rest are deduplicated by id. Null and blank texts are kept.
    """
    return drop_near_duplicates(docs, threshold=0.8, shingle_words=5)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate passages of 20 words or more, keeping the first occurrence, and recompute ``n_chars``.

    Documents that lose all their words are dropped. Null ids, duplicate ids and empty texts are handled as in
    ``near_dedup``.
    """
    deduplicated_df = deduplicate_passages(docs, window_words=20)
    if "n_chars" not in docs.columns:
        return deduplicated_df
    return deduplicated_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item from ``sf_dir``, and any other rows with the same ids."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and return their token ids as pieces packed into 2,048-token sequences.

    An empty text yields only the end token. Rows with a null id are dropped, and duplicate ids are packed once.
    """
    return pack_documents(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("substring_dedup", substring_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``. At most two stages' results are on disk at a time."""
    docs = source_df = read_table(spark, sf_dir, "documents")
    with Workspace(spark) as workspace:
        for _, stage in STAGES:
            previous_df, docs = docs, workspace.keep(stage(spark, docs, sf_dir))
            if previous_df is not source_df:
                workspace.release(previous_df)
        return workspace.hand_over(docs)


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument(
        "source", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.source).write.parquet(args.output)


if __name__ == "__main__":
    main()
