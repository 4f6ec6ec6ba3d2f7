"""Queries that run each operator with production settings on the tables in a folder and return compact rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    crc32,
    expr,
    sha2,
    sort_array,
)

from tillroll.functions.columns import alias_columns
from tillroll.llm.corpus import optimizer_barrier, read_table, split_words
from tillroll.llm.decontamination import find_leaks
from tillroll.llm.licence_notices import FAMILY_NAMES, NOTICES
from tillroll.llm.licences import scan_licences
from tillroll.llm.near_duplicates import find_near_duplicate_groups
from tillroll.llm.packing import pack_examples
from tillroll.llm.quality_classifier import fit_quality_model
from tillroll.llm.quality_rules import evaluate_quality
from tillroll.llm.repeated_passages import remove_repeated_spans
from tillroll.llm.token_files import read_token_files, write_token_files
from tillroll.llm.tokenizing import Vocabulary
from tillroll.llm.toxicity import fit_toxicity_model, estimate_toxic_prior
from tillroll.llm.training import (
    TextModel,
    is_held_out,
    join_labels,
    score_texts,
    clean_labels,
)
from tillroll.llm.url_filter import UrlRule, classify_urls, weak_label
from tillroll.sources.scratch import resolve_output_folder

URL_RULES = (
    UrlRule("allow", "com"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def token_file_digests(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    tokenizer: str | None = None,
) -> DataFrame:
    """Write token files with end id 2, read them back, and return each document's offset, length and checksum."""
    output_folder = resolve_output_folder(spark, output)
    write_token_files(
        read_table(spark, folder, "documents"),
        output_folder,
        Vocabulary.load(spark, tokenizer),
        end_id=2,
    )
    return read_token_files(spark, output_folder).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the documents that contain a benchmark item, with the matched item and the amount of overlap."""
    return find_leaks(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's main counts and rule results. ``base_failed`` means too short or too repetitive."""
    return evaluate_quality(read_table(spark, folder, "documents")).selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed",
        "kept",
        "array_join(failed, ',') AS failed_rules",
    )


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group at a similarity threshold of 0.85, and whether it is kept."""
    groups = find_near_duplicate_groups(
        read_table(spark, folder, "documents"), threshold=0.85
    )
    return groups.withColumn("kept", expr("doc_id = component_id"))


def repeat_free_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeats of 20 or more words, and return each document's word counts and a digest of its kept words."""
    digest = sha2(array_join(split_words(col("text")), " "), 256).alias("kept_sha256")
    return remove_repeated_spans(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", digest
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page as allowed or blocked, using ``URL_RULES`` and templates learned from weak labels."""
    return classify_urls(
        read_table(spark, folder, "pages"),
        weak_label(col("url"), col("html")),
        URL_RULES,
    )


def licence_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's licences and best score. The ``base`` columns describe its licence family mentions."""

    def format_labels(matches_col: str) -> Column:
        return array_join(sort_array(array_distinct(f"{matches_col}.label")), ",")

    scanned = scan_licences(
        read_table(spark, folder, "documents"), FAMILY_NAMES + NOTICES
    )
    with_matches = scanned.select(
        "doc_id", "n_words", optimizer_barrier(matches=col("matches"))
    )
    return with_matches.withColumn(
        "base", F.filter("matches", lambda match: match["template"] < len(FAMILY_NAMES))
    ).select(
        "doc_id",
        "n_words",
        *alias_columns(
            n_base="bigint(size(base))",
            first_word="bigint(array_min(base.start))",
            last_word="bigint(array_max(base.start))",
            base_labels=format_labels("base"),
            labels=format_labels("matches"),
            score="coalesce(array_max(matches.score), 0D)",
        ),
    )


def pack_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Pack plain documents, with end id 1, into 2,048-token sequences, splitting them to fill gaps over 16 tokens."""
    pieces = pack_examples(
        docs, Vocabulary.load(docs.sparkSession, tokenizer), end_id=1, max_padding=16
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


def packing_layout(
    spark: SparkSession, folder: str, tokenizer: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the packed sequences, with a checksum in place of its ids."""
    return pack_documents(read_table(spark, folder, "documents"), tokenizer).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Fit on the training labels and return each document's probability of good quality. 0.3 or higher passes."""
    docs = read_table(spark, folder, "documents")
    return _predict(
        docs,
        fit_quality_model(docs, _read_training_labels(spark, folder)),
        threshold=0.3,
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Fit on the positive training labels and return each document's probability of being toxic.

    Negative labels are used only to estimate the class prior.
    """
    docs = read_table(spark, folder, "documents")
    labels = clean_labels(_read_training_labels(spark, folder), "toxic")
    prior = estimate_toxic_prior(join_labels(docs, labels))
    model = fit_toxicity_model(
        join_labels(docs, labels.filter("label = 1")), docs, prior
    )
    return _predict(docs, model, threshold=0.5)


def _read_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "labels").filter(~is_held_out())


def _predict(docs: DataFrame, model: TextModel, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return score_texts(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted
    )
