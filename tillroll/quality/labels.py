"""Detect misspelled labels. Analytics jobs match strings exactly, so they silently exclude these rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_min,
    col,
    levenshtein,
    lit,
    lower,
    regexp_replace,
    struct,
    transform,
    when,
)

from tillroll.functions.columns import alias_columns
from tillroll.operators.combine import union_by_name
from tillroll.quality.rules import CATEGORIES, PAYMENT_METHODS, STATUSES
from tillroll.schema import ORDERS, PRODUCTS
from tillroll.sources.shop import ShopSource, open_shop

ALLOWED_VALUES = {
    (PRODUCTS, "category"): CATEGORIES,
    (ORDERS, "status"): STATUSES,
    (ORDERS, "payment_method"): PAYMENT_METHODS,
}


def dq_label_variants(
    spark: SparkSession, source: ShopSource, max_edits: int = 2
) -> DataFrame:
    """Return each invalid category, status and payment method with its row count and a suggested correction.

    ``suggestion`` is the closest allowed value within Levenshtein distance ``max_edits``, or null if there is
    none. Matching ignores case and characters outside a-z. Only rows with invalid values are shuffled.
    """
    shop = open_shop(spark, source)
    return union_by_name(
        shop.rows(table, column)
        .filter(~col(column).isin(*allowed_values))
        .groupBy(
            *alias_columns(
                table_name=lit(table.name), column_name=lit(column), value=column
            )
        )
        .agg(*alias_columns(row_count="count(*)"))
        .withColumn(
            "suggestion", _nearest_label(col("value"), allowed_values, max_edits)
        )
        for (table, column), allowed_values in ALLOWED_VALUES.items()
    )


def _nearest_label(value: Column, labels: Sequence[str], max_edits: int) -> Column:
    def normalize(text: Column) -> Column:
        return regexp_replace(lower(text), "[^a-z]", "")

    def score_label(label: Column) -> Column:
        return struct(
            levenshtein(normalize(value), normalize(label)).alias("edits"),
            label.alias("label"),
        )

    best_match = array_min(transform(lit(list(labels)), score_label))
    return when(best_match["edits"] <= max_edits, best_match["label"])
