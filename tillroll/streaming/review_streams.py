"""Streaming job for product reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.columns import alias_columns
from tillroll.functions.ratings import rating_bucket
from tillroll.schema import REVIEWS
from tillroll.sources.shop import open_shop
from tillroll.sources.store import KeyedTable
from tillroll.streaming.repeats import first_arrivals
from tillroll.streaming.runner import BATCH_BYTES, StreamJob


def stream_product_ratings(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    batch_bytes: int = BATCH_BYTES,
    follow: bool = False,
) -> DataFrame:
    """Upsert each rated product's average rating, rating bucket and latest rating into ``product_ratings``.

    The latest review is chosen by ``review_date``, with null dates treated as oldest and ties broken by the
    highest ``review_id``.
    """
    job = StreamJob(spark, source, output, batch_bytes)
    ratings = (
        job.read(REVIEWS)
        .select("review_id", "product_id", "rating", "review_date")
        .filter("rating IS NOT NULL AND product_id IS NOT NULL")
        .transform(first_arrivals, "review_id")
        .groupBy("product_id")
        .agg(
            *alias_columns(
                rating_count="count(*)",
                avg_rating="sum(rating) / count(*)",
                latest="max(struct(review_date, review_id, rating))",
            )
        )
    )

    # Join after aggregating to avoid skew from hot product keys. The products table is reloaded for every batch.
    def enrich_ratings(updates: DataFrame) -> DataFrame:
        return updates.join(
            open_shop(spark, source).products("category"), "product_id"
        ).select(
            "product_id",
            "category",
            "rating_count",
            "avg_rating",
            *alias_columns(
                rating_bucket=rating_bucket("avg_rating"),
                latest_rating="latest.rating",
                latest_review_date="latest.review_date",
            ),
        )

    table = KeyedTable(
        spark,
        job.folder,
        "product_ratings",
        "product_id",
        enrich_ratings(ratings).schema,
    )
    job.for_each_batch(
        "product_ratings",
        ratings,
        lambda updates, _: table.upsert(enrich_ratings(updates)),
    )
    job.run(follow)
    return table.read()
