"""Text models for English reviews. Texts are processed in full and case-insensitively.

Both jobs use a naive Bayes model, computed as a single aggregation with one weight per term. The model stays
a DataFrame and is joined to the texts, so the vocabulary size is unbounded.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    exp,
    explode_outer,
    expr,
    lead,
    log,
    xxhash64,
    zeroifnull,
)

from tillroll.functions.columns import alias_columns
from tillroll.functions.ratings import MAX_NEGATIVE_RATING, MIN_POSITIVE_RATING
from tillroll.functions.text import extract_terms, fold_case
from tillroll.operators.combine import join_summary
from tillroll.operators.components import find_component_roots
from tillroll.operators.ranking import top_n_per_group
from tillroll.sources.scratch import materialize
from tillroll.sources.shop import Shop, ShopSource, open_shop

# Additive smoothing: each term gets this many pseudo-reviews at the base rate, which shrinks the weights of rare terms.
PRIOR_REVIEWS = 5

MAX_FAULTS_SHOWN = 8

# Two complaint terms are linked if their adjacency count exceeds the count expected by chance by at least this
# factor (lift) and this many standard deviations.
MIN_LIFT, MIN_DEVIATIONS = 2, 3


def review_sentiment_model(
    spark: SparkSession, source: ShopSource, held_out_days: int = 365
) -> DataFrame:
    """Predict from text alone the probability that each review in the last ``held_out_days`` has 4 or 5 stars.

    The model is trained on earlier reviews only. A text with no in-vocabulary terms gets the training base rate.
    """
    dated = _reviews_with_text(open_shop(spark, source), "review_date").filter(
        "review_date IS NOT NULL"
    )
    reviews = materialize(
        dated.select(
            "review_id",
            "review_date",
            *alias_columns(
                is_positive=f"rating >= {MIN_POSITIVE_RATING}",
                terms=extract_terms("text"),
            ),
        )
    )
    cutoff = reviews.selectExpr(
        f"zeroifnull(unix_date(max(review_date))) - {held_out_days:d}"
    ).first()[0]
    is_train = expr(f"review_date <= date_from_unix_date({cutoff})")
    base_log_odds, weights = _fit_term_weights(reviews.filter(is_train), "is_positive")
    return (
        join_summary(
            reviews.filter(~is_train).withColumn("term", explode_outer("terms")),
            weights,
            ["term"],
            "left",
        )
        .groupBy("review_id", "is_positive")
        .agg(
            *alias_columns(
                positive_probability=1
                / (1 + exp(-base_log_odds - zeroifnull(F.sum("weight"))))
            )
        )
    )


def review_complaint_topics(
    spark: SparkSession, source: ShopSource, top: int = 10, min_odds_ratio: float = 2.0
) -> DataFrame:
    """Extract the recurring topics in each category's 1- and 2-star reviews, with the terms that make up each topic.

    Complaint terms are learned from the ratings: each multiplies the odds of a low rating by ``min_odds_ratio`` or
    more. Terms that are frequently adjacent in a category's complaints, such as 'battery', 'died' and 'drained',
    form one ``topic``, named after its most frequent term. No sentence structure is assumed. Each topic includes
    its share of the category's low-rated reviews, its mean rating and an example review.
    """
    shop = open_shop(spark, source)
    labelled = _reviews_with_text(shop, "product_id").withColumn(
        "low", col("rating") <= MAX_NEGATIVE_RATING
    )
    reviews = materialize(
        labelled.withColumn("terms", extract_terms("text")).drop("text")
    )
    _, weights = _fit_term_weights(reviews, "low")
    stop_words = [
        word.upper() for word in StopWordsRemover.loadDefaultStopWords("english")
    ]
    complaint_terms = weights.filter(
        (col("weight") >= math.log(min_odds_ratio)) & ~col("term").isin(stop_words)
    )

    low_rated = reviews.filter("low").join(
        shop.products("category").dropna(), "product_id"
    )
    occurrences = low_rated.selectExpr(
        "category", "review_id", "rating", "posexplode(terms) AS (place, term)"
    )
    mentions = materialize(
        join_summary(occurrences, complaint_terms, ["term"], "left_semi").withColumn(
            "word", xxhash64("category", "term")
        )
    )
    topic_roots = find_component_roots(_find_parent_terms(mentions)).toDF(
        "word", "root"
    )
    complaints = mentions.join(topic_roots, "word", "left").withColumn(
        "theme", coalesce("root", "word")
    )
    topics = (
        complaints.select("category", "theme", "review_id", "rating")
        .distinct()
        .groupBy("category", "theme")
        .agg(
            *alias_columns(
                complaint_count="count(*)",
                avg_rating="avg(rating)",
                example_review_id="min(review_id)",
            )
        )
        .join(_top_faults_by_theme(complaints), "theme")
    )
    return (
        top_n_per_group(
            topics, [desc("complaint_count"), "faults"], top, "topic_rank", ["category"]
        )
        .join(
            low_rated.groupBy("category").agg(*alias_columns(low_rated="count(*)")),
            "category",
        )
        .selectExpr(
            "category",
            "topic_rank",
            "faults[0] AS topic",
            "array_join(faults, ', ') AS faults",
            "complaint_count",
            "complaint_count / low_rated AS complaint_share",
            "avg_rating",
            "example_review_id",
        )
    )


def _find_parent_terms(mentions: DataFrame) -> DataFrame:
    """Link each complaint term to the more frequent term it co-occurs with most significantly, if any.

    Each term has at most one parent, so the links form a forest and a term shared by two topics cannot merge them.
    """
    next_word = lead("word").over(Window.partitionBy("review_id").orderBy("place"))
    pairs = materialize(
        mentions.select("category", "word", next_word.alias("other"))
        .dropna()
        .selectExpr("category", "stack(2, word, other, other, word) AS (word, other)")
        .groupBy("category", "word", "other")
        .agg(*alias_columns(times="count(*)"))
    )
    totals = pairs.groupBy("word").agg(*alias_columns(total="sum(times)"))
    pair_stats = join_summary(
        join_summary(pairs, totals, ["word"]),
        totals.toDF("other", "other_total"),
        ["other"],
    )
    return (
        join_summary(
            pair_stats,
            pairs.groupBy("category").agg(*alias_columns(all_pairs="sum(times)")),
            ["category"],
        )
        .withColumn("expected", expr("double(total) * other_total / all_pairs"))
        .withColumn("deviations", expr("(times - expected) / sqrt(expected + 1)"))
        .filter(f"times >= {MIN_LIFT} * expected AND deviations >= {MIN_DEVIATIONS}")
        .filter("other_total > total OR other_total = total AND other > word")
        .groupBy("word")
        .agg(*alias_columns(closest="max_by(other, (deviations, other))"))
    )


def _reviews_with_text(shop: Shop, column: str) -> DataFrame:
    """Return the reviews with a valid rating and non-null text, which is case-folded into ``text``."""
    return (
        shop.reviews(column, "rating", "review_text")
        .filter("rating BETWEEN 1 AND 5 AND review_text IS NOT NULL")
        .select("review_id", column, "rating", fold_case("review_text").alias("text"))
    )


def _fit_term_weights(reviews: DataFrame, label: str) -> tuple[float, DataFrame]:
    """Return the prior log odds of ``label`` and a DataFrame of the log-odds ``weight`` that each ``term`` adds."""
    row_count, label_count = reviews.selectExpr(
        "count(*)", f"count_if({label})"
    ).first()
    base_rate = (label_count + 1) / (row_count + 2)
    base_log_odds = math.log(base_rate / (1 - base_rate))
    odds = (count_if(label) + PRIOR_REVIEWS * base_rate) / (
        count_if(~col(label)) + PRIOR_REVIEWS * (1 - base_rate)
    )
    # Decimal sums are order-independent, so identical texts get exactly the same score.
    weight = (log(odds) - base_log_odds).cast("decimal(8, 6)")
    # With a plain explode, Spark would infer a non-empty filter and tokenise every text again to evaluate it.
    occurrences = reviews.select(label, explode_outer("terms").alias("term")).filter(
        "term IS NOT NULL"
    )
    return base_log_odds, materialize(
        occurrences.groupBy("term").agg(weight.alias("weight"))
    )


def _top_faults_by_theme(complaints: DataFrame) -> DataFrame:
    term_counts = complaints.groupBy("theme", "term").agg(
        *alias_columns(uses="count(*)")
    )
    top_terms = top_n_per_group(
        term_counts, [desc("uses"), "term"], MAX_FAULTS_SHOWN, "place", ["theme"]
    )
    return top_terms.groupBy("theme").agg(
        *alias_columns(
            faults="sort_array(collect_list((place, lower(term) AS term))).term"
        )
    )
