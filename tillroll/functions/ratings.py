"""Star rating thresholds and buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

MIN_POSITIVE_RATING = 4
MAX_NEGATIVE_RATING = 2


def rating_bucket(avg_rating: str) -> Column:
    """Return the one-star bucket of an average rating, or null if unrated. The outer buckets are open-ended."""
    return expr(
        f"CASE WHEN {avg_rating} < 2 THEN '1-2' WHEN {avg_rating} < 3 THEN '2-3' "
        f"WHEN {avg_rating} < 4 THEN '3-4' WHEN {avg_rating} >= 4 THEN '4-5' END"
    )
