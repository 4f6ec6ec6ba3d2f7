"""Exact frequent pair and itemset mining for baskets of any size.

Input rows have ``basket`` and ``item`` columns. Only baskets of bounded size are collected into one array and
exploded into pairs. Oversized baskets use prefix filtering (Bayardo et al., 2007), so the few largest
baskets only verify candidate pairs and never generate them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, element_at, expr, sort_array

from tillroll.operators.combine import join_summary, union_by_name
from tillroll.operators.ranking import top_n_per_group
from tillroll.sources.scratch import Workspace, materialize

MAX_SMALL_BASKET_SIZE = 256


class Baskets:
    """Finds items that co-occur in at least ``min_support`` baskets.

    ``max_small_size`` only selects the algorithm used for a basket and never affects the result.
    """

    def __init__(
        self,
        basket_items: DataFrame,
        min_support: int,
        max_small_size: int = MAX_SMALL_BASKET_SIZE,
    ):
        if min_support < 1:
            raise ValueError(f"min_support must be at least 1, not {min_support}")
        self._min_support = min_support
        self._ordinary_size = max_small_size
        self._members = materialize(basket_items.select("basket", "item").distinct())
        self._sizes = _sizes(self._members)
        self.count, self._oversized = self._sizes.selectExpr(
            "count(*)", f"count_if(size > {max_small_size})"
        ).first()

    def frequent_items(self) -> DataFrame:
        """Return each frequent ``item`` with its support count, ``baskets``."""
        return self._frequent(self._members, "item")

    def frequent_pairs(self) -> DataFrame:
        """Return each frequent pair (``low``, ``high``) with its support count, ``baskets``."""
        return self._frequent(self._pair_occurrences(), "low", "high")

    def frequent_sets(self) -> DataFrame:
        """Return frequent itemsets as sorted arrays of two or more ``items`` with their support count, ``baskets``.

        An itemset is extended only within its own baskets, and only by items frequently paired with its last item.
        """
        with Workspace(self._members.sparkSession) as workspace:
            occurrences = workspace.keep(self._pair_occurrences())
            pairs = materialize(self._frequent(occurrences, "low", "high"))
            directed_pairs = workspace.keep(_orient_by_degree(pairs))
            edges = workspace.keep(
                occurrences.join(directed_pairs, ["low", "high"]).select(
                    "basket", "last", "next"
                )
            )

            levels = [pairs.selectExpr("array(low, high) AS items", "baskets")]
            prefixes = edges.selectExpr("basket", "array(last, next) AS items")
            while not levels[-1].isEmpty():
                extensions = prefixes.withColumn("last", element_at("items", -1)).join(
                    edges, ["basket", "last"]
                )
                candidates = workspace.keep(
                    extensions.selectExpr(
                        "basket", "array_append(items, next) AS items"
                    )
                )
                workspace.release(occurrences)
                levels.append(materialize(self._frequent(candidates, "items")))
                occurrences, prefixes = candidates, candidates.join(
                    levels[-1], "items", "left_semi"
                )
        return union_by_name(levels).withColumn("items", sort_array("items"))

    def _frequent(self, occurrences: DataFrame, *keys: str) -> DataFrame:
        counts = occurrences.groupBy(*keys).agg(expr("count(*) AS baskets"))
        return counts.filter(f"baskets >= {self._min_support}")

    def _pair_occurrences(self) -> DataFrame:
        """Return (``basket``, ``low``, ``high``) rows that include every occurrence of every frequent pair."""
        basket_items = join_summary(
            self._members, self.frequent_items(), ["item"], "left_semi"
        )
        if not self._oversized:
            return _small_basket_pairs(basket_items)
        large_baskets = materialize(self._sizes.filter(f"size > {self._ordinary_size}"))
        large_df = materialize(basket_items.join(large_baskets, "basket"))

        # The smallest basket containing a frequent pair is not among either item's min_support - 1 largest.
        # Candidate generation can therefore skip each item's largest baskets without missing a frequent pair.
        largest = top_n_per_group(
            large_df, [desc("size"), "basket"], self._min_support - 1, "place", ["item"]
        )
        skipped = materialize(largest.select("basket", "item"))
        prefixes = large_df.select("basket", "item").join(
            skipped, ["basket", "item"], "left_anti"
        )
        small_df = basket_items.join(large_baskets, "basket", "left_anti")
        candidates = materialize(
            _small_basket_pairs(small_df).unionByName(
                _large_basket_pairs(prefixes, self._ordinary_size)
            )
        )
        return candidates.unionByName(
            _verify_candidate_pairs(
                candidates.select("low", "high").distinct(), skipped, large_df
            )
        )


def _sizes(basket_items: DataFrame) -> DataFrame:
    return basket_items.groupBy("basket").agg(expr("count(*) AS size"))


def _orient_by_degree(pairs: DataFrame) -> DataFrame:
    """Orient each pair from its lower-degree item, ``last``, to its higher-degree item, ``next``.

    This puts high-degree items at the end of an itemset, avoiding a quadratic fan-out across their neighbours.
    """
    degrees = (
        pairs.selectExpr("explode(array(low, high)) AS item").groupBy("item").count()
    )
    for endpoint in ("low", "high"):
        pairs = join_summary(
            pairs, degrees.toDF(endpoint, f"{endpoint}_partners"), [endpoint]
        )
    low_first = "low_partners <= high_partners"
    return pairs.selectExpr(
        "low",
        "high",
        f"IF({low_first}, low, high) AS last",
        f"IF({low_first}, high, low) AS next",
    )


def _small_basket_pairs(basket_items: DataFrame) -> DataFrame:
    """Generate item pairs for baskets that are known to be small."""
    return (
        basket_items.groupBy("basket")
        .agg(expr("sort_array(collect_list(item)) AS items"))
        .selectExpr("basket", "items", "posexplode(items) AS (position, low)")
        .selectExpr(
            "basket", "low", "explode(slice(items, position + 2, size(items))) AS high"
        )
    )


def _large_basket_pairs(basket_items: DataFrame, chunk_size: int) -> DataFrame:
    """Generate item pairs for large baskets by splitting them into chunks, with one join key per pair of chunks."""
    chunks = (
        join_summary(basket_items, _sizes(basket_items), ["basket"])
        .selectExpr("basket", "item", f"ceil(size / {chunk_size}) AS chunks")
        .groupBy("basket", "chunks", expr("pmod(xxhash64(item), chunks) AS chunk"))
        .agg(expr("collect_list(item) AS items"))
    )
    left = chunks.selectExpr(
        "basket",
        "chunk AS x",
        "explode(sequence(chunk, chunks - 1)) AS y",
        "items AS xs",
    )
    right = chunks.selectExpr(
        "basket", "explode(sequence(0L, chunk)) AS x", "chunk AS y", "items AS ys"
    )
    return (
        left.join(right.hint("shuffle_merge"), ["basket", "x", "y"])
        .selectExpr("basket", "x = y AS same_chunk", "explode(xs) AS one", "ys")
        .selectExpr("basket", "same_chunk", "one", "explode(ys) AS other")
        .filter("NOT same_chunk OR one < other")
        .selectExpr(
            "basket", "least(one, other) AS low", "greatest(one, other) AS high"
        )
    )


def _verify_candidate_pairs(
    candidates: DataFrame, skipped: DataFrame, basket_items: DataFrame
) -> DataFrame:
    """Find occurrences of candidate pairs in the baskets that prefix filtering skipped for either item."""

    def find_occurrences(item_col: str, other_col: str) -> DataFrame:
        candidate_baskets = candidates.join(
            skipped.withColumnRenamed("item", item_col), item_col
        )
        return candidate_baskets.join(
            basket_items.withColumnRenamed("item", other_col),
            ["basket", other_col],
            "left_semi",
        )

    return (
        find_occurrences("low", "high")
        .unionByName(find_occurrences("high", "low"))
        .distinct()
    )
