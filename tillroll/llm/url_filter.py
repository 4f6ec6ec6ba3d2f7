"""Filter URLs with allow/block rules, falling back to path templates learned from labelled pages.

Each host's paths form a tree that is generalised top-down. Numbers and ids in a segment become placeholders, and
rare segments are pooled. Branches whose bad-page rate does not differ significantly from their largest sibling's
are merged with it into ``*``, along with their subtrees. A template is rejected if its smoothed bad-page rate is
high.

Pages are first aggregated by normalised path (``shape``). Every later step is a distributed aggregation or join, so
no single task has to process a whole host.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    get,
    length,
    lit,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_replace,
    split,
    struct,
    translate,
    try_divide,
    when,
)

from tillroll.functions.columns import alias_columns
from tillroll.operators.combine import join_summary, union_by_name
from tillroll.sources.scratch import Workspace, materialize

# URL keywords that indicate gambling, pharmacy, adult or advertising spam.
SPAM_WORDS = (
    "ads adult bet bets betting casino escort pills poker porn spam viagra xxx".split()
)

_COUNTS = ("pages", "labelled", "bad")


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, matching paths with the prefix ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


@dataclass(frozen=True)
class TreeSettings:
    min_pages: int = 5
    """Segments with fewer pages are treated as variable and pooled into ``{var}``."""
    max_z: float = 2.58
    """Maximum two-proportion z-score at which two branches are considered similar."""
    depth: int | None = None
    """If set, segments beyond this depth are replaced by the wildcard ``**``. Otherwise full paths are used."""
    prior: float = 0.1
    """Expected bad-page rate of an unknown host."""
    smoothing: float = 5.0
    """Pseudocount, in labelled pages, for smoothing host rates towards the prior and template rates towards the host's."""
    reject_from: float = 0.7
    """Templates with a smoothed bad-page rate at or above this threshold are rejected."""


def classify_urls(
    pages: DataFrame,
    is_bad: Column,
    rules: Sequence[UrlRule] = (),
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``template`` and its ``purity`` for every row.

    ``is_bad`` is the page label, or null for unlabelled pages. The longest matching rule applies, with ties broken by
    list order. If none matches, ``rule`` is null and the page is blocked if its template is rejected.

    A URL that is null or lacks ``://`` has an empty host and path. Every row is counted and classified, including
    those with null or duplicate ids. Other columns are ignored.
    """
    parsed = pages.select(
        "page_id",
        *_parse_host_and_path(col("url")),
        is_bad.cast("boolean").alias("is_bad"),
    )
    normalised = parsed.withColumn(
        "shape", _normalise_path(col("path"), settings.depth)
    )
    with_templates = join_summary(
        normalised, _learn_templates(normalised, settings), ["host", "shape"], "left"
    )
    rule = _longest_matching_rule(rules)
    template_verdict = when(col("purity") >= settings.reject_from, "block").otherwise(
        "allow"
    )
    verdict_cols = alias_columns(
        rule=rule["name"], verdict=coalesce(rule["verdict"], template_verdict)
    )
    return with_templates.select(
        "page_id", "host", "path", *verdict_cols, "template", "purity"
    )


def weak_label(url: Column, html: Column, max_noise: float = 0.05) -> Column:
    """Heuristically label an unlabelled page as bad if its URL contains a spam word or its visible text is noisy.

    Text is noisy if its fraction of symbols and exclamation marks exceeds ``max_noise``. The label is null when there
    is neither a spam word nor any visible text.
    """
    has_spam_word = url.rlike(
        f"(?i)(?<![a-z])({'|'.join(SPAM_WORDS)})(?![a-z])"
    ).eqNullSafe(True)
    visible_text = regexp_replace(
        html, r"(?is)<(script|style)\b.*?(?:</\1>|\z)|<[^<>]*>|&#?\w+;", ""
    )
    return has_spam_word | (
        try_divide(regexp_count(visible_text, lit("[#*$%|!]")), length(visible_text))
        > max_noise
    )


def _parse_host_and_path(url: Column) -> list[Column]:
    host, path = (
        regexp_extract(coalesce(url, lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return alias_columns(
        host=translate(host, string.ascii_uppercase, string.ascii_lowercase), path=path
    )


def _normalise_path(path: Column, depth: int | None) -> Column:
    """Remove repeated and trailing slashes, and replace ids, numbers and segments beyond ``depth`` with placeholders."""
    cleaned = regexp_replace(regexp_replace(path, "/+", "/"), r"/\z", "")
    truncated = (
        cleaned
        if depth is None
        else regexp_replace(cleaned, f"(?s)^((?:/[^/]+){{{depth}}})/.*", "$1/**")
    )
    return regexp_replace(
        regexp_replace(truncated, "[0-9a-fA-F-]{16,}", "{id}"), "[0-9]+", "{n}"
    )


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    def match_rule(rule: UrlRule) -> Column:
        is_match = concat(lit("."), "host").endswith(f".{rule.host}") & col(
            "path"
        ).startswith(rule.path)
        return when(
            is_match,
            struct(
                *alias_columns(
                    name=lit(rule.host + rule.path), verdict=lit(rule.verdict)
                )
            ),
        )

    longest_first = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    return coalesce(
        *map(match_rule, longest_first),
        lit(None).cast("struct<name: string, verdict: string>"),
    )


def _learn_templates(pages: DataFrame, settings: TreeSettings) -> DataFrame:
    """Return the ``template`` and ``purity`` for each host and normalised path."""
    count_aggs = alias_columns(
        pages="count(*)", labelled="count(is_bad)", bad="count_if(is_bad)"
    )
    with Workspace(pages.sparkSession) as workspace:
        initial_cols = alias_columns(
            template=lit(""), rest=array_remove(split("shape", "/"), "")
        )
        paths = workspace.keep(
            pages.groupBy("host", "shape").agg(*count_aggs).select("*", *initial_cols)
        )
        pass_results = [paths]
        while not (pending := paths.filter("size(rest) > 0")).isEmpty():
            collapsed = workspace.keep(
                _collapse_single_branch_levels(pending, settings)
            )
            pooled = workspace.keep(_pool_rare_segments(collapsed, settings))
            workspace.release(collapsed)
            paths = workspace.keep(_merge_similar_branches(pooled, settings))
            workspace.release(pooled)
            pass_results.append(paths)
        paths = union_by_name(pass_results).filter("size(rest) = 0").drop("rest")
        purities = _compute_template_purity(paths, settings)
        return materialize(
            join_summary(paths.drop(*_COUNTS), purities, ["host", "template"])
        )


def _sum_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in _COUNTS))


def _collapse_single_branch_levels(
    paths: DataFrame, settings: TreeSettings
) -> DataFrame:
    """Move each node's common prefix (its leading single-branch levels) from ``rest`` to ``template``.

    Traversal then takes one pass per branch point along a path, regardless of the number of segments between them.
    """
    node_keys = ["host", "template"]
    segments = paths.select(
        *node_keys, *_COUNTS, posexplode("rest").alias("level", "segment")
    )
    branch = when(col("pages") >= settings.min_pages, col("segment")).otherwise("{var}")
    branches = _sum_counts(segments, [*node_keys, "level", "segment"]).withColumn(
        "branch", branch
    )
    levels = branches.groupBy(*node_keys, "level").agg(
        *alias_columns(low="min(branch)", high="max(branch)")
    )
    prefix_aggs = alias_columns(
        names="sort_array(collect_list(struct(level, low))).low",
        fork="min(IF(low < high, level, NULL))",
    )
    common_prefix = expr("slice(names, 1, coalesce(fork, size(names))) AS trunk")
    prefixes = (
        levels.groupBy(node_keys).agg(*prefix_aggs).select(*node_keys, common_prefix)
    )
    template = expr("concat_ws('/', template, slice(trunk, 1, size(rest)))")
    remaining_segments = expr("slice(rest, size(trunk) + 1, size(rest))")
    return (
        join_summary(paths, prefixes, node_keys)
        .withColumns({"template": template, "rest": remaining_segments})
        .drop("trunk")
    )


def _pool_rare_segments(paths: DataFrame, settings: TreeSettings) -> DataFrame:
    """Pop the next segment of ``rest`` into ``branch`` (null if none remain), replacing rare ones with ``{var}``."""
    keys = ["host", "template", "branch"]
    with_branch = paths.withColumns(
        {"branch": get("rest", 0), "rest": expr("slice(rest, 2, size(rest))")}
    )
    frequent = (
        _sum_counts(with_branch, keys)
        .filter(col("pages") >= settings.min_pages)
        .select(*keys, expr("true AS stays"))
    )
    branch = expr("IF(stays OR branch IS NULL, branch, '{var}')")
    return (
        join_summary(with_branch, frequent, keys, "left")
        .withColumn("branch", branch)
        .drop("stays")
    )


def _merge_similar_branches(paths: DataFrame, settings: TreeSettings) -> DataFrame:
    """Append each path's branch to its template, or ``*`` if the branch is merged with similar siblings."""
    node_keys = ["host", "template"]
    branches = _sum_counts(paths.filter("branch IS NOT NULL"), [*node_keys, "branch"])
    largest_branches = branches.groupBy(node_keys).agg(
        F.max(struct("labelled", "pages", "branch", "bad")).alias("main")
    )
    pooled_rate = expr("try_divide(bad + main.bad, labelled + main.labelled)")
    rate_diff = expr("try_divide(bad, labelled) - try_divide(main.bad, main.labelled)")
    variance = (
        pooled_rate
        * (1 - pooled_rate)
        * expr("try_divide(1, labelled) + try_divide(1, main.labelled)")
    )
    is_similar = coalesce(
        rate_diff * rate_diff <= settings.max_z**2 * variance, lit(True)
    )
    similar_branches = join_summary(branches, largest_branches, node_keys).filter(
        is_similar & expr("branch <> main.branch")
    )
    wildcards = similar_branches.select(
        *node_keys,
        expr("explode(array(branch, main.branch)) AS branch"),
        lit("*").alias("star"),
    )
    with_wildcards = join_summary(
        paths, wildcards.distinct(), [*node_keys, "branch"], "left"
    )
    extended_template = concat_ws("/", "template", coalesce("star", "branch"))
    return with_wildcards.withColumn("template", extended_template).drop(
        "star", "branch"
    )


def _compute_template_purity(paths: DataFrame, settings: TreeSettings) -> DataFrame:
    def smooth_bad_rate(prior: Column) -> Column:
        return (col("bad") + settings.smoothing * prior) / (
            col("labelled") + settings.smoothing
        )

    host_rates = _sum_counts(paths, ["host"]).select(
        "host", smooth_bad_rate(lit(settings.prior)).alias("host_share")
    )
    templates = join_summary(
        _sum_counts(paths, ["host", "template"]), host_rates, ["host"]
    )
    return templates.select(
        "host", "template", smooth_bad_rate(col("host_share")).alias("purity")
    )
