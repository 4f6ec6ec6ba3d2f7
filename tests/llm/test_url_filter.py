"""Tests for URL rules and learned path templates, using synthetic sites."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpora import generate_sentence, with_conflicting_columns
from tillroll.llm.queries import URL_RULES
from tillroll.llm.url_filter import TreeSettings, classify_urls, weak_label


def collect_url_verdicts(spark, labelled_urls, *args) -> list:
    rows = [
        (page_id, url, is_bad) for page_id, (url, is_bad) in enumerate(labelled_urls)
    ]
    pages_df = with_conflicting_columns(
        spark.createDataFrame(rows, "page_id bigint, url string, bad boolean")
    )
    return classify_urls(pages_df, col("bad"), *args).orderBy("page_id").collect()


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "https://Shop.COM/a?x=/b#c": ("shop.com", "/a", "com/", "allow"),
        "http://m.example.com/en/1": (
            "m.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        "http://a.WWW.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://notexample.com/en/1": ("notexample.com", "/en/1", "com/", "allow"),
        "http://example.com/EN/1": ("example.com", "/EN/1", "com/", "allow"),
        "http://example.com?u=http://x.net/es/": ("example.com", "", None, "allow"),
        "ftp://net/fr/\nx": ("net", "/fr/\nx", "net/fr/", "block"),
        "http://É.net:80/es/": ("É.net:80", "/es/", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = collect_url_verdicts(spark, [(url, None) for url in expected], URL_RULES)
    assert [(row.host, row.path, row.rule, row.verdict) for row in rows] == list(
        expected.values()
    )


def test_templates_propagate_labels_to_unlabelled_pages_on_same_host(spark):
    def generate_labelled_urls(
        prefix: str, num_pages: int, bad_interval: int
    ) -> list[tuple]:
        slugs = (
            generate_sentence(seed, 4).replace(" ", "_") for seed in range(num_pages)
        )
        return [
            (f"{prefix}/{slug}/p{page}", page % bad_interval == 0)
            for page, slug in enumerate(slugs, 1)
        ]

    host_paths = [
        "a.org/tag/new/p1",
        "a.org/news/new/p2/",
        "a.org//blog/new/p3",
        "b.org/tag/new/p4",
    ]
    unlabelled = [f"http://{host_path}" for host_path in host_paths]
    labelled = [
        *generate_labelled_urls("http://a.org/tag", 30, bad_interval=1),
        *generate_labelled_urls("http://a.org/news", 60, bad_interval=12),
        *generate_labelled_urls("http://a.org/blog", 40, bad_interval=10),
        *generate_labelled_urls("http://b.org/tag", 30, bad_interval=99),
    ]
    rows = collect_url_verdicts(
        spark,
        [*((url, None) for url in unlabelled), ("http://c.org/once", True), *labelled],
    )
    assert [(row.template, row.verdict) for row in rows[:5]] == [
        ("/tag/{var}/p{n}", "block"),
        ("/*/{var}/p{n}", "allow"),
        ("/*/{var}/p{n}", "allow"),
        ("/tag/{var}/p{n}", "allow"),
        ("/{var}", "allow"),
    ]
    smoothed_host_rate = (30 + 5 + 4 + 5 * 0.1) / (130 + 5)
    assert rows[0].purity == (30 + 5 * smoothed_host_rate) / (30 + 5)


def test_rule_overrides_template_and_deep_paths_end_in_wildcard(spark):
    urls = [
        f"http://x.{tld}/0123456789abcdef{'/deep' * 5000}" for tld in ("com", "org")
    ]
    rows = collect_url_verdicts(
        spark, [(url, True) for url in urls * 20], URL_RULES, TreeSettings(depth=1)
    )
    assert [(row.template, row.verdict) for row in rows[:2]] == [
        ("/{id}/**", "allow"),
        ("/{id}/**", "block"),
    ]


@pytest.mark.parametrize("shared_segments", [6, 3000])
def test_distinguishes_sections_regardless_of_common_prefix_depth(
    spark, shared_segments
):
    prefix = "/deep" * shared_segments
    sections = [
        (f"http://a.org{prefix}/junk/p1", True),
        (f"http://a.org{prefix}/news/p1", False),
    ]
    rows = collect_url_verdicts(
        spark,
        [("http://a.org/deep", None), (f"http://b.org{prefix}", None), *sections * 30],
    )
    assert [(row.template, row.verdict) for row in rows[:4]] == [
        ("/deep", "allow"),
        ("/{var}" * shared_segments, "allow"),
        (prefix + "/junk/p{n}", "block"),
        (prefix + "/news/p{n}", "allow"),
    ]


def test_weak_label_flags_spam_keywords_and_noisy_text(spark):
    clean_html = "<script>if(!a||!b){}</script><p>Plain &amp; simple words.</p>"
    pages = [
        ("http://my-casino.org/", None),
        ("http://roads.org/", clean_html),
        (None, "<p>win!!! $$$</p>"),
        (None, None),
    ]
    labels_df = spark.createDataFrame(pages, "url string, html string").select(
        weak_label(col("url"), col("html"))
    )
    assert [label for (label,) in labels_df.collect()] == [True, False, True, None]


def test_returns_one_verdict_per_row_and_handles_empty_input(spark):
    pages_df = spark.createDataFrame(
        [(None, "http://a.org/"), (1, None), (1, None)], "page_id bigint, url string"
    )
    assert [row.verdict for row in classify_urls(pages_df, lit(None)).collect()] == [
        "allow"
    ] * 3
    assert collect_url_verdicts(spark, []) == []
