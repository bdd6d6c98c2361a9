"""Test URL rules against reference SQL and hand-written cases, and the template tree on synthetic sites."""

import pytest
from pyspark.sql.functions import col, when

from terrace.llm.duckdb_sql import RULE_VERDICTS_SQL
from terrace.llm.queries import URL_RULES, url_filters
from terrace.llm.url_filter import (
    Rule,
    TemplateTreeConfig,
    filter_urls,
    contains_any_term,
)
from tests.comparison import assert_tables_equal, row_multiset, rows
from tests.llm.sql import run_sql_on_table
from tests.llm.texts import make_random_text, table, add_conflicting_columns


def pages(spark, page_rows):
    return add_conflicting_columns(
        table(spark, "page_id bigint, url string, spam boolean", page_rows)
    )


def test_rule_verdicts_match_sql_on_sample_pages(spark, sample_dir):
    rule_verdict = when(col("rule").isNotNull(), col("verdict")).alias("verdict")
    result_df = url_filters(spark, sample_dir).select(
        "page_id", "host", "path", "rule", rule_verdict
    )
    assert_tables_equal(
        result_df, run_sql_on_table(sample_dir, "pages", RULE_VERDICTS_SQL)
    )


def test_handles_edge_case_urls(spark):
    deep_path = "/a" * 20_000
    cases = [
        (None, "", "", None, "allow"),
        ("example.org/es/1", "", "", None, "allow"),
        ("http://example.org", "example.org", "", None, "allow"),
        ("http://ORG/", "org", "/", "org/", "allow"),
        (
            "http://Ä.Example.org/en/19?x=/es/#y",
            "Ä.example.org",
            "/en/19",
            "example.org/en/1",
            "block",
        ),
        ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
        ("http://a.com/DE/x", "a.com", "/DE/x", None, "allow"),
        ("http://b.com:80/de/", "b.com:80", "/de/", None, "allow"),
        ("x://c.com?next=http://d.com/de/", "c.com", "", None, "allow"),
        (
            f"://e.com/de/\n{deep_path}",
            "e.com",
            f"/de/\n{deep_path}",
            "com/de/",
            "block",
        ),
    ]
    result_df = filter_urls(
        pages(spark, [(None, case[0]) for case in cases] * 2),
        URL_RULES,
        tree=TemplateTreeConfig(max_depth=3),
    )
    assert rows(result_df.select("host", "path", "rule", "verdict")) == row_multiset(
        *[case[1:] for case in cases] * 2
    )


def test_labels_propagate_to_unseen_pages_with_same_template(either_spark):
    usernames = make_random_text("users", 30).split()
    labelled_paths = [
        (f"user/{name}/{leaf}", leaf == "offers")
        for name in usernames
        for leaf in ("offers", "posts")
    ]
    labelled_paths += [
        (f"{section}/{n}.html", False) for section in ("news", "blog") for n in range(2)
    ]
    expected_by_url = {
        "site.net/user/newcomer/offers": ("/*/*/offers", "block"),
        "site.net/user/newcomer/posts": ("/*/*/posts", "allow"),
        "site.net/user/trusted/offers": ("/*/*/offers", "allow"),
        "other.net/user/newcomer/offers": ("/user/newcomer/offers", "allow"),
        "ids.net/123e4567-e89b-12d3-a456-426614174000/deadbeef01/p17": (
            "/{id}/{id}/p{n}",
            "allow",
        ),
    }
    page_rows = [
        (0, f"https://site.net/{path}", is_spam) for path, is_spam in labelled_paths
    ] + [(1, f"https://{url}") for url in expected_by_url]
    result_df = filter_urls(
        pages(either_spark, page_rows),
        [Rule("allow", "site.net", "/user/trusted/")],
        "spam",
    )
    rows_by_url = {
        row.host + row.path: row for row in result_df.filter("page_id = 1").collect()
    }
    assert {
        url: (row.template, row.verdict) for url, row in rows_by_url.items()
    } == expected_by_url
    # 30 spam pages plus one allowlisted page, smoothed towards a prior from the host's other 34 pages (all non-spam).
    assert rows_by_url["site.net/user/newcomer/offers"].purity == pytest.approx(
        (30 + 2 * 0.2 / 36) / (31 + 2)
    )
    assert rows_by_url["other.net/user/newcomer/offers"].purity == pytest.approx(0.1)


def test_merges_branches_with_similar_spam_rates_and_ignores_isolated_term_matches(
    spark,
):
    spam_counts = {"blog": 0, "news": 1, "promo": 29, "win": 30}
    page_rows = [
        (
            n,
            f"http://a.net/{section}/{n}?about={'casino' if n < spam_count else 'occasinos'}",
        )
        for section, spam_count in spam_counts.items()
        for n in range(30)
    ]
    result_df = filter_urls(
        pages(spark, page_rows).withColumn(
            "spam", contains_any_term("url", ["casino"])
        ),
        label="spam",
    )
    assert rows(result_df.select("template", "verdict")) == row_multiset(
        *[("/{blog,…}/{n}", "allow"), ("/{promo,…}/{n}", "block")] * 60
    )


def test_single_spam_page_does_not_block_template(spark):
    result_df = filter_urls(
        pages(spark, [(1, "http://a.net/p/1", True), (2, "http://a.net/p/2")]),
        label="spam",
    )
    assert rows(result_df.select("template", "verdict")) == row_multiset(
        *[("/p/{n}", "allow")] * 2
    )


def test_handles_empty_input(spark):
    assert filter_urls(pages(spark, []), URL_RULES).collect() == []
