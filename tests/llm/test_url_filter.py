"""Test the URL rule trie against reference SQL and a linear scan of the rules. The URLs are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    run_sql,
    table,
)
from tonearm.llm import jobs
from tonearm.llm.url_filter import ALLOW, BLOCK, UrlRule, RuleTrie, judge_urls

EDGE_CASE_URLS = [
    None,
    "",
    "example.net/en/",
    "://",
    "http://net/",
    "http://a.net",
    "http://a.net?x=/en/",
    "HTTP://WWW.Example.NET/en/x#y",
    "http://example.net/EN/",
    "http://example.net/en",
    "http://badexample.net/en/",
    "http://example.net:80/en/",
    "http://É.org/fr/\n?to=http://example.com/de/",
    "http://" + "a." * 50_000 + "example.com/de/" + "b/" * 50_000,
]


def test_verdicts_match_reference_sql(spark, small_dir, tmp_path):
    urls = [*EDGE_CASE_URLS, *(row["url"] for row in table(small_dir, "pages"))]
    pq.write_table(
        pa.table({"page_id": range(len(urls)), "url": urls}), tmp_path / "pages.parquet"
    )
    verdicts_df = jobs.url_verdicts(spark, str(tmp_path))
    assert "Exchange" not in get_physical_plan(verdicts_df)
    assert_same_rows(verdicts_df, run_sql(str(tmp_path), jobs.URL_VERDICTS_SQL))


def test_trie_lookup_matches_linear_scan():
    rng = random.Random(0)

    def generate_host_and_path() -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, 3)))
        return host, ("/" + "".join(rng.choices("ab/.", k=4)))[: rng.randint(0, 5)]

    rules = [
        UrlRule(rng.choice([ALLOW, BLOCK]), *generate_host_and_path())
        for _ in range(150)
    ]
    trie = RuleTrie(rules)
    for host, path in (generate_host_and_path() for _ in range(3000)):
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        assert trie.best(host, path) == max(
            matching_rules, key=UrlRule.precedence, default=None
        )


def test_handles_ties_defaults_duplicate_rows_and_extra_columns(spark):
    rows = [
        (1, "http://a.org/x", "", ""),
        (1, "http://a.org/x", "", ""),
        (None, None, "", ""),
    ]
    pages_df = spark.createDataFrame(
        rows, "page_id long, url string, host string, decision string"
    )
    verdicts_df = judge_urls(
        pages_df,
        [UrlRule(BLOCK, "A.org", "/"), UrlRule(ALLOW, "a.org", "/")],
        default=BLOCK,
    )
    assert [tuple(row.values()) for row in collect_rows(verdicts_df)] == [
        *[(1, "a.org", "/x", "a.org/", BLOCK)] * 2,
        (None, "", "", None, BLOCK),
    ]
    assert judge_urls(pages_df.limit(0), []).isEmpty()
