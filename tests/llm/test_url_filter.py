"""All URLs and credentials in this file are synthetic test data."""

import random
import re
import shutil

import pytest
from pyspark.sql import functions as F

from peneira.llm import queries
from peneira.llm.bloom import BlockedBloomFilter
from peneira.llm.url_filter import RULE_SCHEMA, UrlFilter
from peneira.llm.urls import canonical_url
from peneira.session import temporary_settings
from tests.llm.corpora import uses_python_udf, table
from tests.support import assert_column_results, assert_rows, create_df

PAGES_SCHEMA = "page_id bigint, url string"
RULES = [tuple(rule.values()) for rule in queries.URL_RULES]


def match_url_brute_force(url, rules, is_blocklisted=False):
    host, path = (
        match.groups()
        if (match := re.search("://([^/?#]*)([^?#]*)", url or ""))
        else ("", "")
    )
    host = host.encode().lower().decode()
    matching_rules = [
        (len(domain + prefix), domain.count("."), domain + prefix, verdict)
        for verdict, domain, prefix in rules
        if (host == domain or host.endswith(f".{domain}")) and path.startswith(prefix)
    ]
    return (
        host,
        path,
        *max(
            matching_rules, default=(0, 0, None, "block" if is_blocklisted else "allow")
        )[2:],
    )


def build_url_filter(spark, blocklist=(), rules=(), **options):
    return UrlFilter.of(
        create_df(spark, "url string", zip(blocklist)),
        create_df(spark, RULE_SCHEMA, rules),
        **options,
    )


def test_equivalent_urls_have_same_canonical_form(spark):
    equivalent_urls = [
        "example.org/a/b?q=é&x=1",
        " HTTPS://ana:pw@WWW.Example.ORG.:443/a/b/?x=1&utm_source=feed&q=%C3%A9#top\n",
        "http://example.org:80//a/./c/../%62/index.html?&q=é&fbclid=7&x=1",
    ]
    other_cases = {
        "http://example.org": "example.org/",
        "http://example.org:8080/../A+b%zz?reference=1": "example.org:8080/A+b%zz?reference=1",
        "//m.example.org/myindex.html?ref=x": "m.example.org/myindex.html",
    }
    expected = (
        dict.fromkeys(equivalent_urls, equivalent_urls[0])
        | other_cases
        | dict.fromkeys([None, "", "http:///path", "?x"])
    )
    assert_column_results(spark, canonical_url, expected)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys = spark.range(120_000).select(F.col("id").cast("string").alias("key"), "id")
    positives, negatives = BlockedBloomFilter.of(keys.where("id < 20000")).split(keys)
    assert negatives.where("id < 20000").isEmpty()
    assert 20_000 < positives.count() == 120_000 - negatives.count() < 21_000


@pytest.mark.parametrize("max_blocks", [1, 1_000])
def test_matches_brute_force_regardless_of_bloom_filter_saturation(
    spark, as_if_large, max_blocks
):
    rng = random.Random(1)

    def sample(parts, max_count):
        return rng.choices(parts, k=rng.randint(1, max_count))

    rules = [
        (
            rng.choice(["allow", "block"]),
            ".".join(sample(["a", "b", "ab"], 3)),
            "/" + "".join(sample("xy/", 3)),
        )
        for _ in range(60)
    ]
    urls = [
        f"http://{'.'.join(sample(['a', 'B', 'ab', 'c'], 4))}/{''.join(sample('xy/', 4))}{n}"
        for n in range(1_500)
    ]
    blocklist = urls[::3]
    pages = list(enumerate(urls + urls[:1] * 800))
    url_filter = build_url_filter(
        spark,
        [f"{url.removeprefix('http://')}#x" for url in blocklist],
        rules,
        max_blocks=max_blocks,
    )
    expected = [
        (*page, *match_url_brute_force(page[1], rules, page[1] in blocklist))
        for page in pages
    ]
    assert_rows(url_filter.judge(create_df(spark, PAGES_SCHEMA, pages)), expected)
    assert_rows(
        url_filter.allowed(create_df(spark, PAGES_SCHEMA, pages)),
        [row[:2] for row in expected if row[-1] == "allow"],
    )


def test_handles_edge_case_urls_duplicate_rows_and_conflicting_columns(spark):
    urls = [
        None,
        "",
        "example.com/en/",
        "://",
        "x://WWW.EXAMPLE.COM/en/",
        "http://notexample.com/en/a",
        "ftp://com",
    ]
    urls += [
        "http://a.com?/en/",
        "http://É.net/es/\nb#c",
        "http://a.net:8/es/",
        "see http://a.net/FR/ http://b.com/",
    ]
    urls += ["http://" + "a." * 50_000 + "example.com/en/" + "b/" * 50_000]
    rows = [(None, url, "mine", 1, {"k": "v"}) for url in urls] * 2
    pages = create_df(
        spark, f"{PAGES_SCHEMA}, host string, key int, row map<string, string>", rows
    )
    result = build_url_filter(spark, [None, "", "#"], RULES).judge(pages)
    assert result.columns == [
        *pages.columns,
        "path",
        "rule",
        "verdict",
    ] and not uses_python_udf(result)
    expected = [(url, *match_url_brute_force(url, RULES), 1) for url in urls] * 2
    assert_rows(
        result.select("url", "host", "path", "rule", "verdict", "key"), expected
    )


def test_rule_without_path_matches_entire_host_and_overrides_blocklist(spark):
    pages = create_df(
        spark,
        PAGES_SCHEMA,
        enumerate(["http://a.org", "http://x.a.org/listed", "http://b.org/listed"]),
    )
    result = build_url_filter(
        spark, ["x.a.org/listed", "b.org/listed"], [("allow", "A.org", None)]
    ).judge(pages)
    assert_rows(
        result.select("rule", "verdict"),
        [("a.org", "allow"), ("a.org", "allow"), (None, "block")],
    )


def test_per_scope_rule_matching_avoids_shuffling_pages(spark):
    url_expr = "format_string('http://s%d.www.example.com/%s/%d', id, if(id % 2 = 0, 'en', 'de'), id)"
    pages = spark.range(200_000).selectExpr("id as page_id", f"{url_expr} as url")
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "50000"}):
        result = build_url_filter(spark, rules=RULES).judge(pages)
        assert (
            "hashpartitioning"
            not in result._jdf.queryExecution().executedPlan().toString()
        )
    assert_rows(
        result.groupBy("rule").count(),
        [("www.example.com/en/", 100_000), ("com/", 100_000)],
    )


def test_handles_empty_tables_and_rejects_invalid_rules(spark):
    pages = create_df(spark, PAGES_SCHEMA, [(1, "http://a.org/")])
    empty_filter = build_url_filter(spark)
    assert_rows(empty_filter.allowed(pages), pages.collect())
    assert empty_filter.judge(pages.limit(0)).collect() == []
    for rule in [("deny", "a.org", "/"), ("block", None, "/"), ("block", "a.org", "x")]:
        with pytest.raises(Exception, match="no URL rule"):
            build_url_filter(spark, rules=[rule])


def test_url_verdicts_query_matches_brute_force(spark, medium_dir, tmp_path):
    pages = table(medium_dir, "pages")
    blocklist = [
        page["url"]
        for page in pages
        if ".org/de/" in page["url"] or ".com/" in page["url"]
    ]
    shutil.copy(f"{medium_dir}/pages.parquet", tmp_path)
    create_df(spark, "url string", zip(blocklist)).write.parquet(
        str(tmp_path / "blocklist.parquet")
    )
    expected = [
        (
            page["page_id"],
            *match_url_brute_force(page["url"], RULES, page["url"] in blocklist),
        )
        for page in pages
    ]
    assert_rows(queries.url_verdicts(spark, str(tmp_path)), expected)
