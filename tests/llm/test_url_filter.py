"""Tests for URL filter rules and their propagation to aliases. All hosts are fictitious."""

import random
from urllib.parse import urljoin

from pyspark.sql.functions import col

from fieldhouse.llm import reports, urls
from fieldhouse.llm.url_filter import classify_pages, build_url_rules
from tests.llm import plain
from tests.llm.samples import read_column, table, with_conflicting_columns, write_table
from tests.support import assert_rows_equal

PAGES_SCHEMA = "page_id long, url string, html string"
EDGE_CASE_URLS = (
    None,
    "",
    "example.net/de/",
    "http://",
    "http://bare.net",
    "http://bare.net?/en/",
    "HTTP://WWW.Example.NET/en/x?u=http://a.org/fr/",
    "http://example.net/EN/",
    "http://notexample.net/en/",
    "http://example.net:8080/x",
    "http://É.internet/",
    "http://net/#/en/",
    "http://" + "a." * 50_000 + "net/" + "b" * 100_000,
)


def make_canonical_html(link):
    return f"<html><LINK href='{link}' rel=canonical></html>"


def test_report_matches_brute_force(spark, tmp_path, corpus):
    rows = list(
        enumerate([*read_column(corpus, "pages", "url").values(), *EDGE_CASE_URLS])
    )
    write_table(tmp_path, "pages", rows, PAGES_SCHEMA)
    expected = []
    for page_id, url in rows:
        host, path, rule = plain.match_url_rule(
            url, reports.BLOCKED_URLS + reports.ALLOWED_URLS
        )
        verdict = "block" if rule in reports.BLOCKED_URLS else "allow"
        expected.append((page_id, host, path, rule, verdict, None))
    assert_rows_equal(reports.url_verdicts(spark, str(tmp_path)), expected)


def test_block_rules_propagate_to_aliases_unless_one_is_allowlisted(spark):
    meta_refresh = (
        '<meta http-equiv="Refresh" content="0; URL=//bad.test/x?b=2&amp;a=1">'
    )
    blocked = ("block", "bad.test")
    allowed = ("allow", None)
    cases = [
        ("http://a.test/1", meta_refresh, blocked),
        ("https://a.test:443/1?utm_source=feed#top", None, blocked),
        ("http://a.test/dir/2", make_canonical_html("../1"), blocked),
        ("http://chain.test/0", "", blocked),
        (
            "http://a.test/3",
            f"<!-- {meta_refresh} --><script>'{meta_refresh}'</script>",
            allowed,
        ),
        ("http://loop.test/1", make_canonical_html("2"), allowed),
        ("http://loop.test/2", make_canonical_html("1"), allowed),
        ("http://good.test/", make_canonical_html("http://mirror.test/"), allowed),
        (
            "http://bad.test/copy",
            make_canonical_html("http://mirror.test"),
            ("block", None),
        ),
        ("http://mirror.test/", None, ("allow", "good.test")),
        ("http://tied.test/", None, allowed),
        (None, make_canonical_html("http://bad.test/"), allowed),
    ]
    cases_with_ids = [*enumerate(cases), (0, cases[0]), (None, cases[1])]
    pages_df = table(
        spark,
        [(page_id, url, html) for page_id, (url, html, _) in cases_with_ids],
        PAGES_SCHEMA,
    )
    redirects = [
        (f"http://chain.test/{n}", f"http://chain.test/{n + 1}") for n in range(9)
    ]
    redirects += [
        ("http://chain.test/9", "http://www.bad.test/"),
        (None, "http://bad.test/"),
    ]
    redirects_df = table(spark, redirects, "url string, target string")
    rules_df = build_url_rules(
        spark, ["bad.test", "tied.test"], ["good.test", "tied.test"]
    )
    classified_df = classify_pages(
        with_conflicting_columns(pages_df), rules_df, redirects_df
    )
    expected = [(page_id, *outcome) for page_id, (_, _, outcome) in cases_with_ids]
    assert_rows_equal(
        classified_df.select("page_id", "verdict", "alias_rule"), expected
    )


def test_resolve_url_matches_urljoin(spark):
    links = "x ./x ../x ../../../x /x/./y/../z //b.test/x ?q=1 x?to=/../y . .. ftp://c/".split()
    bases = ["http://a.test", "https://a.test/d/e/f?p=1"]
    pairs = [(base, link) for base in bases for link in links]
    links_df = table(spark, pairs, "base string, link string")
    resolved_df = links_df.withColumn("url", urls.resolve_url(col("base"), col("link")))
    assert_rows_equal(resolved_df, [(*pair, urljoin(*pair)) for pair in pairs])


def test_handles_empty_pages_and_rules(spark):
    assert classify_pages(
        table(spark, [], PAGES_SCHEMA), build_url_rules(spark, [])
    ).isEmpty()


def test_verdicts_on_random_graph_match_brute_force_traversal(spark):
    rng = random.Random(0)
    hosts = rng.choices(
        ["plain.test", "blocked.test", "allowed.test"], [30, 4, 1], k=600
    )
    all_urls = [f"https://{host}/{i}" for i, host in enumerate(hosts)]
    edges = [rng.sample(all_urls, 2) for _ in range(250)]
    edges += [[url, all_urls[0]] for url in all_urls[1:40]]
    canonical_urls = dict(edges[::2])
    redirects = edges[1::2]
    crawled_urls = all_urls[:500]
    links = [
        *redirects,
        *((url, canonical_urls[url]) for url in crawled_urls if url in canonical_urls),
    ]

    def get_expected_verdict(url):
        aliases = {url}
        while "plain" in url and (
            frontier := [pair for pair in links if len(aliases & {*pair}) == 1]
        ):
            aliases.update(*frontier)
        joined_aliases = " ".join(aliases)
        return (
            "block"
            if "blocked" in joined_aliases and "allowed" not in joined_aliases
            else "allow"
        )

    link_template = '<link rel="canonical" href="{}">'
    rows = [
        (n, url, link_template.format(canonical_urls.get(url, url)))
        for n, url in enumerate(crawled_urls)
    ]
    classified_df = classify_pages(
        table(spark, rows, PAGES_SCHEMA),
        build_url_rules(spark, ["blocked.test"], ["allowed.test"]),
        table(spark, redirects, "url string, target string"),
    )
    assert not classified_df.filter("verdict = 'block' AND rule IS NULL").isEmpty()
    assert_rows_equal(
        classified_df.select("page_id", "verdict"),
        enumerate(map(get_expected_verdict, crawled_urls)),
    )
