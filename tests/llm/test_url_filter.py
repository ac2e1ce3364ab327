"""URL verdicts against a plain search through all rules. URLs and rules are made up."""

import random

from fleetlake.llm.url_filter import RULES, filter_urls, run_url_filter

RULE_SCHEMA = "host string, path string, verdict string"


def _plain(url, rules, default="allow"):
    _, sign, rest = (url or "").partition("://")
    rest = rest.split("#")[0].split("?")[0] if sign else ""
    host, slash, path = rest.partition("/")
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    path = slash + path
    fitting = [r for r in rules if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
    best = max(fitting, key=lambda r: (len(r[0] + r[1]), r[0].count("."), r[2]), default=None)
    return host, path, best and best[0] + best[1], best[2] if best else default


def test_verdicts_match_a_search_through_all_rules(spark):
    rng = random.Random(4)
    hosts = ["org", "Example.ORG", "a.example.org", "badexample.org", "x.com", "com", "é.com", "a..org", "", "b.org:80"]
    paths = ["", "/", "/es/", "/es", "/en/1", "/en/17.html", "/en/2", "/fr/x", "/de/é/y", "//", "/a/" * 3000]
    ends = ["", "#top", "?q=/es/", "?a://b/c", "#/de/"]
    urls = [f"http{rng.choice(['', 's'])}://{rng.choice(hosts)}{rng.choice(paths)}{rng.choice(ends)}" for _ in range(800)]
    urls += [None, "", "no scheme", "://", "://org/", "line\nend://x.org/es/", urls[0], "x." * 5000 + "org/"]
    rows = [(i, url, "a", "b", "c") for i, url in enumerate(urls)] + [(0, urls[0], "a", "b", "c")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, host string, rule string, digest string")
    more = [("a.example.org", "", "allow"), ("a.example.org", "", "block"), ("EXAMPLE.org", "/en/17", "allow"), ("", "", "block")]
    for rules in (list(RULES), [*RULES, *more]):
        found = filter_urls(pages, spark.createDataFrame(rules, RULE_SCHEMA)).collect()
        plain = [(h.lower(), p, v) for h, p, v in rules]
        expected = [(i, *_plain(url, plain)) for i, url, *_ in rows]
        key = lambda r: (r[0], r[1], r[2])
        assert sorted(map(tuple, found), key=key) == sorted(expected, key=key)


def test_without_pages_or_rules(spark):
    pages = spark.createDataFrame([(1, "http://a.org/")], "page_id bigint, url string")
    rules = spark.createDataFrame(RULES, RULE_SCHEMA)
    assert filter_urls(pages.limit(0), rules).count() == 0
    assert [tuple(r) for r in filter_urls(pages, rules.limit(0), "block").collect()] == [(1, "a.org", "/", None, "block")]


def test_every_page_is_judged(spark, data_dir):
    pages = {r.page_id: r.url for r in spark.read.parquet(f"{data_dir}/pages.parquet").collect()}
    found = run_url_filter(spark, data_dir).collect()
    assert {r.page_id: tuple(r)[1:] for r in found} == {i: _plain(url, RULES) for i, url in pages.items()}
    assert len(found) == len(pages) and {r.verdict for r in found} == {"allow", "block"}
