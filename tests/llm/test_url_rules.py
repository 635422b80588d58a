"""URL rules against trying every rule on every address."""

from __future__ import annotations

import random

from spindex.llm import url_rules

RULES = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"), ("allow", "example.org", "/en/12"),
         ("block", "a.example.org", ""), ("allow", "com", "/fr/"), ("block", "com", "/de/"), ("allow", "ö.com", "/de/ö"), ("block", "b.com", "/a b"), ("block", "b.com", "/a b")]


def by_all_rules(url: str | None) -> tuple[str, str, str | None, str | None]:
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        ends = [rest.index(c) for c in "/?#" if c in rest]
        host, path = rest[:min(ends, default=len(rest))], rest[min(ends, default=len(rest)):]
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
        path = path[:min([path.index(c) for c in "?#" if c in path], default=len(path))]
    fits = [(len(h + p), h + p, v) for v, h, p in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    # Of a subdomain's rule and its parent's, the subdomain's is longer in labels.
    best = max(fits, default=None, key=lambda f: f[0])
    return host, path, best and best[1], best[2] if best else "allow"


def made_up_urls() -> list[str | None]:
    rng = random.Random(3)
    hosts = ["example.org", "EXAMPLE.org", "x.example.org", "a.example.org", "badexample.org", "org", "com", "b.com", "ö.com", "x.ö.com", "net", "example.org.", ".org", "a,org"]
    paths = ["", "/", "/es", "/es/", "/es/1?x=/de/", "/en/1", "/en/12", "/en/123#y", "/en/2", "/fr/", "/de/", "/de/ö", "/de/öö", "/de/o", "/a b", "/a b/c", "?/es/", "#/es/", "/é\n/x"]
    urls: list[str | None] = [f"{rng.choice(['http', 'HTTPS', ''])}://{h}{p}" for h in hosts for p in paths]
    return [*urls, None, "", "example.org/es/", "://", "http://", "http:///es/", "http://example.org/es/://x", *["http://hot.example.org/es/1"] * 50]


def test_verdicts_equal_all_rules(spark):
    urls = made_up_urls()
    pages = spark.createDataFrame([(k, u, "own") for k, u in enumerate(urls)], "page_id long, url string, verdict string")
    rules = spark.createDataFrame(RULES, "verdict string, host string, path string")
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_rules.judge(pages, rules, salts=3).collect()}
    assert got == {k: by_all_rules(u) for k, u in enumerate(urls)}


def test_without_rules_or_pages(spark):
    pages = spark.createDataFrame([(1, "http://example.org/")], "page_id long, url string")
    rules = spark.createDataFrame(RULES, "verdict string, host string, path string")
    assert [tuple(r) for r in url_rules.judge(pages, rules.limit(0), default="block").collect()] == [(1, "http://example.org/", "example.org", "/", None, "block")]
    assert url_rules.judge(pages.limit(0), rules).count() == 0


def test_plan_has_no_python(spark):
    pages = spark.createDataFrame([(1, "http://example.org/")], "page_id long, url string")
    plan = url_rules.judge(pages, spark.createDataFrame(RULES, "verdict string, host string, path string"))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
