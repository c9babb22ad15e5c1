"""Hosts, paths and rules on hand-made URLs; the trees learn what is written in a URL."""

from __future__ import annotations

from tessera.llm import url_filter


def test_parts_and_rules(spark):
    cases = {
        None: ("", "", None), "no scheme/x": ("", "", None), "http://A.Example.NET/en/x?y#z": ("a.example.net", "/en/x", "example.net/en/"),
        "https://x.net/de": ("x.net", "/de", "net/"), "https://x.net": ("x.net", "", None), "http://myexample.com/de/": ("myexample.com", "/de/", None),
        "http://example.com/de/a://b": ("example.com", "/de/a://b", "example.com/de/"), "http://w.org/fr/#t": ("w.org", "/fr/", "org/fr/"), "http://w.org?q=/fr/": ("w.org", "", None),
    }
    pages = spark.createDataFrame([(i, u, "h", "x") for i, u in enumerate(cases)], "page_id long, url string, html string, host string")
    found = {r.page_id: r for r in url_filter.judge(pages).collect()}
    for i, (host, path, rule) in enumerate(cases.values()):
        assert (found[i].host, found[i].path, found[i].rule) == (host, path, rule)
        assert found[i].verdict == (dict((r, v) for v, r in url_filter.RULES)[rule] if rule else found[i].verdict) and found[i].verdict in ("allow", "block")


def test_learns_from_ruled_urls(spark):
    # labelled: long numeric URLs are blocked, short ones allowed; the others have no rule
    make = lambda host, i: f"http://{host}/{'buy-now-' * 5 + str(i) * 6 if i % 2 else 'page'}?{'a=1&b=2' if i % 2 else ''}"
    rows = [(i, make("bad.test" if i % 2 else "good.test", i)) for i in range(200)] + [(1000 + i, make("other.test", i)) for i in range(40)]
    rules = [("block", "bad.test/"), ("allow", "good.test/")]
    found = url_filter.judge(spark.createDataFrame(rows, "page_id long, url string"), rules).where("rule is null").collect()
    assert len(found) == 40 and all((r.verdict == "block") == bool(r.page_id % 2) for r in found)


def test_empty_and_unlabelled(spark):
    pages = spark.createDataFrame([(1, "http://a.b/c")], "page_id long, url string")
    assert url_filter.judge(pages).first().verdict == "allow"
    assert url_filter.judge(pages.limit(0)).count() == 0
