"""URL verdicts: parsing and rules against plain Python, and reputations on planted hosts."""

import random
import re

from tollgate.llm import url_filter


def plain(url):
    if not url or "://" not in url:
        return "", "", None
    rest = url.split("://", 1)[1]
    host = re.match(r"[^/?#]*", rest).group()
    path = re.match(r"[^?#]*", rest[len(host):]).group()
    host = re.sub("[A-Z]", lambda m: m.group().lower(), host)
    fits = [r for r in url_filter.RULES if (host == r[0].split("/")[0] or host.endswith("." + r[0].split("/")[0]))
            and path.startswith("/" + r[0].split("/", 1)[1])]
    return host, path, max(fits, key=lambda r: len(r[0]), default=None)


URLS = [None, "", "no scheme", "://", "http://", "HTTP://WWW.Example.COM/en/1?x#y", "https://a.example.com/en/", "x://example.com/en",
        "http://example.com?u=http://b.net/es/", "http://a.net/es/\n1", "http://a.net/de/", "http://net/fr/", "http://ÉA.net/fr/2",
        "http://anet/es/", "http://u@h.com:80/p", "http://com", "http://[::1]/x", "http://..//", "a://b.org/c://d.com/"]


def test_parsing_and_rules(spark):
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate([*URLS, URLS[5]])], "page_id long, url string, host string")
    no_labels = spark.createDataFrame([], "url string, bad boolean")
    got = {r.page_id: r for r in url_filter.judged_urls(pages, no_labels).collect()}
    assert len(got) == len(URLS) + 1
    for i, url in enumerate(URLS):
        host, path, rule = plain(url)
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule and rule[0]), url
        assert got[i].verdict == (rule[1] if rule else "allow"), url
    assert url_filter.judged_urls(pages.limit(0), no_labels).count() == 0


def test_reputation_follows_labels_and_domain(spark):
    rng = random.Random(2)
    rows = []
    for domain, rate in (("good.org", 0.05), ("bad.org", 0.9), ("mixed.org", 0.3)):
        for k in range(12):
            rows += [(f"http://h{k}.{domain}/{i}", rng.random() < rate) for i in range(25)]
    rows += [("http://spam.good.org/", True)] * 60 + [("http://once.good.org/", True), ("http://once.good.org/2", None)]
    pages = [*{u for u, _ in rows}, "http://new.bad.org/", "http://new.good.org/", "http://else.dev/"]
    frame = spark.createDataFrame([(u,) for u in pages], "page_id string").withColumn("url", url_filter.F.col("page_id"))
    found = url_filter.judged_urls(frame, spark.createDataFrame(rows, "url string, bad boolean"), rules=()).collect()
    verdicts = {r.host: r.verdict for r in found}
    assert {v for h, v in verdicts.items() if h.endswith("bad.org")} == {"block"}
    assert verdicts["spam.good.org"] == "block" and verdicts["once.good.org"] == "allow"
    assert {v for h, v in verdicts.items() if re.fullmatch(r"(h\d+|new)\.(good|mixed)\.org|else.dev", h)} == {"allow"}
    assert all(0 < r.bad_rate < 1 and r.bad_rate_bound < r.bad_rate for r in found)


def test_plan_runs_without_python(spark, capsys):
    frame = spark.createDataFrame([(1, u) for u in URLS], "page_id long, url string")
    url_filter.judged_urls(frame, frame.selectExpr("url", "page_id = 1 AS bad")).explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and "Arrow" not in plan and "CartesianProduct" not in plan


def test_sites_under_a_shared_country_suffix_are_apart(spark):
    hosts = ["a.shop.co.nz", "b.other.co.nz:8080", "www.example.com", "x.gov.uk", "co.uk", "com"]
    frame = spark.createDataFrame([(h,) for h in hosts], "host string")
    got = [r[0] for r in frame.select(url_filter._registered_domain(frame.host)).collect()]
    assert got == ["shop.co.nz", "other.co.nz", "example.com", "x.gov.uk", "co.uk", "com"]
