import re

from tickbook.llm.url_templates import judged_urls

RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]
URLS = [
    "http://A.Example.NET/en/1?q=/x", "http://a.example.net/EN/1", "https://example.net", "https://example.net?x=/en/", "http://example.net/en/#a", "x://myexample.com/de/1",
    "http://m.example.com/de/9.html#top", "http://m.example.com/en/9", "http://fr.org/fr/", "http://org/fr/x", "http://ÉA.org/fr", "no scheme/en/", "", None, "://", "http:///de/", "a://b://c/d",
    "http://x.com:80/de/", "http://net/?a#b?c",
]


def expected(url):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), found[1]), found[2]) if found else ("", "")
    fits = [(len(r), r, v) for v, r in RULES for h, _, p in [r.partition("/")] if (host == h or host.endswith("." + h)) and path.startswith("/" + p)]
    return (host, path, *(max(fits)[1:] if fits else (None, None)))


def test_hosts_paths_and_rules(spark):
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(URLS)], "page_id long, url string, host string")
    found = sorted(judged_urls(pages, RULES).collect())
    for r, url in zip(found, URLS, strict=True):
        host, path, rule, verdict = expected(url)
        assert (r["host"], r["path"], r["rule"]) == (host, path, rule) and r["verdict"] == (verdict or r["verdict"])
    assert judged_urls(pages.limit(0), RULES).collect() == []


def test_templates_learn_bad_sections_and_merge_alike_ones(spark):
    rules = [("block", "shop.example/ads/pop/"), ("allow", "shop.example/news/a/"), ("allow", "shop.example/news/b/")]
    urls = [f"http://shop.example/ads/{s}/{i}" for i in range(40) for s in ("pop", "x")] + [f"http://shop.example/news/{s}/{i}" for i in range(40) for s in "abc"] + ["http://new.example/ads/pop/1"]
    found = judged_urls(spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string"), rules).collect()
    seen = {(r["host"], *r["path"].split("/")[1:3]): (r["verdict"], r["template"]) for r in found}
    assert seen["shop.example", "ads", "x"] == ("block", "shop.example/ads/*/*") == seen["shop.example", "ads", "pop"]
    assert seen["shop.example", "news", "c"] == ("allow", "shop.example/news/*/*") and seen["new.example", "ads", "pop"][0] == "allow"


def verdicts(spark, urls, rules):
    found = judged_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).collect()
    assert len(found) == len(urls)
    return {urls[r["page_id"]]: r["verdict"] for r in found}


def test_one_bad_section_does_not_block_unlabelled_ones_beside_it(spark):
    urls = [f"http://a.example/{s}/{i}" for i in range(40) for s in ("de", "en", "fr", "77")] + ["http://a.example/", "http://a.example/en"]
    assert all((v == "block") == ("/de/" in u) for u, v in verdicts(spark, urls, [("block", "a.example/de/")]).items())


def test_sections_far_down_are_told_apart(spark):
    day = "http://a.example/2026/01/11/news"
    rules = [("block", "a.example/2026/01/11/news/casino/pop/"), ("allow", "a.example/2026/01/11/news/sport/a/")]
    urls = [f"{day}/{s}/{i}" for i in range(40) for s in ("casino/pop", "casino/x", "sport/a", "sport/b")] + [f"{day}/sport/a" + "/deep" * 300]
    assert all((v == "block") == ("/casino/" in u) for u, v in verdicts(spark, urls, rules).items())


def test_no_python_in_the_plan(spark):
    plan = judged_urls(spark.createDataFrame([(1, "x")], "page_id long, url string").limit(0), RULES)._jdf.queryExecution().analyzed().toString()
    assert "Python" not in plan
