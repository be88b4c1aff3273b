import re

from marketlens.llm import url_filter

RULES = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"), ("allow", "com", "/fr/"), ("block", "com", "/de/")]


def plain(url):
    """Host, path and rule of a url by the plainest reading."""
    m = re.search(r"://([^/?#]*)([^?#]*)", url or "", re.S)
    host, path = (m[1], m[2]) if m else ("", "")
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = [(len(h + p), f"{h}{p}", verdict) for verdict, h, p in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return host, path, *(max(fits)[1:] if fits else (None, None))


def test_rules_by_host_and_path(spark, tmp_path):
    urls = [None, "", "no scheme.org/es/", "http://EXAMPLE.org/es/x?y#z", "http://a.example.org/en/12", "http://example.org/en/", "ftp://x.com/fr/", "http://x.com/de/", "http://notcom/de/", "http://org", "http://org?x/", "://com/de/://b"]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate([*urls, urls[3]])], "page_id long, url string, rule string")
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    found = {r.page_id: r for r in url_filter.page_verdicts(spark, str(tmp_path)).collect()}
    assert len(found) == len(urls) + 1
    for i, url in enumerate(urls):
        host, path, rule, verdict = plain(url)
        assert (found[i].host, found[i].path, found[i].rule) == (host, path, rule), url
        assert found[i].verdict in ("allow", "block") and verdict in (None, found[i].verdict)
