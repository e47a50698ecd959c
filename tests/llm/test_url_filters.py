"""Address parts, rule choice and learned templates."""

from navlake.llm.url_filters import judged_pages

RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/x/", "block")]


def _judge(spark, urls, **settings):
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls)], "page_id long, url string, host string")
    rows = judged_pages(pages, RULES, **settings).collect()
    return {urls[r.page_id]: (r.host, r.path, r.rule, r.verdict) for r in rows}


def test_parts_and_longest_rule(spark):
    expected = {
        "http://WWW.Example.com/en/A?b://c/d#e": ("www.example.com", "/en/A", "www.example.com/en/", "allow"),
        "https://m.example.com/en/": ("m.example.com", "/en/", "example.com/en/", "block"),
        "https://example.com/en": ("example.com", "/en", "com/", "allow"),
        "https://badexample.com/en/1": ("badexample.com", "/en/1", "com/", "allow"),
        "x://com/": ("com", "/", "com/", "allow"),
        "x://a.com?/en/": ("a.com", "", None, "allow"),
        "://É.NET/x/#": ("É.net", "/x/", "net/x/", "block"),
        "a\nb://n.net/x/1\n2": ("n.net", "/x/1\n2", "net/x/", "block"),
        "no scheme/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    assert _judge(spark, list(expected)) == expected
    assert _judge(spark, []) == {}


def test_templates_follow_their_labelled_pages(spark):
    bad = [f"http://farm.net/x/{k}" for k in range(60)]
    mixed = [f"http://shop.com/en/{k}" for k in range(60)]
    slugs = [f"http://slugs.net/{chr(97 + k % 26)}{chr(97 + k // 26)}/item" for k in range(80)]
    unknown = ["http://farm.net/y/7", "http://farm.org/x/7", "http://few.net/z/1"]
    few = ["http://few.net/x/1", "http://few.net/x/2"]
    got = {u: v[3] for u, v in _judge(spark, bad + mixed + unknown + few + slugs).items()}
    assert {got[u] for u in bad + few} == {"block"} and {got[u] for u in mixed} == {"allow"}
    assert [got[u] for u in unknown] == ["allow", "allow", "allow"]
    assert {got[u] for u in slugs} == {"allow"}
