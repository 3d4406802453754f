import pytest

from roadpulse.llm.url_filter import judge_urls

CASES = [  # url, host, path, rule, verdict
    ("http://A.Example.NET/en/x?q=/de/", "a.example.net", "/en/x", "example.net/en/", "allow"),
    ("http://example.net/de/x#top", "example.net", "/de/x", "net/", "block"),
    ("https://notexample.net/en/x", "notexample.net", "/en/x", "net/", "block"),
    ("https://b.example.com/de/1", "b.example.com", "/de/1", "example.com/de/", "block"),
    ("https://b.example.com/DE/1", "b.example.com", "/DE/1", None, "allow"),
    ("https://casino.org/fr/1", "casino.org", "/fr/1", "org/fr/", "allow"),
    ("https://net", "net", "", None, "allow"),
    ("https://www.casino-win.com/a", "www.casino-win.com", "/a", None, "block"),
    ("https://casinos.com/", "casinos.com", "/", None, "allow"),
    ("https://free.com/free/free", "free.com", "/free/free", None, "allow"),
    ("https://free.com/x/BETS", "free.com", "/x/BETS", None, "block"),
    ("https://free.com/a?b=bets", "free.com", "/a", None, "block"),
    ("x://y://z/w", "y:", "//z/w", None, "allow"),
    ("http://a.example.com/go?to=casino", "a.example.com", "/go", None, "block"),
    ("http://a.example.com/go#Casino", "a.example.com", "/go", None, "block"),
    ("www.casino.example/slots", "", "", None, "block"), ("no scheme", "", "", None, "allow"),
    ("no scheme casino", "", "", None, "block"), ("", "", "", None, "allow"), (None, "", "", None, "allow"),
]


def test_verdicts(spark):
    pages = spark.createDataFrame([(i, c[0], "x") for i, c in enumerate(CASES)], "page_id long, url string, rule string")
    rows = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages).collect()}
    assert rows == {i: c[1:] for i, c in enumerate(CASES)}


@pytest.mark.parametrize("rows", [[], [(1, "http://a.b/c")] * 3])
def test_empty_and_repeated(spark, rows):
    assert judge_urls(spark.createDataFrame(rows, "page_id long, url string")).count() == len(rows)
