import pytest

from spokeline.llm.url_filter import ALLOW, BLOCK, Rule, judge

RULES = [Rule(ALLOW, "com"), Rule(BLOCK, "bikes.com", "/en/"), Rule(ALLOW, "www.bikes.com", "/en/"),
         Rule(BLOCK, "net", "/x/")]
SCHEMA = "page_id long, url string, host int, verdict string"


def judged(spark, urls, rules=RULES):
    rows = [(i, url, 1, "old") for i, url in enumerate(urls)]
    found = judge(spark.createDataFrame(rows, SCHEMA), rules).collect()
    return [(r.host, r.path, r.rule, r.verdict) for r in sorted(found, key=lambda r: r.page_id)]


@pytest.mark.parametrize("url, expected", [
    ("http://bikes.com/a", ("bikes.com", "/a", "com/", ALLOW)),
    ("http://M.BIKES.com/en/A?q=/en/", ("m.bikes.com", "/en/A", "bikes.com/en/", BLOCK)),
    ("https://www.bikes.com/en/#top", ("www.bikes.com", "/en/", "www.bikes.com/en/", ALLOW)),
    ("https://mybikes.com/en/", ("mybikes.com", "/en/", "com/", ALLOW)),
    ("ftp://a.net/x/://b.com/", ("a.net", "/x/://b.com/", "net/x/", BLOCK)),
])
def test_longest_rule_decides(spark, url, expected):
    assert judged(spark, [url]) == [expected]


def test_urls_without_rule(spark):
    odd = [None, "", "no scheme", "http://bikes.com", "http://a.org?x#y", "http://a.org?x#y"]
    found = judged(spark, odd)
    assert [f[:3] for f in found] == [("", "", None)] * 3 + [("bikes.com", "", None)] + [("a.org", "", None)] * 2
    assert {f[3] for f in found} == {ALLOW}
    assert judged(spark, []) == []


def test_model_learns_from_ruled_urls(spark):
    ruled = [f"http://shop{i}.com/gears/steel-{i}.html" for i in range(200)]
    ruled += [f"http://spin{i}.net/x/casino-bonus-{i}?win=1" for i in range(200)]
    open_ones = [f"http://new{i}.org/gears/steel-{i}.html" for i in range(20)]
    open_ones += [f"http://new{i}.org/casino-bonus-{i}?win=1" for i in range(20)]
    verdicts = [f[3] for f in judged(spark, ruled + open_ones)[400:]]
    assert verdicts == [ALLOW] * 20 + [BLOCK] * 20
