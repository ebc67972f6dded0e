"""Rules, reputations and labelled outcomes of web addresses."""

import numpy as np
from pyspark.sql import functions as F

from shelfwise.llm import url_reputation as urls

RULES = [urls.Rule("net", "/", "block"), urls.Rule("shop.net", "/en/", "allow"), urls.Rule("b.org", "/xx", "block"),
         urls.Rule("a.b.org", "/", "allow")]


def test_hosts_paths_and_rules(spark):
    cases = [
        ("http://Www.Shop.NET/en/1?x=/de/", "www.shop.net", "/en/1", "shop.net/en/", "allow"),
        ("https://shop.net/de/#/en/", "shop.net", "/de/", "net/", "block"),
        ("http://planet/x", "planet", "/x", None, "allow"),
        ("http://net", "net", "", None, "allow"),
        ("x://a.b.org/xx", "a.b.org", "/xx", "a.b.org/", "allow"),  # two rules of equal length: the longer host wins
        ("x://c.b.org/xxy", "c.b.org", "/xxy", "b.org/xx", "block"),
        ("x://É.b.org:80?q://z", "É.b.org:80", "", None, "allow"),
        ("http://shop.net/En/", "shop.net", "/En/", "net/", "block"),
        ("shop.net/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        ("http://a://b.net/", "a:", "//b.net/", None, "allow"),
        ("http://x.net/" + "p/" * 30_000, "x.net", "/" + "p/" * 30_000, "net/", "block"),
    ]
    pages = spark.createDataFrame([(i, c[0], "old") for i, c in enumerate(cases)], "id int, url string, host string")
    none = spark.createDataFrame([], "host string, n long, bad long")
    made = urls.judge_urls(pages, none, RULES).orderBy("id").collect()
    assert [(r.url, r.host, r.path, r.rule, r.verdict) for r in made] == cases
    assert made[0].asDict().keys() == {"id", "url", "host", "path", "rule", "verdict"}


def test_bound_is_exceeded_with_its_certainty(spark):
    shapes = [(0.6, 2.0), (2.0, 3.0), (5.0, 1.0), (40.0, 10.0), (3000.0, 2000.0)]
    bounds = [r[0] for r in spark.createDataFrame(shapes, "a double, b double").select(urls.lower_bound(F.col("a"), F.col("b"))).collect()]
    odds = np.linspace(-60, 60, 400_001)
    for (a, b), bound in zip(shapes, bounds):
        mass = -a * np.logaddexp(0, -odds) - b * np.logaddexp(0, odds)
        mass = np.exp(mass - mass.max())
        assert 0.93 < mass[odds > np.log(bound / (1 - bound))].sum() / mass.sum() < 0.985


def test_bound_of_nearly_certain_rates(spark):
    shapes = spark.createDataFrame([(200.0, 1e-7), (1e-7, 200.0)], "a double, b double")
    high, low = (r[0] for r in shapes.select(urls.lower_bound(F.col("a"), F.col("b"))).collect())
    assert high > 0.98 and low < 0.001


def test_reputation_of_hosts(spark):
    rows = [(f"h{i}.good.com", 50, 3 + i % 3) for i in range(20)] + [(f"h{i}.bad.com", 50, 47 + i % 3) for i in range(20)]
    rows += [("new.bad.com", 1, 1), ("new.good.com", 1, 1), ("unseen.bad.com", 0, 0), ("big.huge.com", 10 ** 9, 10 ** 9 - 5),
             ("shop.co.uk:8080", 4, 2), (None, 3, 3), ("", 2, 0)]
    made = {r.host: r for r in urls.host_reputations(spark.createDataFrame(rows, "host string, n long, bad long")).collect()}
    assert len(made) == 46 and made[""].n == 5
    assert [r for r in made.values() if not 0 <= r.bound < r.rate < 1] == []
    assert made["new.bad.com"].rate > 0.8 > 0.4 > made["new.good.com"].rate  # one page each, judged by the domain
    assert made["unseen.bad.com"].bound > 0.5 > made["h0.good.com"].bound
    assert made["big.huge.com"].bound > 0.99


def test_blocked_by_reputation_unless_a_rule_allows_it(spark):
    outcomes = spark.createDataFrame([("spam.org", 90, 90), ("fine.org", 90, 2), ("also.com", 80, 1)], "host string, n long, bad long")
    pages = spark.createDataFrame([("http://spam.org/a",), ("http://spam.org/ok/a",), ("http://fine.org/",), ("http://other.org/",)], "url string")
    made = urls.judge_urls(pages, outcomes, [urls.Rule("org", "/ok/", "allow")])
    assert {r.url: r.verdict for r in made.collect()} == {
        "http://spam.org/a": "block", "http://spam.org/ok/a": "allow", "http://fine.org/": "allow", "http://other.org/": "allow"}


def test_outcomes_from_labelled_texts(spark):
    page = "<html><nav>menu</nav><article><h1>{0}</h1><p><b>{0}</b> &amp; more<br>of it</article><footer>end</footer></html>"
    pages = spark.createDataFrame([("http://a.com/1", page.format("One")), ("http://a.com/2", page.format("Two")), ("http://a.com/3", page.format("Two")),
                                   ("http://b.com/", page.format("Three")), ("http://c.com/", "Four"), ("http://c.com/", None), (None, "Four")],
                                  "url string, html string")
    documents = spark.createDataFrame([(1, "One & more\nof it"), (2, "Two & more of it"), (3, "Two & more of it"), (4, "Three & more of it"),
                                       (5, "four"), (6, None), (7, "!"), (8, "Four")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1, 0), (2, 1, 0), (3, 1, 1), (6, 0, 1), (4, None, None), (8, 0, None), (8, 0, None)],
                                   "doc_id long, quality int, toxic int")
    made = urls.outcomes_from_texts(pages, documents, labels).collect()
    assert sorted((r.host, r.n, r.bad) for r in made) == [("", 1, 1), ("a.com", 3, 2), ("c.com", 1, 1)]
