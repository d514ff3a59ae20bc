"""Rules and reputations of the URL filter."""

from pyspark.sql import functions as F

from sentimill.llm.url_filter import host_reputation, judge_urls, page_outcome, suffix_and_domain


def test_hosts_paths_and_longest_rule(spark):
    cases = {
        "https://WWW.Example.com/en/1?x#y": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "https://a.example.com/en/": ("a.example.com", "/en/", "example.com/en/", "block"),
        "https://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "http://x.net/es/1": ("x.net", "/es/1", "net/es/", "block"),
        "http://x.com?u=http://y/": ("x.com", "", None, "block"),
        "no scheme": ("", "", None, "block"),
        None: ("", "", None, "block"),
    }
    rows = [(i, url, "clash") for i, url in enumerate([*cases, None])]
    pages = spark.createDataFrame(rows, "page_id int, url string, host string")
    outcomes = spark.createDataFrame([("z.org", 0)] * 9, "host string, outcome int")
    found = {r["page_id"]: r for r in judge_urls(pages, outcomes).collect()}
    assert len(found) == len(rows)
    for i, want in enumerate(cases.values()):
        assert (found[i]["host"], found[i]["path"], found[i]["rule"], found[i]["verdict"]) == want
    assert judge_urls(pages.limit(0), outcomes.limit(0)).count() == 0


def test_small_hosts_lean_on_their_domain(spark):
    rows = [(f"h{i}.good.org", 1) for i in range(30) for _ in range(20)] + [(f"h{i}.bad.org", 0) for i in range(30) for _ in range(20)]
    rows += [("new.good.org", 0), ("new.bad.org", 1), ("unseen.good.org", None)]
    found = {r["host"]: r for r in host_reputation(spark.createDataFrame(rows, "host string, outcome int")).collect()}
    assert found["new.good.org"]["share"] > 0.8 > 0.2 > found["new.bad.org"]["share"]
    assert found["h1.good.org"]["share"] > found["unseen.good.org"]["share"] > 0.8
    assert found["h1.good.org"]["bound"] < found["h1.good.org"]["share"]


def test_suffixes_and_domains(spark):
    cases = {
        "a.b.example.com": ("com", "example.com"),
        "example.com:8080": ("com", "example.com"),
        "me@www.example.co.uk.:80": ("co.uk", "example.co.uk"),
        "example.com.au": ("com.au", "example.com.au"),
        "co.jp": ("co.jp", "co.jp"),
        "192.168.1.10:80": ("192.168.1.10", "192.168.1.10"),
        "[2001:db8::1]:80": ("[2001:db8::1]", "[2001:db8::1]"),
        "localhost": ("localhost", "localhost"),
        "": ("", ""),
    }
    hosts = spark.createDataFrame([(host,) for host in cases], "host string")
    assert {r[0]: (r[1], r[2]) for r in hosts.select("host", *suffix_and_domain(F.col("host"))).collect()} == cases


def test_sites_under_a_two_label_suffix_are_judged_apart(spark):
    rows = [(f"h{i}.{site}.co.uk", good) for site, good in (("good", 1), ("bad", 0)) for i in range(30) for _ in range(20)]
    rows += [("new.good.co.uk:8080", None), ("new.bad.co.uk:8080", None)]
    found = {r["host"]: r["share"] for r in host_reputation(spark.createDataFrame(rows, "host string, outcome int")).collect()}
    assert found["new.good.co.uk:8080"] > 0.8 > 0.2 > found["new.bad.co.uk:8080"]


def test_page_outcomes(spark):
    prose = "<script>var x = '%%%';</script><p>" + "plain words stand here in a row " * 3 + "</p>"
    rows = [("a.org", prose, 1), ("a.org", "<p>" + "w%%% x$$$ " * 20 + "</p>", 0), ("a.org", "", 0), ("a.org", None, None), ("free-bets.org", prose, 0)]
    df = spark.createDataFrame(rows, "host string, html string, want int")
    assert df.where(~page_outcome(F.col("host"), F.col("html")).eqNullSafe(F.col("want"))).count() == 0
