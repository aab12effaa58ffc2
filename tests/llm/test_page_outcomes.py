"""Page outcomes come from a page's own html, never from its host's name.  All
pages are made up for the tests."""

from __future__ import annotations

from civicflow.llm.host_reputation import judge_urls, url_host
from civicflow.llm.page_outcomes import with_page_outcomes
from pyspark.sql import functions as F

PROSE = " ".join(f"word{i} and" for i in range(60))
JUNK = {
    "symbols": " ".join(f"w{i}&amp;&amp;&amp;" for i in range(60)),
    "links": " ".join(f'<a href="/{i}"><b>offer</b> {i}</a>' for i in range(60)),
    "repetition": "buy now " * 60,
}


def test_outcome_of_each_measure(spark):
    hidden = f"<head><title>x</title></head><script>{'$$$' * 99}</script><!-- {'### ' * 99} --><p>{PROSE}</p>"
    pages = {"prose": PROSE, "hidden": hidden, "one link": f"{PROSE}<a href='/'>home", "short": "a b", "none": None, "empty": "<p></p>", **JUNK}
    rows = with_page_outcomes(spark.createDataFrame(list(pages.items()), "url string, html string")).collect()
    assert {r["url"]: r["bad"] for r in rows} == {
        **dict.fromkeys(["prose", "hidden", "one link", "short"], False), "none": None, "empty": None, **dict.fromkeys(JUNK, True)
    }


def test_hosts_are_judged_by_their_pages(spark):
    hosts = {"www.oil-spills.example.com": PROSE, "alphabets.example.com": PROSE, "casino.example.com": PROSE, "quiet.example.com": JUNK["symbols"]}
    rows = [(i, f"http://{host}/{i}", html) for host, html in hosts.items() for i in range(60)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    outcomes = with_page_outcomes(pages).select(url_host(F.col("url")).alias("host"), "bad")
    verdicts = {(r["host"], r["verdict"]) for r in judge_urls(pages, outcomes, {}).collect()}
    assert verdicts == {(h, "block" if h.startswith("quiet") else "allow") for h in hosts}
