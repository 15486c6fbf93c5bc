import random
import re

import pytest
from pyspark.sql import functions as F

from caseload.llm import url_filters
from caseload.llm.url_filters import (
    index_rules,
    apply_url_rules,
    site_rules,
    wildcard_rules,
)
from tests.llm.samples import collect_sorted, make_df
from tests.support import get_physical_plan

PAGES_SCHEMA = "page_id long, url string"

# All hosts and rules are synthetic test data.
SITE_RULES = [
    ("allow", "test", "/"),
    ("block", "Shop.test", "/en"),
    ("allow", "www.shop.test", "/en/"),
    ("block", "a+b.example", None),
    ("allow", "tie.example", "/"),
    ("block", "tie.example", "/"),
    ("block", "tie.example", "/"),
]
PATTERNS = ["casino", "/ads/*.gif", "*track*", "ref=spam"]


@pytest.fixture
def rules(spark):
    sites = [*SITE_RULES, ("block", None, "/"), (None, "test", "/en/")]
    patterns = [("block", pattern) for pattern in [*PATTERNS, "", None]]
    sites = site_rules(make_df(spark, sites, "action string, host string, path string"))
    return sites.union(
        wildcard_rules(make_df(spark, patterns, "action string, pattern string"))
    )


def brute_force_verdict(url):
    target = (url or "").partition("://")[2]
    host, path = re.match(r"([^/?#]*)([^?#]*)", target).groups()
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    matches = [
        (len(site + (prefix or "")), action, site.lower() + (prefix or ""))
        for action, site, prefix in SITE_RULES
        if f".{host}".endswith(f".{site.lower()}") and path.startswith(prefix or "")
    ]
    regexes = [r"\bcasino\b", r"/ads/.*\.gif\b", "track", r"\bref=spam\b"]
    for pattern, regex in zip(PATTERNS, regexes):
        if re.search(regex, target, re.ASCII | re.IGNORECASE | re.DOTALL):
            matches.append((0, "block", pattern))
    _, verdict, rule = max(matches, default=(0, "allow", None))
    return host, path, rule, verdict


@pytest.mark.parametrize("broadcast_bytes", [0, url_filters.BROADCAST_BYTES])
def test_matches_brute_force(spark, monkeypatch, rules, broadcast_bytes):
    monkeypatch.setattr(url_filters, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(url_filters, "URLS_PER_TASK", 20)
    hosts = "test SHOP.test www.shop.test myshop.test shop.test:80 a+b.example aab.example".split()
    hosts += [
        "a+b.example.org",
        "x.tie.example",
        "Casino-win.example",
        "casinos.example",
        "É.test",
    ]
    paths = [
        "",
        "/",
        "/en",
        "/english",
        "/EN/",
        "/en/x?y#z",
        "?/en/",
        "#a",
        "/ads/a\n/b.GIF",
    ]
    paths += ["/soundtracks", "/x?ref=spam", "/x?ref=spammer", "/go://shop.test/en"]
    urls = [f"https://{host}{path}" for host in hosts for path in paths]
    urls += [None, "", "shop.test/en", "://", "http://shop.test/en/" + "long/" * 50_000]
    rng = random.Random(11)
    rows = [(rng.choice([None, *range(50)]), url) for url in urls]
    rows += rows[:40]

    result_df = apply_url_rules(make_df(spark, rows, PAGES_SCHEMA), rules)
    expected = sorted(
        ((page_id, *brute_force_verdict(url)) for page_id, url in rows), key=repr
    )
    assert (
        collect_sorted(result_df, "page_id", "host", "path", "rule", "verdict")
        == expected
    )
    assert not re.search(
        "EvalPython|InArrow|InPandas|Cartesian|NestedLoop", get_physical_plan(result_df)
    )


def test_rules_are_indexed_by_rarest_whole_token(spark, rules):
    tokens = ["", "test"] * 9 + ["en"] * 5 + ["shop"] * 3 + ["www", "gif", "ads", "ads"]
    index_df = index_rules(
        rules, spark.range(1).select(F.explode(F.lit(tokens)).alias("token"))
    )
    assert dict(index_df.select("rule", "token").collect()) == {
        None: "",
        "*track*": "",
        "test/": "test",
        "shop.test/en": "shop",
        "www.shop.test/en/": "www",
        "/ads/*.gif": "gif",
    }


def test_empty_tables(spark, rules):
    assert apply_url_rules(make_df(spark, [], PAGES_SCHEMA), rules).collect() == []
    result_df = apply_url_rules(
        make_df(spark, [(1, "http://a.test/")], PAGES_SCHEMA), rules.limit(0), "block"
    )
    assert collect_sorted(result_df, "rule", "verdict") == [(None, "block")]
