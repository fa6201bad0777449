"""Tests for URL rule matching against a brute-force reference that checks every rule."""

import random
import re

from fleetroll.llm.url_filter import classify_urls
from tests.llm.corpora import (
    ascii_lower,
    collect_and_check_conflicting_columns,
    add_conflicting_columns,
)
from tests.support.compare import assert_same_rows

PAGES = "page_id long, url string"
RULES = "host string, path string, verdict string"
# Synthetic URLs, most of them intentionally malformed.
EDGE_CASE_URLS = [
    None,
    "",
    "a.net/x",
    "://",
    "http://NET",
    "http://a.net?x=/en/",
    "x://É.Net/#/",
    "http://a.net:80/",
    "http://a.net./",
    "http://.net//",
    "http://b.com/go?to=http://a.net/",
    "http://a.net/line\nbreak",
    "http://" + "a." * 5000 + "net/" + "x/" * 5000,
]


def compute_expected(url, rules):
    host, path = (
        match.groups()
        if (match := re.search(r"://([^/?#]*)([^?#]*)", url or ""))
        else ("", "")
    )
    host = ascii_lower(host)
    matching_rules = [
        rule
        for rule in rules
        if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
    ]
    best_rule = max(
        matching_rules,
        key=lambda rule: (len(rule[0] + rule[1]), len(rule[0]), rule[2] == "block"),
        default=None,
    )
    return (
        (host, path, best_rule[0] + best_rule[1], best_rule[2])
        if best_rule
        else (host, path, None, "allow")
    )


def test_random_rules_and_urls_match_reference(spark):
    rng = random.Random(3)

    def generate_host():
        return ".".join(rng.choices(["a", "b", "ab", "net"], k=rng.randint(1, 3)))

    def generate_path():
        return "".join(["/", *rng.choices("ab/", k=3)][: rng.randint(0, 4)])

    rules = [
        (generate_host(), generate_path(), rng.choice(["allow", "block"]))
        for _ in range(60)
    ]
    rules += [("net", "/", "allow"), ("net", "/", "block")]
    urls = [
        *EDGE_CASE_URLS,
        *(
            f"https://{generate_host()}{generate_path()}{rng.choice(['', '?a', '#b'])}"
            for _ in range(500)
        ),
    ]
    page_rows = [
        *enumerate(urls),
        (7, urls[7]),
        (7, "http://b.net/"),
        (None, "http://a.net/"),
    ]
    pages = add_conflicting_columns(
        spark.createDataFrame(page_rows, PAGES), "host", "path", "rule", "verdict"
    )
    result_rows = collect_and_check_conflicting_columns(
        classify_urls(pages, spark.createDataFrame(rules, RULES))
    )
    expected = [(page_id, *compute_expected(url, rules)) for page_id, url in page_rows]
    assert_same_rows(
        [(r.page_id, r.host, r.path, r.rule, r.verdict) for r in result_rows], expected
    )


def test_hash_prefix_collision_is_not_a_match(spark, monkeypatch):
    monkeypatch.setattr("fleetroll.llm.url_filter._PREFIX_BYTES", 1)
    pages = spark.createDataFrame([(n, f"http://h{n}/") for n in range(2000)], PAGES)
    result_df = classify_urls(
        pages, spark.createDataFrame([("H7", None, "block")], RULES)
    )
    assert_same_rows(
        result_df.where("verdict = 'block'").select("page_id", "rule"), [(7, "h7")]
    )


def test_handles_invalid_rules_and_empty_input(spark):
    invalid_rules = [
        (None, "/", "allow"),
        ("", "", "allow"),
        ("ne", "t/", "allow"),
        ("net", "/", None),
    ]
    pages = spark.createDataFrame([(1, "http://net/"), (2, None)], PAGES)
    result_df = classify_urls(
        pages, spark.createDataFrame(invalid_rules, RULES), default="block"
    )
    assert_same_rows(result_df.select("rule", "verdict"), [(None, "block")] * 2)
    assert classify_urls(
        pages.limit(0), spark.createDataFrame([("net", "/", "block")], RULES)
    ).isEmpty()
