import random
import re

import pytest

from locusmill.llm.queries import URL_RULES
from locusmill.llm.url_filter import RULE_SCHEMA, apply_url_rules
from tests.llm.texts import (
    create_df,
    sort_rows,
    collect_sorted_rows,
    with_conflicting_columns,
)
from tests.support import get_query_plan

PAGE_SCHEMA = "page_id long, url string"
EDGE_CASE_URLS = [
    None,
    "",
    "example.org/es/1",
    "://",
    "http://org",
    "http://ORG/",
    "HTTP://É.Example.ORG/es/?x=/en/1",
    "http://badexample.org/es/",
    "http://example.org/ES/",
    "http://example.org/en/123#http://a.com/de/",
    "http://example.org:80/es/",
    "http://example.org?/es/",
    "view?u=http://a.com/de/x://b.org/",
    "http://a\n.com/de/\nx",
    "http://..com/fr/",
    "http://" + "a." * 5000 + "com/de/" + "x" * 100_000,
]


def brute_force_url_filter(url, rules):
    without_scheme = (url or "").partition("://")[2]
    raw_host = re.split("[/?#]", without_scheme)[0]
    host, path = (
        raw_host.encode().lower().decode(),
        re.split("[?#]", without_scheme[len(raw_host) :])[0],
    )
    matching_rules = [
        (len(rule_host + rule_path), len(rule_host), verdict, rule_host + rule_path)
        for rule_host, rule_path, verdict in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return host, path, rule, verdict


def test_verdicts_match_brute_force(any_spark):
    rng = random.Random(0)

    def generate_host_and_path():
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, 3)))
        return host, "/" + "".join(rng.choices("x/é", k=rng.randint(0, 3)))

    rules = [
        *URL_RULES,
        *(
            (*generate_host_and_path(), rng.choice(["allow", "block"]))
            for _ in range(80)
        ),
    ]
    rows = list(
        enumerate(
            EDGE_CASE_URLS
            + ["https://" + "".join(generate_host_and_path()) for _ in range(200)]
        )
    )
    rows += [
        (None, "http://x.com/de/"),
        (None, "http://x.com/fr/"),
        (5, "http://x.com/de/"),
        rows[6],
    ]
    pages_df = with_conflicting_columns(
        create_df(any_spark, rows, PAGE_SCHEMA),
        "host",
        "verdict",
        "_page",
        "_best",
        "prefix",
    )
    result_df = apply_url_rules(pages_df, create_df(any_spark, rules, RULE_SCHEMA))
    assert collect_sorted_rows(
        result_df, "page_id", "host", "path", "rule", "verdict", "_page"
    ) == sort_rows(
        (page_id, *brute_force_url_filter(url, rules), "mine") for page_id, url in rows
    )
    assert set(result_df.columns) == {*pages_df.columns, "path", "rule"}
    assert not re.search("Python|Arrow|NestedLoop|Cartesian", get_query_plan(result_df))


def test_hash_prefix_collision_does_not_match(spark):
    # The SHA-256 digests of these two hosts' expressions start with the same four bytes.
    blocked_host = "h27692.example"
    colliding_host = "h125184.example"
    pages_df = create_df(
        spark,
        [(1, f"http://{blocked_host}/"), (2, f"http://{colliding_host}/")],
        PAGE_SCHEMA,
    )
    result_df = apply_url_rules(
        pages_df, create_df(spark, [(blocked_host, "/", "block")], RULE_SCHEMA)
    )
    assert collect_sorted_rows(result_df, "page_id", "verdict") == [
        (1, "block"),
        (2, "allow"),
    ]


def test_handles_edge_case_rules_and_empty_input(spark):
    pages_df = create_df(spark, [(1, "http://a.net"), (2, None)], PAGE_SCHEMA)
    rules_df = create_df(
        spark, [("NET", None, "allow"), (None, "", "allow")], RULE_SCHEMA
    )
    assert collect_sorted_rows(
        apply_url_rules(pages_df, rules_df, "block"), "rule", "verdict"
    ) == [("net", "allow"), (None, "block")]
    assert collect_sorted_rows(
        apply_url_rules(pages_df, rules_df.limit(0)), "rule", "verdict"
    ) == 2 * [(None, "allow")]
    assert apply_url_rules(pages_df.limit(0), rules_df).collect() == []
    with pytest.raises(ValueError, match="verdict"):
        apply_url_rules(
            pages_df,
            create_df(spark, [("net", "/", "block"), ("net", "/", "ask")], RULE_SCHEMA),
        )
