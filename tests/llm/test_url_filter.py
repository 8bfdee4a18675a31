import random
from collections import Counter

import pyarrow as pa
import pytest

from tests.llm import support
from tests.llm.support import count_rows_by, with_conflicting_columns
from tests.support import (
    executed_plan,
    collect_by_key,
    collect_records,
    session_settings,
)
from tillwatch.llm.recipe import URL_RULES
from tillwatch.llm.url_filter import classify_urls, build_rule_table


def pages(spark, rows):
    ids, urls = zip(*rows)
    return spark.createDataFrame(pa.table({"page_id": ids, "url": urls}))


def test_edge_case_urls_and_domain_label_boundaries(spark):
    long_path = "/" + "x" * 100_000
    expected = {
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "example.net/en/": ("", "", None, "allow"),
        "http://a.net": ("a.net", "", None, "allow"),
        "http://a.net?x=/": ("a.net", "", None, "allow"),
        "http://a.net:80/": ("a.net:80", "/", None, "allow"),
        "http://planet/": ("planet", "/", None, "allow"),
        "http://net/": ("net", "/", "net/", "block"),
        "x://É.Example.NET/en/a#b?c": (
            "É.example.net",
            "/en/a",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "http://a.org/fr/\nhttp://b.net/": (
            "a.org",
            "/fr/\nhttp://b.net/",
            "org/fr/",
            "allow",
        ),
        f"http://a.net{long_path}": ("a.net", long_path, "net/", "block"),
    }
    rows = [*enumerate(expected), *[(None, "http://net/")] * 4]
    pages_df = with_conflicting_columns(pages(spark, rows), "host", "rule")
    actual = collect_records(
        classified_df := classify_urls(pages_df, build_rule_table(spark, URL_RULES))
    )
    assert count_rows_by(
        actual, "page_id", "host", "path", "rule", "verdict"
    ) == Counter((page_id, *expected[url]) for page_id, url in rows)
    support.assert_extra_columns_preserved(actual)
    support.assert_native_plan(executed_plan(classified_df))


def test_nested_rules_across_partitions_match_brute_force(spark):
    rng = random.Random(8)

    def random_address(min_labels: int) -> tuple[str, str]:
        host = ".".join(
            rng.choices(["a", "ab", "b", "é"], k=rng.randint(min_labels, 4))
        )
        return host, "".join(
            rng.choices(["/", "/x", "/xy", "/\U0010ffff"], k=rng.randint(0, 3))
        )

    rules = [(rng.choice(["allow", "block"]), *random_address(0)) for _ in range(150)]
    rules = [rule for rule in rules if rule[1] or len(rule[2]) > 1]
    addresses = [random_address(1) for _ in range(600)] + [("b.a", "/x/xy")] * 300
    pages_df = pages(
        spark, enumerate(f"http://{host}{path}" for host, path in addresses)
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual = collect_by_key(
            classify_urls(pages_df, build_rule_table(spark, rules), default="block"),
            "page_id",
        )
    for page_id, (host, path) in enumerate(addresses):
        matching_rules = [
            (len(domain + prefix), len(domain), verdict, domain + prefix)
            for verdict, domain, prefix in rules
            if (not domain or f".{host}".endswith(f".{domain}"))
            and path.startswith(prefix)
        ]
        expected = max(matching_rules)[2:] if matching_rules else ("block", None)
        assert (actual[page_id]["verdict"], actual[page_id]["rule"]) == expected


def test_matches_longest_prefix_among_a_thousand_nested_paths(spark):
    paths_df = spark.range(1, 1001).selectExpr("'/' || repeat('m', int(id)) AS path")
    rules_df = paths_df.selectExpr("'block' AS verdict", "'a.net' AS host", "path")
    cases = [
        (n, suffix)
        for n in (0, 1, 2, 500, 999, 1000, 1200)
        for suffix in ("", "a", "z")
    ]
    pages_df = pages(
        spark, enumerate(f"http://a.net/{'m' * n}{suffix}" for n, suffix in cases)
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual = collect_by_key(classify_urls(pages_df, rules_df), "page_id")
    for page_id, (n, _) in enumerate(cases):
        assert actual[page_id]["rule"] == ("a.net/" + "m" * min(n, 1000) if n else None)


def test_accepts_empty_or_null_rules_and_rejects_unknown_verdict(spark):
    pages_df = pages(spark, [(1, "http://a.net/x")])
    assert (
        classify_urls(pages_df, build_rule_table(spark, [])).first().verdict == "allow"
    )
    null_rules_df = build_rule_table(
        spark, [("block", None, None), (None, "a.net", "/x")]
    )
    assert classify_urls(pages_df, null_rules_df).first().verdict == "block"
    with pytest.raises(Exception, match="must allow or block"):
        classify_urls(pages_df, build_rule_table(spark, [("deny", "net", "/")]))
