"""Tests that hash-prefix matching agrees with a brute-force rule scan. All URLs are synthetic."""

import random
import re

import pytest

from orderloom.llm.url_filter import apply_url_rules
from orderloom.operators import skew
from tests.comparing import sort_rows, collect_sorted
from tests.llm.samples import (
    preserves_conflicting_columns,
    create_partitioned_df,
    with_conflicting_columns,
)

RULE_SCHEMA = "host string, path string, verdict string"


def judged(spark, urls, rules, **options):
    pages_df = create_partitioned_df(
        spark, [(url, "old") for url in urls], "url string, verdict string"
    )
    return apply_url_rules(
        with_conflicting_columns(pages_df),
        create_partitioned_df(spark, rules, RULE_SCHEMA),
        **options,
    )


def test_url_parsing_and_rule_precedence(spark):
    rules = [
        ("net", "/", "block"),
        ("Example.net", "/en/", "allow"),
        ("tie.org", "/a", "allow"),
        ("tie.org", "/a", "block"),
        ("any.org", None, "block"),
        (None, "/", "block"),
        ("com", "/", None),
    ]
    expected = [
        (
            "HTTP://A.EXAMPLE.NET/en/x?q=/#f",
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
        ("http://example.net", "example.net", "", None, "allow"),
        ("http://example.net?/en/", "example.net", "", None, "allow"),
        ("http://example.net:80/", "example.net:80", "/", None, "allow"),
        ("http://planet/", "planet", "/", None, "allow"),
        ("a://É.net/\n://b/", "É.net", "/\n://b/", "net/", "block"),
        ("x://tie.org/about", "tie.org", "/about", "tie.org/a", "block"),
        *[("x://any.org", "any.org", "", "any.org", "block")] * 2,
        ("x://a.com/" + "b/" * 50_000, "a.com", "/" + "b/" * 50_000, None, "allow"),
        ("example.net/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    result = judged(spark, [row[0] for row in expected], rules)
    assert collect_sorted(
        result, "url", "host", "path", "rule", "verdict"
    ) == sort_rows(expected)
    assert preserves_conflicting_columns(result)


@pytest.mark.parametrize("broadcast_bytes", [0, skew.MAX_BROADCAST_BYTES])
def test_resolves_hash_prefix_collisions(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(1)

    def random_host_and_path(min_length, max_length):
        host = ".".join(
            rng.choices(["a", "b", "ab"], k=rng.randint(min_length, max_length))
        )
        return host, "/" + "".join(
            rng.choices("xy/", k=rng.randint(min_length, max_length))
        )

    def find_best_match(host, path):
        matches = [
            (len(suffix + prefix), len(suffix), verdict, suffix + prefix)
            for suffix, prefix, verdict in rules
            if re.search(rf"(^|\.){re.escape(suffix)}$", host)
            and path.startswith(prefix)
        ]
        return max(matches, default=(0, 0, "block", None))[2:]

    rules = [
        (*random_host_and_path(1, 3), rng.choice(["allow", "block"])) for _ in range(80)
    ]
    url_parts = [random_host_and_path(1, 5) for _ in range(600)]
    urls = [f"x://{host}{path}" for host, path in url_parts]
    result = judged(spark, urls, rules, default="block", prefix_bytes=1)
    expected = sort_rows((*parts, *find_best_match(*parts)) for parts in url_parts)
    assert collect_sorted(result, "host", "path", "verdict", "rule") == expected


def test_accepts_empty_inputs_and_rejects_unknown_verdicts(spark):
    assert judged(spark, [], [("net", "/", "block")]).isEmpty()
    assert collect_sorted(judged(spark, ["x://net/"], []), "rule", "verdict") == [
        (None, "allow")
    ]
    with pytest.raises(ValueError, match="maybe"):
        judged(spark, [], [("net", "/", "maybe")])
