"""Tests that URL classification agrees with brute-force rule matching. All hosts are synthetic."""

import random

import pyarrow as pa
import pytest
import xxhash

from stageloom.llm import url_filter
from stageloom.llm.task_files import open_file
from stageloom.llm.url_filter import build_rule_index, classify_urls
from tests.llm.corpus import make_df, physical_plan, with_conflicting_columns

RULE_SCHEMA = "verdict string, host string, path string"


def collect_verdicts(spark, urls, rules, default="allow", **options):
    pages_df = with_conflicting_columns(
        make_df(spark, zip(urls), "url string"), "host", "path", "rule", "verdict"
    )
    classified_df = classify_urls(
        pages_df,
        build_rule_index(make_df(spark, rules, RULE_SCHEMA), **options),
        default,
    )
    assert "Exchange" not in physical_plan(classified_df)
    return [
        tuple(row)
        for row in classified_df.select("host", "path", "rule", "verdict").collect()
    ]


@pytest.mark.parametrize("options", [{}, {"rules_per_file": 40}, {"digest_bits": 3}])
def test_selects_longest_matching_rule_despite_hash_collisions(spark, options):
    rng = random.Random(0)

    def generate_host_path(max_parts):
        host = ".".join(
            rng.choices(["a", "b", "ab", "test"], k=rng.randint(1, max_parts))
        )
        return host, "/" + "".join(rng.choices("xy/é", k=rng.randint(0, max_parts)))

    rules = {generate_host_path(3): rng.choice(["allow", "block"]) for _ in range(120)}
    urls = [generate_host_path(5) for _ in range(600)]
    expected = []
    for host, path in urls:
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        longest_match = max(
            matching_rules,
            key=lambda rule: (len("".join(rule)), len(rule[0])),
            default=None,
        )
        expected.append(
            (
                host,
                path,
                longest_match and "".join(longest_match),
                rules.get(longest_match, "allow"),
            )
        )
    rule_rows = [(verdict, *rule) for rule, verdict in rules.items()]
    assert (
        collect_verdicts(
            spark,
            [f"https://{host}{path}" for host, path in urls],
            rule_rows,
            **options,
        )
        == expected
    )


def test_handles_edge_case_urls_and_rules(spark):
    rules = [
        ("allow", "Site.test", "/a"),
        ("block", "site.test", "/a"),
        ("allow", "open.test", None),
    ]
    rules += [
        ("allow", None, "/"),
        (None, "test", "/"),
        ("maybe", "test", "/"),
        ("allow", "", ""),
    ]
    long_path = "/a" + "b" * 500_000
    cases = [
        (None, ("", "", None, "block")),
        ("", ("", "", None, "block")),
        ("site.test/a", ("", "", None, "block")),
        ("http://site.test", ("site.test", "", None, "block")),
        ("http://OPEN.test?x=/a", ("open.test", "", "open.test", "allow")),
        ("http://reopen.test/", ("reopen.test", "/", None, "block")),
        (
            "http://É.SITE.test/a\nb#c://d/",
            ("É.site.test", "/a\nb", "site.test/a", "block"),
        ),
        ("http://site.test/A", ("site.test", "/A", None, "block")),
        (f"://site.test{long_path}", ("site.test", long_path, "site.test/a", "block")),
    ] * 2
    assert collect_verdicts(spark, [url for url, _ in cases], rules, "block") == [
        verdict for _, verdict in cases
    ]


def test_stored_index_is_sorted_by_key_xxhash(spark, tmp_path):
    rules_df = make_df(
        spark, (("block", f"host{i}.test", "/") for i in range(50)), RULE_SCHEMA
    )
    (uri,) = build_rule_index(rules_df, str(tmp_path / "rule index")).files.values()
    stored_index = pa.ipc.open_file(open_file(uri)).read_all().to_pydict()
    assert stored_index["digest"] == sorted(stored_index["digest"])
    for key, digest in zip(stored_index["key"], stored_index["digest"], strict=True):
        assert digest % 2**64 == xxhash.xxh64_intdigest(key.encode(), 42)


def test_fetches_index_outside_mounted_directory(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "_MOUNTED", "nothing:")
    assert collect_verdicts(spark, ["http://a.test/"], [("block", "test", "/")]) == [
        ("a.test", "/", "test/", "block")
    ]


def test_handles_empty_inputs(spark):
    assert collect_verdicts(spark, ["http://a.test/"], []) == [
        ("a.test", "/", None, "allow")
    ]
    assert collect_verdicts(spark, [], [("block", "test", "/")]) == []


def test_rejects_rule_path_without_leading_slash(spark):
    with pytest.raises(ValueError, match="start with one"):
        collect_verdicts(spark, [], [("block", "test", "ing")])
