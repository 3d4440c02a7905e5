"""Tests for indexed URL rule matching against a brute-force check of every rule on every URL."""

import re
from fnmatch import fnmatchcase
from itertools import product

from starload.llm import queries
from starload.llm.url_filter import index_rules, classify_urls, build_rule_table
from tests.llm.corpora import assert_matches_sql, documents, with_conflicting_columns
from tests.support import in_order, collect_sorted_rows

# The URLs are synthetic test data.
HOSTS = "net internet a.net example.net WWW.Example.NET badexample.net example.net:80 example.com m.example.com".split()
HOSTS += [
    "x.org",
    "org.x",
    "casino.example",
    "mycasino.example",
    "ads1.example",
    "É.example",
    "net\n",
    "",
]
PATHS = [
    "",
    *"/ /en /en/ /EN/ /de/a?b/ /fr/a.exe /a.exe /a.exe2 /wp-admin/ ?/en/ #x /a+(b)".split(),
]
PATTERNS = {
    **queries.URL_PATTERNS,
    "*ads*": "block",
    "*/a+(b)": "block",
    "x.org": "allow",
    "x.or*": "block",
}


def reference_url_verdict(url: str | None) -> tuple:
    host, path = (
        re.search(r"://([^/?#]*)([^?#]*)", url or "") or re.match("()()", "")
    ).groups()
    host = host.encode().lower().decode()
    matching_rules = [(-1, 0, "allow", None)]
    for priority, rules in enumerate([PATTERNS, queries.SITE_RULES]):
        for rule, verdict in rules.items():
            pattern = rule[:-1] if rule.endswith("$") else rule + "*" * ("/" in rule)
            rule_host, slash, rule_path = pattern.partition("/")
            if fnmatchcase(f".{host}", f"*.{rule_host}") and fnmatchcase(
                path, slash + rule_path or "*"
            ):
                matching_rules.append((priority, len(rule), verdict, rule))
    *_, verdict, rule = max(matching_rules)
    return host, path, rule, verdict


def create_pages_df(spark, urls: list):
    return documents(spark, urls, [None] * len(urls)).toDF("page_id", "url")


def test_sample_pages_match_sql_spec(spark, medium_store):
    assert_matches_sql(spark, queries.url_filter, medium_store)


def test_verdicts_match_brute_force(spark):
    urls = [f"https://{host}{path}" for host, path in product(HOSTS, PATHS)]
    urls += [
        None,
        None,
        "",
        "a.net/",
        "://a.net/",
        "x://y/z://a.net/",
        "http://a.net/" + "long/" * 50_000,
        urls[1],
    ]
    classified_df = classify_urls(
        with_conflicting_columns(create_pages_df(spark, urls)),
        build_rule_table(spark, queries.SITE_RULES, PATTERNS),
    )
    expected = in_order((url, *reference_url_verdict(url), "mine") for url in urls)
    assert (
        collect_sorted_rows(
            classified_df, "url", "host", "path", "rule", "verdict", "address"
        )
        == expected
    )


def test_rules_are_indexed_by_rarest_complete_token(spark):
    tokens_df = spark.createDataFrame(
        ["net"] * 3 + ["example"] * 5 + ["en"], "string"
    ).toDF("token")
    rules_df = build_rule_table(
        spark,
        dict.fromkeys(["example.net/en/", "example.net/en", "*example*"], "block"),
    )
    expected = [("*example*", ""), ("example.net/en", "net"), ("example.net/en/", "en")]
    assert (
        collect_sorted_rows(index_rules(rules_df, tokens_df), "rule", "token")
        == expected
    )


def test_handles_empty_pages_or_rules(spark):
    assert (
        classify_urls(
            create_pages_df(spark, []), build_rule_table(spark, queries.SITE_RULES)
        ).collect()
        == []
    )
    assert (
        classify_urls(
            create_pages_df(spark, ["http://a.net/"]),
            build_rule_table(spark),
            default="block",
        )
        .first()
        .verdict
        == "block"
    )
