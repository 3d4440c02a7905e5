"""URL filtering with pattern rules indexed by their rarest literal token, using only DataFrame operations.

A rule has the form `host/path`. It matches URLs on that host or its subdomains whose path starts with the rule's.
`*` matches any characters within the host or within the path, and a trailing `$` matches the end of the path:

    example.net/en/      *casino*      */wp-admin/      */*.exe$

A matching URL must contain all of the rule's whole tokens, so each rule is indexed by the one that occurs in the
fewest URLs. Joining on tokens gives a few candidate rules per URL, and only their regexes are evaluated.
"""

from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.columns import pushdown_barrier
from starload.operators.joins import lookup
from starload.session import create_literal_df
from starload.sources.folders import materialize

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_URL_TOKEN = r"[a-z0-9]+"
# Exclude tokens adjacent to a wildcard, since they may match only part of a URL token.
_WHOLE_RULE_TOKEN = r"(?<![a-z0-9*])[a-z0-9]+(?![a-z0-9*])"
# Fallback index key for rules without a whole token. It is added to every URL's tokens.
_CATCH_ALL_TOKEN = ""


def build_rule_table(spark: SparkSession, *rule_sets: Mapping[str, str]) -> DataFrame:
    """Build a rule table from mappings of rule to `allow` or `block`. Earlier rule sets take precedence."""
    rows = [
        {"rule": rule, "verdict": verdict, "priority": -index}
        for index, rules in enumerate(rule_sets)
        for rule, verdict in rules.items()
    ]
    if unknown := {row["verdict"] for row in rows} - {"allow", "block"}:
        raise ValueError(f"unknown verdicts: {unknown}")
    return create_literal_df(spark, rows, "rule string, verdict string, priority int")


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add each `url`'s `host`, `path`, best matching `rule` (or null) and `verdict` (`default` if nothing matches).

    `rules` is a table of any size with the columns `rule`, `verdict` and `priority`. Precedence goes to the highest
    priority, then the longest rule, then `block`; null rules never match. Hosts are ASCII-lowercased, paths are
    case-sensitive, and neither is truncated. A null URL or one without `://` has an empty host and path. All rows,
    including duplicates, are returned with their other columns; columns named like an added one are replaced.
    """
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    host = _lower(F.regexp_extract(url, _HOST_AND_PATH, 1))
    path = F.regexp_extract(url, _HOST_AND_PATH, 2)
    parsed_pages = (
        pages.drop("host", "path", "rule", "verdict")
        .select(F.struct("*").alias("page"), pushdown_barrier(host=host, path=path))
        .withColumn("address", F.concat("host", "path"))
    )
    addresses = materialize(parsed_pages.select("address").distinct())
    url_tokens = addresses.select(
        "address",
        F.explode(_extract_tokens(F.col("address"), _URL_TOKEN)).alias("token"),
    )

    matches = lookup(url_tokens, index_rules(rules, url_tokens), "token").filter(
        F.regexp_instr("address", "expression") > 0
    )
    precedence = F.struct("priority", F.length("rule"), "verdict", "rule")
    best_matches = matches.groupBy("address").agg(F.max(precedence).alias("winner"))
    verdict = F.coalesce("winner.verdict", F.lit(default)).alias("verdict")
    return lookup(parsed_pages, best_matches, "address", "left").select(
        "page.*", "host", "path", "winner.rule", verdict
    )


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Index each rule by its `token` that is least frequent in `url_tokens`, and add its regex as `expression`.

    The index is materialized so that Spark broadcasts it only if its actual size is small.
    """
    rule = F.col("rule")
    pattern = F.when(rule.endswith("$"), F.left(rule, F.length(rule) - 1)).when(
        ~rule.contains("/"), rule
    )
    patterns = rules.select(
        rule,
        "verdict",
        "priority",
        pattern.otherwise(F.concat(rule, F.lit("*"))).alias("pattern"),
    )
    rule_tokens = materialize(
        patterns.withColumn(
            "token", F.explode(_extract_tokens(F.col("pattern"), _WHOLE_RULE_TOKEN))
        )
    )
    token_counts = (
        lookup(url_tokens, rule_tokens.select("token").distinct(), "token", "left_semi")
        .groupBy("token")
        .count()
    )
    sort_key = F.struct(
        F.col("token") == _CATCH_ALL_TOKEN,
        F.zeroifnull("count"),
        -F.length("token"),
        "token",
    )
    by_rule = lookup(rule_tokens, token_counts, "token", "left").groupBy(
        *patterns.columns
    )
    indexed_rules = by_rule.agg(F.min(sort_key)["token"].alias("token"))
    return materialize(
        indexed_rules.withColumn("expression", _rule_to_regex(F.col("pattern"))).drop(
            "pattern"
        )
    )


def _extract_tokens(text: Column, token_regex: str) -> Column:
    return F.array_union(
        F.regexp_extract_all(_lower(text), F.lit(token_regex), 0),
        F.lit([_CATCH_ALL_TOKEN]),
    )


def _rule_to_regex(pattern: Column) -> Column:
    """Convert a rule to a regex over the concatenated host and path. A rule without a path matches any path."""
    escaped = F.regexp_replace(pattern, r"[\\.\[\]{}()+?^$|]", r"\\$0")
    host = F.replace(
        _lower(F.substring_index(escaped, "/", 1)), F.lit("*"), F.lit("[^/]*")
    )
    path = F.replace(
        F.regexp_substr(escaped, F.lit("(?s)/.*")), F.lit("*"), F.lit(".*")
    )
    return F.concat(
        F.lit(r"(?s)\A([^/]*\.)?"),
        host,
        F.coalesce(path, F.lit("(/.*)?")),
        F.lit(r"\z"),
    )


def _lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)
