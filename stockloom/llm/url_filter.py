"""Allows or blocks URLs by pattern rules, using an inverted index to select candidate rules.

Each rule is indexed by whichever of its literal tokens occurs in the fewest URLs. URLs are joined
to the index by token, and only the resulting candidates have their regular expressions evaluated.
Only DataFrame operations are used, so the rule list can itself be a large table.
"""

from collections.abc import Iterable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from stockloom.llm.corpus import ascii_lower
from stockloom.operators.joins import lookup
from stockloom.operators.relational import aggregate, first_per_key, project

ALLOW, BLOCK = "allow", "block"

_ALPHANUMERIC = "A-Za-z0-9"
_HOST_AND_PATH = r"r'://([^/?#]*)([^?#]*)'"


class Rule(NamedTuple):
    """Matches a URL if `host` is its host or a parent domain, and its path starts with `path`.

    In both patterns, `*` matches any text, and `^` matches the start or end of the string or any
    character other than an ASCII letter or digit. Among matching rules, the highest priority takes
    precedence, then the longest pattern, then block over allow.
    """

    action: str
    host: str
    path: str = ""
    priority: int = 0


def build_rule_table(spark: SparkSession, rules: Iterable[Rule]) -> DataFrame:
    """Convert a small list of rules to the DataFrame that `classify_urls` expects."""
    rules = list(rules)
    if unknown_actions := {rule.action for rule in rules} - {ALLOW, BLOCK}:
        raise ValueError(f"unknown actions: {sorted(unknown_actions)}")
    schema = pa.schema(zip(Rule._fields, [*[pa.string()] * 3, pa.int32()], strict=True))
    return spark.createDataFrame(
        pa.Table.from_pylist([rule._asdict() for rule in rules], schema)
    )


def classify_urls(
    pages_df: DataFrame,
    rules_df: DataFrame,
    id_column: str = "page_id",
    default: str = ALLOW,
) -> DataFrame:
    """Return each page's id and the `host`, `path`, `rule`, `verdict` and `priority` of its `url`.

    The host runs from the first `://` to `/`, `?`, `#` or the end, with A-Z lower-cased; the path
    runs from there to `?`, `#` or the end. Both are empty for a null URL or one without `://`.
    `rule` is the concatenated host and path of the best matching rule. If no rule matches, `rule`
    and `priority` are null and the verdict is `default`. Duplicate rows and null ids are
    classified like any other row.

    `rules_df` has the fields of `Rule`. A null host or path matches everything, a null priority
    defaults to 0, and rules without a known action are ignored.
    """
    parsed_df = project(
        pages_df,
        id=id_column,
        host=ascii_lower(f"regexp_extract(coalesce(url, ''), {_HOST_AND_PATH}, 1)"),
        path=f"regexp_extract(coalesce(url, ''), {_HOST_AND_PATH}, 2)",
    )
    candidates_df = find_candidate_rules(
        parsed_df.select("host", "path").distinct(), rules_df
    )
    matches_df = candidates_df.filter("host RLIKE host_regex AND path RLIKE path_regex")
    best_matches_df = first_per_key(
        matches_df.select("host", "path", "rule", "action", "priority"),
        ["host", "path"],
        ["priority DESC", "length(rule) DESC", f"action = '{ALLOW}'", "rule"],
    )
    return project(
        lookup(parsed_df, best_matches_df, ["host", "path"]),
        f"id AS {id_column}",
        "host",
        "path",
        "rule",
        f"coalesce(action, '{default}') AS verdict",
        "priority",
    )


def find_candidate_rules(urls_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Join each distinct (`host`, `path`) pair to the rules indexed by any of its tokens."""
    tokens_expr = f"regexp_extract_all(concat(host, path), '[{_ALPHANUMERIC}]+', 0)"
    # Add the empty token to every URL; it is the join key for rules with no literal token.
    url_tokens_df = project(
        urls_df, "*", token=f"explode(array_union({tokens_expr}, array('')))"
    )
    return lookup(url_tokens_df, _index(rules_df, url_tokens_df), ["token"], "inner")


def _index(rules_df: DataFrame, url_tokens_df: DataFrame) -> DataFrame:
    """Build the inverted index: one row per distinct rule, with its rarest token and regexes."""
    rules_df = project(
        rules_df.filter(f"action IN ('{ALLOW}', '{BLOCK}')"),
        "action",
        host=ascii_lower("coalesce(host, '*')"),
        path="coalesce(path, '')",
        priority="coalesce(priority, 0)",
    )
    # Skip text next to a wildcard or at the end of the path prefix: it may be a partial URL token.
    token_pattern = f"r'(?<![{_ALPHANUMERIC}*])[{_ALPHANUMERIC}]++(?![*])'"
    tokens_expr = (
        f"regexp_extract_all(concat(host, ' ', path, '*'), {token_pattern}, 0)"
    )
    rule_tokens_df = project(
        rules_df, "*", token=f"explode_outer({tokens_expr})"
    ).fillna("", "token")
    matched_tokens_df = lookup(
        url_tokens_df.select("token"),
        rule_tokens_df.select("token"),
        ["token"],
        "left_semi",
    )
    rarest_token_df = first_per_key(
        lookup(
            rule_tokens_df,
            aggregate(matched_tokens_df, ["token"], urls="count(*)"),
            ["token"],
        ),
        Rule._fields,
        ["coalesce(urls, 0)", "length(token) DESC", "token"],
    )
    host_start = r"if(startswith(host, '*'), '', r'(?:\A|\.)')"
    host_end = r"if(endswith(host, '*'), '', r'\z')"
    return project(
        rarest_token_df,
        "token",
        "action",
        "priority",
        rule="concat(host, path)",
        host_regex=f"concat('(?s)', {host_start}, {_pattern_to_regex_expr("btrim(host, '*')")}, {host_end})",
        path_regex=rf"concat(r'(?s)\A', {_pattern_to_regex_expr('path')})",
    )


def _pattern_to_regex_expr(pattern: str) -> str:
    """Build a SQL expression that converts a rule pattern to a regular expression."""
    escaped = rf"regexp_replace({pattern}, r'[\p{{Punct}}&&[^*^]]', r'\\$0')"
    with_boundaries = rf"replace({escaped}, '^', r'(?:\A|\z|[^{_ALPHANUMERIC}])')"
    return f"regexp_replace({with_boundaries}, '[*]+', '.*')"
