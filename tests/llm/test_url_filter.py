"""Tests for URL rules against reference SQL and brute-force matching. All URLs are synthetic."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stockloom.llm import jobs
from stockloom.llm.statements import URL_VERDICTS_SQL
from stockloom.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    find_candidate_rules,
    classify_urls,
    build_rule_table,
)
from tests.llm.corpora import write_tables, run_reference_sql
from tests.support.compare import CollectedResult
from tests.support.frames import get_final_plan, make_df, collect_sorted

EXPECTED_RULE_BY_URL = {
    "https://WWW.Example.COM/en/a?x=1": "www.example.com/en/",
    "http://m.www.example.com/en/": "www.example.com/en/",
    "http://example.com/en/#top": "example.com/en/",
    "http://badexample.com/en/": "com/",
    "http://example.com/EN/": "com/",
    "http://example.com/en": "com/",
    "http://example.com": None,
    "http://example.com?next=/en/": None,
    "http://example.com:80/en/": None,
    "http://example.com\n/en/": None,
    "ftp://net/fr/\nsecond line": "net/fr/",
    "a://b.org/://example.net/es/": None,
    "http://É.net/es/": "net/es/",
    "example.com/en/": None,
    "://": None,
    "": None,
    None: None,
}


def test_verdicts_match_reference_sql(spark, corpus_dir, tmp_path):
    urls = [
        *EXPECTED_RULE_BY_URL,
        *pq.read_table(f"{corpus_dir}/pages.parquet")["url"].to_pylist(),
    ]
    urls += [
        "http://casino-x.org/",
        "http://casinos.org/",
        "http://" + "a." * 9000 + "com/",
    ]
    ids = [*range(len(urls)), 0, None]
    pages = pa.table(
        {"page_id": ids, "url": [*urls, urls[0], urls[1]], "host": ids, "id": ids}
    )

    verdicts_df = jobs.url_verdicts(spark, write_tables(tmp_path, pages=pages))

    actual = CollectedResult(verdicts_df)
    actual.assert_equals(run_reference_sql(URL_VERDICTS_SQL, pages=pages))
    rule_by_page_id = {row[0]: row[3] for row in actual.rows}
    assert [
        rule_by_page_id[page_id] for page_id in range(len(EXPECTED_RULE_BY_URL))
    ] == list(EXPECTED_RULE_BY_URL.values())
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", get_final_plan(verdicts_df)
    )


def test_indexed_lookup_matches_brute_force(large_spark):
    rng = random.Random(1)

    def random_string(alphabet, max_length):
        return "".join(rng.choices(alphabet, k=rng.randint(1, max_length)))

    def to_regex(pattern):
        wildcards = {"*": ".*", "^": "(?:^|$|[^a-z])"}
        return "".join(wildcards.get(symbol, re.escape(symbol)) for symbol in pattern)

    def find_best_rule(host, path):
        matches = (
            (
                -rule.priority,
                -len(name := rule.host + rule.path),
                rule.action == ALLOW,
                name,
            )
            for rule in rules
            if re.search(rf"(^|\.){to_regex(rule.host)}$", host)
            and re.match(to_regex(rule.path), path)
        )
        return min(matches, default=[None])[-1]

    rules = [
        Rule(
            rng.choice([ALLOW, BLOCK]),
            random_string("aabb.-*^", 4),
            random_string("//ab(\\*^", 3),
            n % 2,
        )
        for n in range(150)
    ]
    addresses = [
        (random_string("aabb.-", 6), "/" + random_string("ab/(\\", 4))
        for _ in range(400)
    ]
    urls = enumerate(f"http://{host}{path}" for host, path in addresses)
    pages_df = make_df(large_spark, "page_id int, url string", urls)

    actual = collect_sorted(
        classify_urls(pages_df, build_rule_table(large_spark, rules)), "page_id", "rule"
    )

    assert [rule for _, rule in actual] == [
        find_best_rule(*address) for address in addresses
    ]
    assert len({rule for _, rule in actual}) > 5


def test_rule_is_a_candidate_only_for_urls_containing_its_rarest_token(spark):
    hosts = [f"site{i}.example.com" for i in range(30)]
    addresses_df = make_df(
        spark, "host string, path string", [(host, "/") for host in hosts]
    )
    rules_df = build_rule_table(spark, [Rule(BLOCK, host) for host in hosts])
    candidates = collect_sorted(
        find_candidate_rules(addresses_df, rules_df), "host", "rule"
    )
    assert candidates == [(host, host) for host in sorted(hosts)]


def test_handles_empty_inputs_and_rejects_unknown_actions(spark):
    pages_df = make_df(spark, "page_id int, url string", [(1, "http://a.com/")])
    assert classify_urls(
        pages_df.limit(0), build_rule_table(spark, jobs.SITE_RULES)
    ).isEmpty()
    assert collect_sorted(
        classify_urls(pages_df, build_rule_table(spark, []), default=BLOCK), "verdict"
    ) == [(BLOCK,)]
    with pytest.raises(ValueError, match="ignore"):
        build_rule_table(spark, [Rule("ignore", "com")])
