import random
import re

from pyspark.sql import functions as F

from grantmill.llm import queries, sql
from grantmill.llm.bloom_cascade import BloomCascade
from grantmill.llm.url_filter import filter_urls
from grantmill.operators.rows import create_local_df
from tests.llm.corpora import read_sample_rows
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    initial_plan,
    collect_rows,
)

PAGES_SCHEMA = "page_id long, url string, host string, rule string"
RULES_SCHEMA = "verdict string, host string, path string"


def brute_force_verdict(page_id, url, rules):
    match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (match[1].encode().lower().decode(), match[2]) if match else ("", "")
    matching_rules = [
        (len(domain + path_prefix), verdict, domain + path_prefix)
        for verdict, domain, path_prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
    ]
    _, verdict, rule = max(matching_rules, default=(0, "allow", None))
    return page_id, host, path, rule, verdict


def assert_matches_brute_force(spark, urls, rules, invalid_rules=(), **options):
    rows = [(n or None, url, "clash", "clash") for n, url in enumerate(urls)] * 2
    rules_df = create_local_df(spark, [*rules, *invalid_rules], RULES_SCHEMA)
    verdicts_df = filter_urls(
        create_local_df(spark, rows, PAGES_SCHEMA), rules_df, **options
    )
    assert_same_rows(
        collect_rows(verdicts_df),
        [brute_force_verdict(*row[:2], rules) for row in rows],
    )


def test_bloom_cascade_is_exact_over_its_universe(spark):
    universe_df = spark.range(20_000)
    is_member = F.col("id") % 3 == 0
    cascade = BloomCascade.build(universe_df.filter(is_member), universe_df, 20_000)
    assert len(cascade.levels) > 3
    assert sum(8 * len(level.words) for level in cascade.levels) < 20_000 / 3 * 2
    assert universe_df.filter(cascade.contains(F.col("id")) != is_member).count() == 0


def test_handles_edge_case_urls_and_invalid_rules(spark):
    urls = [
        None,
        "",
        "example.net/en/",
        "://",
        "http://net",
        "http://net/",
        "x://a.NET/?b://c.org",
    ]
    urls += [
        "http://Example.Net/en/",
        "http://example.net/EN/",
        "http://notexample.net/en/1",
    ]
    urls += [
        "http://a.b.example.com/de/#x",
        "http://example.com?/de/",
        "http://example.net:80/",
    ]
    urls += [
        "http://İ.org/fr/\nline",
        "http://example.net./",
        "http://.net/",
        "http://internet/",
    ]
    urls.append(f"http://{'a.' * 50_000}net/{'b/' * 50_000}")
    invalid_rules = [
        (None, "net", "/"),
        ("block", None, "/"),
        ("block", "com", "de"),
        ("?", "org", ""),
    ]
    assert_matches_brute_force(spark, urls, queries.URL_RULES, invalid_rules)


def test_applies_large_rule_set_with_ties_in_multiple_passes(spark):
    rng = random.Random(0)

    def generate_host_and_path():
        host_labels, path_chars = (
            rng.choices("abc", k=rng.randint(1, 4)) for _ in range(2)
        )
        return ".".join(host_labels), "/" + "".join(path_chars)

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path()) for _ in range(150)
    ]
    urls = ["http://" + "".join(generate_host_and_path()) for _ in range(1000)]
    assert_matches_brute_force(spark, urls, rules, rules_per_pass=80)


def test_handles_empty_pages_or_rules(spark):
    assert_matches_brute_force(spark, [], queries.URL_RULES)
    assert_matches_brute_force(spark, ["http://example.net/"], [])


def test_query_matches_brute_force_without_joins(spark, sample_dir):
    verdicts_df = queries.url_filter(spark, sample_dir)
    pages = read_sample_rows(sample_dir, "pages", "page_id", "url")
    assert_same_rows(
        collect_rows(verdicts_df),
        [brute_force_verdict(*page, queries.URL_RULES) for page in pages],
    )
    assert_matches_sql(verdicts_df, sql.URL_VERDICTS, sample_dir)
    assert not re.search("Join|Exchange|Python|Arrow|html", initial_plan(verdicts_df))
