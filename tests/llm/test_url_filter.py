"""Tests for URL filter rules and the URL classifier. All URLs are synthetic."""

import math
import random
import re
import string

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    write_tables,
    page_table,
    create_pages_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, run_duckdb_query, read_stored_rows
from touchline.llm import queries, url_filter
from touchline.llm.queries_sql import URL_RULE_MATCHES_SQL
from touchline.llm.url_examples import UNWANTED_TOPICS, generate_example_urls
from touchline.llm.url_filter import Rule, classify_urls, train_url_model

EDGE_CASE_URLS = [
    None,
    "",
    "example.net/en/",
    "://",
    "https://example.net",
    "https://example.net?/en/",
    "HTTP://WWW.Example.NET/en/x#/de/",
    "https://example.net/EN/",
    "https://notexample.net/en/",
    "https://internet/",
    "https://example.com:80/de/",
    "https://ÉCOLE.org/fr/é\nx?next=http://a.net/",
    "https://a.org/" + "long/" * 20_000,
]


@pytest.fixture(scope="module")
def model(spark):
    return train_url_model(generate_example_urls(spark))


def create_url_pages_df(spark, urls):
    return create_pages_df(
        spark, [(page_id, url, None) for page_id, url in enumerate(urls)]
    )


def test_query_rules_match_sql_without_udfs_or_shuffles(
    spark, small_dir, tmp_path, capsys
):
    urls = EDGE_CASE_URLS + [
        page["url"] for page in read_stored_rows(small_dir, "pages")
    ]
    data_dir = write_tables(
        tmp_path,
        pages=page_table((page_id, url, "") for page_id, url in enumerate(urls)),
    )
    verdicts_df = queries.url_verdicts(spark, data_dir)
    rule_verdicts_df = verdicts_df.withColumn(
        "verdict", F.expr("IF(rule IS NULL, NULL, verdict)")
    ).drop("score")
    assert_same_rows(rule_verdicts_df, run_duckdb_query(data_dir, URL_RULE_MATCHES_SQL))
    assert all(
        row.verdict == ("block" if row.score >= 0.5 else "allow")
        for row in verdicts_df.collect()
        if not row.rule
    )
    verdicts_df.explain()
    plan = capsys.readouterr().out
    assert not any(
        keyword in plan for keyword in ("Python", "Arrow", "Exchange", "html")
    )


def test_model_generalizes_to_unseen_hosts(spark, model):
    unwanted_hosts = [
        "grand-casino",
        "pokerstars24",
        "xxx-cams",
        "viagra-shop",
        "torrent-crack",
        "myslots",
        "adultfinder",
    ]
    benign_hosts = [
        "county-library",
        "science-today",
        "evening-news",
        "kqzvw",
        "garden-tips",
        "middlesex-museum",
        "docs",
    ]
    urls = [f"http://www.{host}.test/news/17" for host in unwanted_hosts + benign_hosts]
    verdicts = dict(
        classify_urls(create_url_pages_df(spark, urls), model)
        .select("url", "verdict")
        .collect()
    )
    expected = ["block"] * len(unwanted_hosts) + ["allow"] * len(benign_hosts)
    assert sum(
        verdicts[url] == verdict for url, verdict in zip(urls, expected)
    ) >= 0.85 * len(urls)


def test_false_positive_rate_on_unseen_hosts_is_below_one_percent(spark, model):
    rng = random.Random(5)
    words = """
        anchor bakery birch canal cedar choir cobalt cycling dental ferry fjord gallery granite harbour insurance
        joinery lantern meadow notary orchard physics pottery quarry rowing saddle tailor umbrella valley willow yoga
    """.split()

    def join_random_pair(parts):
        return rng.choice(["", "-"]).join(rng.sample(parts, 2))

    benign_hosts = {
        *(join_random_pair(words) for _ in range(200)),
        *words,
        *re.findall(r"\w{5,}", generate_text(1, 600)),
    }
    unwanted_hosts = {
        join_random_pair([topic, word])
        for topic in UNWANTED_TOPICS
        for word in words[:5]
    }

    def compute_block_rate(hosts):
        templates = [
            "https://www.{}.example.com/en/12",
            "http://{}.example.org/",
            "https://m.{}.test/story/3.html",
        ]
        verdicts_df = classify_urls(
            create_url_pages_df(
                spark, [rng.choice(templates).format(host) for host in sorted(hosts)]
            ),
            model,
        )
        return verdicts_df.filter("verdict = 'block'").count() / len(hosts)

    assert (
        len(benign_hosts) > 400
        and compute_block_rate(benign_hosts) < 0.01
        and compute_block_rate(unwanted_hosts) > 0.8
    )


def test_score_is_sigmoid_of_summed_ngram_weights(spark, model):
    url = "https://My-Casino24.example/Free/x.php?q=1"
    margin = model.weights[-1]
    for part, text in {"host": "my-casino24.example", "path": "/free/x.php"}.items():
        normalized = re.sub(f"[{re.escape(string.punctuation)}0-9]+", ".", f".{text}.")
        ngrams = [
            (list(normalized[start : start + size]),)
            for size in (3, 4, 5)
            for start in range(len(normalized) - size + 1)
        ]
        hashes = (
            spark.createDataFrame(ngrams, "gram array<string>")
            .select(F.hash(F.lit(part), "gram"))
            .collect()
        )
        buckets = list({row[0] % url_filter.NUM_BUCKETS for row in hashes})
        margin += (
            model.weights[buckets].sum()
            * url_filter.PART_WEIGHTS[part]
            / math.sqrt(url_filter.TYPICAL_NGRAM_COUNT)
        )
    assert classify_urls(
        create_url_pages_df(spark, [url]), model
    ).first().score == pytest.approx(1 / (1 + math.exp(-margin)))


def test_query_trains_on_labels_from_data_directory(spark, tmp_path):
    urls = [
        f"https://{topic}{letter}.test/"
        for topic in ("casino", "recipes")
        for letter in string.ascii_lowercase
    ]
    labels = pa.table({"url": urls, "unwanted": ["recipes" in url for url in urls]})
    pages = page_table(
        [(1, "https://casino.test/", ""), (2, "https://recipes.test/", "")]
    )
    verdicts_df = queries.url_verdicts(
        spark, write_tables(tmp_path, pages=pages, url_labels=labels)
    )
    assert dict(verdicts_df.select("page_id", "verdict").collect()) == {
        1: "allow",
        2: "block",
    }


def test_handles_rule_ties_duplicate_rows_and_conflicting_columns(spark, model):
    rules = [
        Rule("allow", "a.org", "/"),
        Rule("block", "a.org", "/"),
        Rule("allow", "org", "/xy"),
    ]
    pages_df = with_conflicting_columns(
        create_url_pages_df(spark, ["http://a.org/xy", "http://a.org/xy", None]),
        "host",
        "rule",
        "verdict",
    )
    verdicts = (
        classify_urls(pages_df, model, rules)
        .orderBy("page_id")
        .select("host", "rule", "verdict")
        .collect()
    )
    assert verdicts == [("a.org", "a.org/", "block")] * 2 + [("", None, "allow")]
    assert classify_urls(pages_df.limit(0), model).collect() == []


def test_training_requires_both_classes(spark):
    with pytest.raises(ValueError, match="both"):
        train_url_model(generate_example_urls(spark).filter("unwanted"))
