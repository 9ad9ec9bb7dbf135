"""All URLs in this file are synthetic."""

import random
import re
import zlib
from collections import Counter
from itertools import combinations
from urllib.parse import urlsplit

import pytest
from pyspark.sql.functions import col, isnotnull, when

from siftmill.llm.jobs import FIXED_URL_RULES, url_verdicts
from siftmill.llm.sql import FIXED_RULE_VERDICTS
from siftmill.llm.url_rules import RULES_SCHEMA, validate_rules, filter_urls, mine_rules
from tests.llm.corpora import create_documents_df, with_conflicting_columns
from tests.support import (
    assert_same_rows,
    physical_plan,
    read_rows,
    collect_sorted_rows,
    run_sql,
)

LABELLED_SCHEMA = "url string, blocked boolean"


def brute_force_rules(transactions):
    """Return the minimal rules that meet the support and confidence thresholds on ``(tokens, is_blocked)`` rows."""
    match_counts = Counter()
    blocked_counts = Counter()
    for tokens, is_blocked in transactions:
        for itemset in (
            itemset
            for size in range(len(tokens))
            for itemset in combinations(sorted(tokens), size + 1)
        ):
            match_counts[itemset] += 1
            blocked_counts[itemset] += is_blocked
    strong_rules = [
        rule
        for rule in match_counts
        if blocked_counts[rule] >= 5
        and blocked_counts[rule] / match_counts[rule] >= 0.8
    ]
    minimal_rules = [
        rule
        for rule in strong_rules
        if not any(set(other) < set(rule) for other in strong_rules)
    ]
    return sorted(
        (list(rule), blocked_counts[rule], blocked_counts[rule] / match_counts[rule])
        for rule in minimal_rules
    )


def test_mined_rules_match_brute_force(spark):
    rng, rows, transactions = random.Random(0), [], []
    for i in range(400):
        site, tld, page = map(
            rng.choice,
            map(str.split, ["pills news shop wiki", "net biz", "free buy a b"]),
        )
        is_blocked = rng.random() < (
            0.95 if site == "pills" or (tld, page) == ("biz", "free") else 0.1
        )
        rows.append((f"https://{site}.{tld}/{page}/{i}", is_blocked))
        transactions.append(
            ([f"host:{site}", f"host:{tld}", f"path:{page}"], is_blocked)
        )
    expected = brute_force_rules(transactions)
    assert {("host:pills",), ("host:biz", "path:free")} <= {
        tuple(tokens) for tokens, *_ in expected
    }

    labelled_df = create_documents_df(
        spark,
        [*rows, *rows[:50], (None, True), ("", False), (rows[0][0], None)],
        LABELLED_SCHEMA,
    )
    rules = mine_rules(with_conflicting_columns(labelled_df, "n", "token")).select(
        "tokens", "n_blocked", "confidence"
    )
    assert collect_sorted_rows(rules) == expected


@pytest.mark.parametrize(("tree_depth", "is_large"), [(13, False), (6, True)])
def test_mines_all_rules_across_short_and_long_urls(
    spark, request, tree_depth, is_large
):
    if is_large:
        request.getfixturevalue("nothing_fits")
    rng = random.Random(1)
    words = [f"w{i}" for i in range(16)]
    paths = [rng.sample(words, rng.randint(2, 13)) for _ in range(200)] + [words] * 2
    labels = [{"w0", "w1", "w2"} <= set(path) or rng.random() < 0.3 for path in paths]
    rows = [
        (f":///{'/'.join(path)}/{i}", is_blocked)
        for i, (path, is_blocked) in enumerate(zip(paths, labels))
    ]
    expected = brute_force_rules(
        zip(([f"path:{word}" for word in path] for path in paths), labels)
    )
    assert any(len(tokens) == 3 for tokens, *_ in expected)
    rules = mine_rules(
        create_documents_df(spark, rows, LABELLED_SCHEMA), tree_depth=tree_depth
    )
    assert (
        collect_sorted_rows(rules.select("tokens", "n_blocked", "confidence"))
        == expected
    )


@pytest.mark.parametrize("n_shared", [0, 40])
def test_mines_rule_requiring_five_tokens(spark, n_shared):
    words = ["a", "b", "c", "d", "e"]
    shared_words = [f"w{i}" for i in range(n_shared)]
    paths = [(words, True), *((subset, False) for subset in combinations(words, 4))]
    rows = [
        (f":///{'/'.join([*path, *shared_words])}/{i}", is_blocked)
        for path, is_blocked in paths
        for i in range(6)
    ]
    rules = mine_rules(
        create_documents_df(spark, [*rows, (":///other", False)], LABELLED_SCHEMA)
    )
    assert collect_sorted_rows(rules.select("tokens", "n_blocked", "confidence")) == [
        ([f"path:{word}" for word in words], 6, 1.0)
    ]


def test_long_urls_with_many_shared_tokens_are_mined(spark):
    path = "/".join(f"word{i}" for i in range(500))
    rows = [(f"http://spam.net/{path}/{i}", True) for i in range(6)]
    rules = mine_rules(
        create_documents_df(
            spark,
            rows + [(f"http://fine.net/{n}", False) for n in range(9)],
            LABELLED_SCHEMA,
        )
    )
    assert {
        row.verdict
        for row in filter_urls(
            create_documents_df(spark, rows, LABELLED_SCHEMA), rules
        ).collect()
    } == {"block"}


@pytest.mark.parametrize("is_large", [False, True])
def test_fixed_rules_override_mined_rules(spark, request, is_large):
    if is_large:
        request.getfixturevalue("nothing_fits")
    mined_rules = [
        (["host:pills"], "host:pills", 9, 0.9),
        (["path:buy", "query:ref"], "query:ref", 5, 1.0),
    ]
    cases = [
        (None, "", "", None, "allow", None),
        ("pills.org/buy?ref", "", "", None, "allow", None),
        (
            "http://É.Example.ORG/es/x?a=/b#c",
            "É.example.org",
            "/es/x",
            "example.org/es/",
            "block",
            None,
        ),
        (
            "http://example.org/en/15",
            "example.org",
            "/en/15",
            "example.org/en/1",
            "block",
            None,
        ),
        ("http://myexample.org/es/", "myexample.org", "/es/", "org/", "allow", None),
        ("http://pills.org/", "pills.org", "/", "org/", "allow", "host:pills"),
        *[("http://pills.org?x://y", "pills.org", "", None, "block", "host:pills")] * 5,
        (
            "://pills.net/buy?ref=1",
            "pills.net",
            "/buy",
            None,
            "block",
            "path:buy query:ref",
        ),
        ("http://a.com:80/de/?ref", "a.com:80", "/de/", None, "allow", None),
    ]
    pages = with_conflicting_columns(
        create_documents_df(spark, [case[:1] for case in cases], "url string"),
        "host",
        "salt",
    )
    verdicts_df = filter_urls(
        pages, create_documents_df(spark, mined_rules, RULES_SCHEMA), FIXED_URL_RULES
    )
    actual_df = verdicts_df.select(
        "url", "host", "path", "rule", "verdict", "mined_rule"
    )
    assert sorted(map(tuple, actual_df.collect()), key=repr) == sorted(cases, key=repr)
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", physical_plan(actual_df))


def test_empty_tables(spark):
    empty_df = create_documents_df(spark, [], LABELLED_SCHEMA)
    assert filter_urls(empty_df, mine_rules(empty_df)).count() == 0


def test_job_applies_fixed_rules(spark, untidy_data):
    verdicts_df = url_verdicts(spark, untidy_data)
    fixed_verdicts_df = verdicts_df.select(
        *verdicts_df.columns[:4],
        when(isnotnull("rule"), col("verdict")).alias("verdict"),
    )
    assert_same_rows(
        fixed_verdicts_df.toArrow(), run_sql(untidy_data, FIXED_RULE_VERDICTS)
    )


def test_validate_rules_drops_rules_that_fail_on_held_out_urls(spark):
    mined_rules = create_documents_df(
        spark,
        [
            ([f"host:{site}"], f"host:{site}", 9, 1.0)
            for site in ("pills", "luck", "rare")
        ],
        RULES_SCHEMA,
    )
    labels_by_site = {
        "pills": [True] * 4 + [False],
        "luck": [True, True, False],
        "rare": [True, None],
    }
    rows = [
        (f"http://{site}.net/{n}", is_blocked)
        for site, labels in labels_by_site.items()
        for n, is_blocked in enumerate(labels)
    ]
    held_out_df = with_conflicting_columns(
        create_documents_df(spark, [*rows, *rows, (None, True)], LABELLED_SCHEMA),
        "tokens",
        "n",
    )
    assert collect_sorted_rows(validate_rules(mined_rules, held_out_df)) == [
        (["host:pills"], "host:pills", 9, 1.0)
    ]
    assert validate_rules(mined_rules, held_out_df.limit(0)).count() == 0


def tokenize_url(url):
    parts = zip(["host", "path", "query"], urlsplit(url.lower())[1:4])
    return {
        f"{name}:{word}"
        for name, part in parts
        for word in re.findall(r"[^\W\d_][^\W_]*", part)
    }


def test_job_mined_verdicts_match_brute_force(spark, large_data):
    urls = {
        row["page_id"]: row["url"] for row in read_rows(f"{large_data}/pages.parquet")
    }
    labels = read_rows(f"{large_data}/labels.parquet")
    blocked_by_doc_id = {
        row["doc_id"]: row["toxic"] == 1 or row["quality"] == 0 for row in labels
    }
    examples = {}
    fixed_verdicts = run_sql(large_data, FIXED_RULE_VERDICTS).to_pylist()
    for page in fixed_verdicts:
        doc_id_match = re.search(r"\d+", page["path"])
        label = (
            page["verdict"] == "block"
            if page["rule"]
            else doc_id_match and blocked_by_doc_id.get(int(doc_id_match[0]))
        )
        if label is not None:
            examples[urls[page["page_id"]]] = label
    held_out_urls = {url for url in examples if zlib.crc32(url.encode()) % 5 == 0}

    def passes_validation(rule):
        matched_labels = [
            examples[url] for url in held_out_urls if rule <= tokenize_url(url)
        ]
        return (
            sum(matched_labels) >= 2
            and sum(matched_labels) / len(matched_labels) >= 0.8
        )

    mined_rules = brute_force_rules(
        (tokenize_url(url), label)
        for url, label in examples.items()
        if url not in held_out_urls
    )
    valid_rules = [
        set(tokens) for tokens, *_ in mined_rules if passes_validation(set(tokens))
    ]
    assert 0 < len(valid_rules) < len(mined_rules)
    expected = []
    for page in fixed_verdicts:
        has_match = any(
            rule <= tokenize_url(urls[page["page_id"]] or "") for rule in valid_rules
        )
        expected.append(
            (
                page["page_id"],
                has_match,
                page["verdict"] or ("block" if has_match else "allow"),
            )
        )
    verdicts_df = url_verdicts(spark, large_data).select(
        "page_id", isnotnull("mined_rule"), "verdict"
    )
    assert collect_sorted_rows(verdicts_df) == sorted(expected)
