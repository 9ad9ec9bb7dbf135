"""Filter URLs with association rules mined from labelled URLs by FP-growth. Fixed rules take precedence.

Uses only built-in Spark expressions and Spark ML's FP-growth.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from functools import reduce
from itertools import count

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_except,
    array_join,
    array_remove,
    array_size,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    inline,
    lit,
    lower,
    md5,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from siftmill.llm.rows import column, expand_row_struct, text_or_empty, to_row_struct
from siftmill.operators.joins import lookup_join
from siftmill.session import materialize

RULES_SCHEMA = (
    "tokens array<string>, index_token string, n_blocked bigint, confidence double"
)
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if absent."""
    return translate(
        regexp_extract(url, _HOST_AND_PATH_PATTERN, 1),
        _ASCII_UPPERCASE,
        _ASCII_UPPERCASE.lower(),
    )


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``; empty if the URL has no ``://``."""
    return regexp_extract(url, _HOST_AND_PATH_PATTERN, 2)


def tokenize_url(url: Column) -> Column:
    """Split a URL into distinct tokens prefixed by component, such as ``host:shop``. Numeric tokens are dropped."""

    def tokenize_component(prefix: str, component: Column) -> Column:
        words = regexp_extract_all(lower(component), lit(r"\p{L}[\p{L}\p{N}]*"), 0)
        return transform(words, lambda word: concat(lit(f"{prefix}:"), word))

    query = regexp_extract(url, r"://[^?#]*\?([^#]*)", 1)
    tokens = concat(
        tokenize_component("host", extract_host(url)),
        tokenize_component("path", extract_path(url)),
        tokenize_component("query", query),
    )
    return array_distinct(tokens)


def _match_rules(baskets: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each ``basket`` to the rules whose tokens it contains, using each rule's ``index_token`` as the join key."""
    exploded = baskets.withColumn("index_token", explode("basket"))
    candidates = lookup_join(exploded, rules, "index_token", ["basket"], "inner")
    return candidates.filter(array_size(array_except("tokens", "basket")) == 0)


def _mine_fp_growth_itemsets(
    transactions: DataFrame, n_transactions: int, min_count: int
) -> DataFrame:
    """Run FP-growth to find itemsets of two or more items that occur in at least ``min_count`` transactions."""
    n_partitions = int(
        transactions.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    fp_growth = FPGrowth(
        minSupport=(min_count - 0.5) / n_transactions, numPartitions=n_partitions
    )
    itemsets = fp_growth.fit(transactions).freqItemsets.filter(array_size("items") > 1)
    return itemsets.select(array_sort("items").alias("tokens"))


def _mine_levelwise_itemsets(
    transactions: DataFrame, min_count: int, min_long_count: int, min_confidence: float
) -> Iterator[DataFrame]:
    """Yield minimal rules found in at least ``min_long_count`` long blocked transactions, one itemset size at a time.

    An itemset is extended only if it is not yet a rule and each of its tokens excludes some allowed URL. Any other
    token could be dropped from a larger rule without losing support or confidence, so that rule would not be minimal.
    """
    count_cols = ["n_blocked", "n_allowed", "n_long"]
    empty_itemset = array().cast("array<string>").alias("tokens")
    count_aggs = [F.sum(name).alias(name) for name in count_cols]
    is_rule = col("n_blocked") / (col("n_blocked") + col("n_allowed")) >= min_confidence
    subset = explode(transform("tokens", lambda token: array_remove("tokens", token)))
    candidates = materialize(
        transactions.groupBy(col("items").alias("rest"))
        .agg(*count_aggs)
        .select(empty_itemset, "*")
    )
    frontier = candidates.agg(F.sum("n_allowed").alias("n_allowed")).select(
        empty_itemset, "n_allowed"
    )
    for itemset_size in count(1):
        candidates = candidates.select(
            "*", posexplode("rest").alias("place", "token")
        ).select(
            array_append("tokens", col("token")).alias("tokens"),
            F.slice("rest", col("place") + 2, array_size("rest")).alias("rest"),
            *count_cols,
        )
        itemset_counts = candidates.groupBy("tokens").agg(*count_aggs)
        frequent = itemset_counts.filter(
            (col("n_blocked") >= min_count) & (col("n_long") >= min_long_count)
        )
        non_redundant = materialize(
            frequent.withColumn("subset", subset)
            .join(frontier.toDF("subset", "n_allowed_before"), "subset")
            .filter("n_allowed < n_allowed_before")
            .groupBy("tokens", *count_cols)
            .count()
            .filter(col("count") == itemset_size)
        )
        yield non_redundant.filter(is_rule).select("tokens")
        frontier = non_redundant.filter(~is_rule).select("tokens", "n_allowed")
        if frontier.isEmpty():
            return
        candidates = materialize(
            lookup_join(
                candidates, frontier.select("tokens"), "tokens", ["rest"], "inner"
            )
        )


def _mine_candidate_itemsets(
    blocked: DataFrame,
    allowed: DataFrame,
    min_count: int,
    min_confidence: float,
    tree_depth: int,
) -> Iterator[DataFrame]:
    """Yield itemsets of two or more items, including all minimal rules in at least ``min_count`` blocked transactions.

    The support threshold is split between transactions short enough for an FP-tree and longer ones. An itemset below
    both local thresholds cannot meet the global one (Savasere et al., 1995). If there are only a few long
    transactions, they do not need to be mined.
    """
    is_long = array_size("items") > tree_depth
    n_short, n_long = blocked.agg(count_if(~is_long), count_if(is_long)).first()
    min_long_count = min(n_long, min_count // 2) + 1
    min_short_count = min_count + 1 - min_long_count
    if n_short >= min_short_count:
        yield _mine_fp_growth_itemsets(
            blocked.filter(~is_long), n_short, min_short_count
        )
    if n_long >= min_long_count:
        transactions = blocked.withColumns(
            {"n_blocked": lit(1), "n_long": is_long.cast("int")}
        )
        transactions = transactions.unionByName(
            allowed.withColumn("n_allowed", lit(1)), allowMissingColumns=True
        ).fillna(0)
        yield from _mine_levelwise_itemsets(
            transactions, min_count, min_long_count, min_confidence
        )


def _prepare_examples(labelled: DataFrame, url: str, label: str) -> DataFrame:
    """Deduplicate labelled URLs and add a token ``basket`` and the count columns used by ``_count_aggregates``."""
    deduped = (
        labelled.select(text_or_empty(url), column(label).cast("boolean"))
        .toDF("url", "blocked")
        .dropna()
        .distinct()
    )
    urls = deduped.select(
        "url", array_sort(tokenize_url(col("url"))), col("blocked").cast("int"), lit(1)
    )
    return urls.toDF("url", "basket", "n_blocked", "n")


def _count_aggregates() -> tuple[Column, Column]:
    return F.sum("n_blocked").alias("n_blocked"), F.sum("n").alias("n")


def mine_rules(
    labelled: DataFrame,
    url: str = "url",
    label: str = "blocked",
    min_support: float = 0.001,
    min_count: int = 5,
    min_confidence: float = 0.8,
    tree_depth: int = 12,
) -> DataFrame:
    """Mine all rules of the form "a URL containing all these ``tokens`` is blocked" from a boolean ``label``.

    The blocked URLs a rule matches must number at least ``min_count`` and make up at least ``min_support`` of all
    labelled URLs, and its confidence must be at least ``min_confidence``. Supersets of other rules are dropped.
    FP-growth's cost doubles with each shared token, so URLs with more than ``tree_depth`` frequent tokens are mined
    level-wise, which does not affect the result. Duplicate rows count once, null labels are ignored, a null URL has
    no tokens, and empty input produces no rules.
    """
    urls = materialize(_prepare_examples(labelled, url, label))
    count_aggs = _count_aggregates()
    baskets = materialize(urls.groupBy("basket").agg(*count_aggs))
    n_blocked, n_labelled = (total or 0 for total in baskets.agg(*count_aggs).first())
    min_blocked = max(min_count, math.ceil(min_support * n_labelled), 1)
    if n_blocked < min_blocked:
        return baskets.select(
            inline(array().cast(f"array<struct<{RULES_SCHEMA}>>"))
        ).limit(0)

    confidence = (col("n_blocked") / col("n")).alias("confidence")
    frequent = (
        baskets.withColumn("token", explode("basket")).groupBy("token").agg(*count_aggs)
    )
    frequent = frequent.filter(col("n_blocked") >= min_blocked).select(
        "token", confidence, col("n").alias("n_urls")
    )
    frequent = materialize(frequent)
    # A token that is a rule on its own cannot be part of a longer minimal rule.
    is_rule = col("confidence") >= min_confidence

    def build_transactions(examples: DataFrame) -> DataFrame:
        postings = examples.select(md5("url").alias("digest"), "basket")
        postings = postings.select("digest", explode("basket").alias("token"))
        return (
            lookup_join(
                postings,
                frequent.filter(~is_rule).select("token"),
                "token",
                ["digest"],
                "inner",
            )
            .groupBy("digest")
            .agg(sort_array(collect_list("token")).alias("items"))
            .select("items")
        )

    blocked = materialize(build_transactions(urls.filter("n_blocked = 1")))
    allowed = build_transactions(urls.filter("n_blocked = 0"))
    itemsets = _mine_candidate_itemsets(
        blocked, allowed, min_blocked, min_confidence, tree_depth
    )
    candidates = reduce(
        DataFrame.union,
        itemsets,
        frequent.filter(is_rule).select(array("token").alias("tokens")),
    )

    # Index each rule by its rarest token to minimize the number of URLs checked against it.
    rarest_token = F.min(struct("n_urls", "token"))["token"].alias("index_token")
    indexed = (
        candidates.withColumn("token", explode("tokens"))
        .join(frequent, "token")
        .groupBy("tokens")
        .agg(rarest_token)
    )
    rule_counts = (
        _match_rules(baskets, materialize(indexed))
        .groupBy("tokens", "index_token")
        .agg(*count_aggs)
    )
    strong_rules = rule_counts.filter(
        (col("n_blocked") >= min_blocked) & (confidence >= min_confidence)
    )
    strong_rules = materialize(
        strong_rules.select("tokens", "index_token", "n_blocked", confidence)
    )
    supersets = _match_rules(
        strong_rules.select(col("tokens").alias("basket")), strong_rules
    ).filter("tokens != basket")
    return materialize(
        strong_rules.join(
            supersets.select(col("basket").alias("tokens")), "tokens", "anti"
        )
    )


def validate_rules(
    rules: DataFrame,
    held_out: DataFrame,
    url: str = "url",
    label: str = "blocked",
    min_count: int = 2,
    min_confidence: float = 0.8,
) -> DataFrame:
    """Return the ``rules`` that pass validation on held-out labelled URLs.

    With many token combinations, some reach high confidence by chance. A rule is kept if it matches at least
    ``min_count`` blocked URLs in ``held_out`` with a confidence of at least ``min_confidence``. Rows are counted as
    in ``mine_rules``. If there are none, no rules are kept.
    """
    baskets = materialize(
        _prepare_examples(held_out, url, label)
        .groupBy("basket")
        .agg(*_count_aggregates())
    )
    rule_counts = (
        _match_rules(baskets, rules.select("tokens", "index_token"))
        .groupBy("tokens")
        .agg(*_count_aggregates())
    )
    valid_rules = rule_counts.filter(
        (col("n_blocked") >= min_count)
        & (col("n_blocked") / col("n") >= min_confidence)
    )
    return materialize(rules.join(valid_rules, "tokens", "semi"))


def _match_fixed_rule(
    host: Column, path: Column, fixed_rules: Mapping[str, str]
) -> Column:
    """Return the longest matching fixed rule as a ``(rule, verdict)`` struct, breaking ties alphabetically."""
    cases = []
    for rule, verdict in sorted(
        fixed_rules.items(), key=lambda entry: (-len(entry[0]), entry[0])
    ):
        if verdict not in ("allow", "block"):
            raise ValueError(f"the verdict of {rule} must be allow or block")
        domain, slash, path_prefix = rule.partition("/")
        is_match = concat(lit("."), host).endswith(f".{domain}") & path.startswith(
            slash + path_prefix
        )
        cases.append(
            when(
                is_match, struct(lit(rule).alias("rule"), lit(verdict).alias("verdict"))
            )
        )
    return coalesce(*cases, lit(None).cast("struct<rule: string, verdict: string>"))


def fixed_verdict(url: Column, fixed_rules: Mapping[str, str]) -> Column:
    """Return the verdict of the fixed rule that ``filter_urls`` applies to ``url``, or null if none matches."""
    return _match_fixed_rule(extract_host(url), extract_path(url), fixed_rules)[
        "verdict"
    ]


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    fixed_rules: Mapping[str, str] | None = None,
    url: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` (allow or block), ``mined_rule`` and its ``confidence``.

    ``fixed_rules`` maps a host and path prefix, such as ``example.org/es/``, to a verdict. Fixed rules also match
    subdomains; the longest match is reported in ``rule`` and sets the verdict. Otherwise a URL is blocked if it
    matches any of the mined ``rules``; the top match by confidence, then support, is reported. A null URL, or one
    without ``://``, has an empty host and path and is allowed.
    """
    url_col = text_or_empty(url)
    baskets = pages.select(tokenize_url(url_col).alias("basket")).distinct()
    best_rule = F.max(
        struct("confidence", "n_blocked", array_join("tokens", " ").alias("tokens"))
    ).alias("mined")
    matched = (
        _match_rules(baskets, rules)
        .groupBy(array_join("basket", " ").alias("words"))
        .agg(best_rule)
    )
    parsed = pages.select(
        to_row_struct(pages),
        extract_host(url_col),
        extract_path(url_col),
        array_join(tokenize_url(url_col), " "),
    )
    parsed = parsed.toDF("row", "host", "path", "words").withColumn(
        "salt", xxhash64(col("row").cast("string"))
    )
    fixed_match = _match_fixed_rule(col("host"), col("path"), fixed_rules or {})
    new_columns = {
        "host": col("host"),
        "path": col("path"),
        "rule": fixed_match["rule"],
        "verdict": coalesce(
            fixed_match["verdict"],
            when(col("mined").isNull(), "allow").otherwise("block"),
        ),
        "mined_rule": col("mined.tokens"),
        "confidence": col("mined.confidence"),
    }
    return expand_row_struct(
        lookup_join(parsed, materialize(matched), "words", ["salt"]), new_columns
    )
