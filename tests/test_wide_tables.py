import pytest

from siftmill import session
from siftmill.operators import dedupe
from siftmill.plans.policies.table import read_policies
from siftmill.sources.schemas import POLICIES
from tests.support import collect_sorted_rows

HUGE_METHOD_LIMIT_KEY = "spark.sql.codegen.hugeMethodLimit"


def test_deduplication_sorts_only_policies_with_duplicate_ids(
    spark, tmp_path, monkeypatch
):
    column_exprs = (
        f"CAST(id % 3 - 1 AS {field.dataType.simpleString()}) AS {field.name}"
        for field in POLICIES.schema[1:]
    )
    policies_df = (
        spark.range(50)
        .union(spark.range(4))
        .union(spark.range(2))
        .selectExpr("id", *column_exprs)
    )
    policies_df.write.parquet(f"{tmp_path}/policies.parquet")
    expected = collect_sorted_rows(read_policies(spark, str(tmp_path), reused=False)[0])
    original_top_rows = dedupe.top_rows
    row_counts = []
    monkeypatch.setattr(
        dedupe,
        "top_rows",
        lambda df, *args, **kwargs: row_counts.append(df.count())
        or original_top_rows(df, *args, **kwargs),
    )
    assert (
        collect_sorted_rows(read_policies(spark, str(tmp_path))[0]) == expected
        and len(expected) == 50
    )
    assert row_counts == [10]


@pytest.mark.parametrize("limit", [1, 2**20])
def test_deduplication_handles_null_keys_above_and_below_broadcast_limit(
    spark, configure, limit
):
    configure("spark.siftmill.broadcastLimitBytes", limit)
    df = spark.range(30).selectExpr("nullif(id % 20, 3) AS id", "id % 20 AS value")
    deduplicated_rows = dedupe.drop_copies_in_place(df, "id").sort("value").collect()
    assert deduplicated_rows == [(None if n == 3 else n, n) for n in range(20)]


def test_overlapping_short_methods_contexts_restore_huge_method_limit(spark):
    original_limit = spark.conf.get(HUGE_METHOD_LIMIT_KEY)
    first_context = session.short_methods(spark)
    second_context = session.short_methods(spark)
    first_context.__enter__()
    with second_context:
        first_context.__exit__(None, None, None)
        assert spark.conf.get(HUGE_METHOD_LIMIT_KEY) == "8000"
    assert spark.conf.get(HUGE_METHOD_LIMIT_KEY) == original_limit
