import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from siftmill.operators import joins
from siftmill.operators.classes import (
    ClassCounts,
    class_balance,
    decode_classes,
    encode_classes,
    fit_class_codes,
)
from siftmill.session import create_local_df
from tests.support import physical_plan, collect_sorted_rows


@pytest.fixture
def facts(spark):
    key_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 3 = 1 THEN STRING(id % 100) END AS key"
    return spark.range(3000).selectExpr("id", key_expr)


@pytest.fixture
def table(spark):
    return create_local_df(
        spark, [("hot", 0), *((str(n), n) for n in range(50))], "key string, value int"
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_matches_unsalted_join(facts, table, configure, how):
    configure(joins.ROWS_PER_KEY_SETTING, 20)
    assert collect_sorted_rows(
        joins.salted_join(facts, table, "key", ["id"], how)
    ) == collect_sorted_rows(facts.join(table, "key", how))


def test_salted_join_spreads_hot_and_null_keys(facts, table, configure, many_slices):
    configure(joins.ROWS_PER_KEY_SETTING, 20)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    joined_df = joins.salted_join(facts, table, "key", ["id"]).withColumn(
        "task", spark_partition_id()
    )
    assert joined_df.groupBy("task").count().agg(F.max("count")).first()[0] < 750


def test_lookup_join_broadcasts_only_within_the_limit(facts, table, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    broadcast_join_df = joins.lookup_join(facts, table, "key", ["id"])
    configure(joins.BROADCAST_LIMIT_SETTING, 100)
    shuffle_join_df = joins.lookup_join(facts, table, "key", ["id"])
    assert "Broadcast" in physical_plan(broadcast_join_df)
    assert "Broadcast" not in physical_plan(shuffle_join_df)
    assert collect_sorted_rows(broadcast_join_df) == collect_sorted_rows(
        shuffle_join_df
    )


def test_match_counts(spark):
    assert tuple(
        joins.match_counts(spark.range(5), spark.range(3, 6), "id").first()
    ) == (2, 3, 1)


def test_class_codes_use_code_point_order_and_round_trip(spark):
    names = ["pie", "Éclair", None, "Tart", "pie", "apple_pie", "😀", "￮"]
    df = create_local_df(spark, enumerate(names), "id int, class_name string")
    codes = fit_class_codes(df)
    encoded_df = encode_classes(df, codes, ["id"])
    assert [code for _, _, code in collect_sorted_rows(encoded_df)] == [
        2,
        3,
        None,
        0,
        2,
        1,
        5,
        4,
    ]
    assert [
        name
        for _, _, name in collect_sorted_rows(
            decode_classes(encoded_df.drop("class_name"), codes, ["id"])
        )
    ] == names


def test_class_balance_without_positives(spark):
    labels = create_local_df(spark, [(0,), (0,), (None,), (2,)], "label int")
    assert tuple(class_balance(labels).first()) == (2, 0, None, None, 0.5, None)
    with pytest.raises(ValueError, match="both labels"):
        ClassCounts.of(labels).require_both()
