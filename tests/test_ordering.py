"""Test that sliced windows match standard windows and distribute hot keys across partitions."""

from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, row_number, spark_partition_id

from tallyhouse.plans.ordering import (
    OrderedGroups,
    assign_ids,
    with_row_number,
    aggregate_as_of,
)
from tests.support import assert_same_rows, values

pytestmark = pytest.mark.usefixtures("fine_slices")

ORDER_COLUMNS = ["at", "id"]


@pytest.fixture(scope="module")
def rows(spark):
    """Return rows with two hot keys (one null) and many duplicate or null timestamps."""
    return spark.range(6000).selectExpr(
        "id",
        "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN NULL ELSE string(id % 500) END AS key",
        "if(id % 5 < 2, NULL, timestamp_micros(pmod(hash(id), 40))) AS at",
        "if(id % 7 = 0, NULL, bigint(hash(id) % 100)) AS value",
    )


def test_row_numbers_group_sizes_and_aggregates_match_standard_window(rows):
    groups = OrderedGroups.of(rows, ["key"], ORDER_COLUMNS)
    assert groups.is_cut is not None
    aggregates = {
        "sum": (F.sum, "value"),
        "max": (F.max, "value"),
        "min": (F.min, "value"),
    }
    result_df = (
        groups.with_position("position", "size").with_preceding(**aggregates).rows()
    )

    key_window = Window.partitionBy("key")
    preceding_window = key_window.orderBy(*ORDER_COLUMNS).rowsBetween(
        Window.unboundedPreceding, -1
    )
    expected_df = rows.withColumns(
        {
            "position": row_number().over(key_window.orderBy(*ORDER_COLUMNS)),
            "size": count("*").over(key_window),
            **{
                name: agg_func(column).over(preceding_window)
                for name, (agg_func, column) in aggregates.items()
            },
        }
    )
    assert_same_rows(result_df, expected_df)


def test_hot_key_is_distributed_even_after_repartition_by_key(rows, settings):
    settings("spark.sql.adaptive.enabled", "false")
    settings("spark.sql.shuffle.partitions", "16")
    numbered_df = with_row_number(
        rows.repartition("key"), ["key"], ORDER_COLUMNS
    ).filter("position > 0")
    partition_counts_df = numbered_df.groupBy(spark_partition_id()).agg(
        count_if(col("key") == "hot")
    )
    assert max(hot_count for _, hot_count in partition_counts_df.collect()) < 2000 / 3


@pytest.mark.parametrize("existing, first", [([], 1), ([7, 2**40], 2**40 + 1)])
def test_new_ids_start_after_max_existing_id(spark, existing, first):
    new_df = spark.range(3000).selectExpr("-id AS seq")
    existing_df = spark.createDataFrame([(value,) for value in existing], "id bigint")
    assert values(assign_ids(new_df, existing_df, "id", ["seq"]), "seq", "id") == [
        (offset - 2999, first + offset) for offset in range(3000)
    ]


def test_aggregate_as_of_includes_events_with_equal_timestamp(spark):
    rng = Random(0)
    probes = [(i, rng.choice("aaab"), rng.randint(0, 30)) for i in range(1500)]
    events = [
        (rng.choice("abc"), rng.randint(5, 30), rng.randint(1, 9)) for _ in range(200)
    ]
    result_df = aggregate_as_of(
        spark.createDataFrame(probes, "id int, key string, at int"),
        spark.createDataFrame(events, "key string, at int, value int"),
        ["key"],
        "at",
        "id",
        total=(F.sum, "value"),
    )
    assert values(result_df, "id", "total") == [
        (i, sum(value for k, t, value in events if k == key and t <= as_of) or None)
        for i, key, as_of in probes
    ]
