"""Tests that skew handling distributes hot keys across tasks without changing results."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from lapsewise.operators.keys import KeySet
from lapsewise.operators.retention import attribute_payments
from lapsewise.operators.skew import repeat_rows, salted_join
from lapsewise.session import create_small_dataframe
from lapsewise.sources.tables import FACT_ORDERS
from tests.building import make_df, order
from tests.comparing import assert_rows, collect_row_counts

ROW_COUNT = 600_000


@pytest.fixture(scope="module")
def session(spark):
    """Return a session with a fixed shuffle partition count so partition sizes are comparable."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    return session


def get_max_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def make_skewed_df(session):
    """Build a DataFrame where half the rows have key 0 and the rest have odd keys below 100."""
    return session.range(ROW_COUNT, numPartitions=32).selectExpr(
        "if(id % 2 = 0, 0, id % 100) AS key"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(session, how):
    skewed_df = make_skewed_df(session)
    lookup_df = create_small_dataframe(
        session, [(0, "a"), (0, "b"), (1, "c"), (2, "d")], "key long, name string"
    )
    salted_df = salted_join(skewed_df, lookup_df, ["key"], how)
    unsalted_df = skewed_df.join(lookup_df, "key", how)
    assert salted_df.columns == unsalted_df.columns
    assert collect_row_counts(
        salted_df.groupBy(unsalted_df.columns).count()
    ) == collect_row_counts(unsalted_df.groupBy(unsalted_df.columns).count())


def test_salted_join_rejects_mismatched_key_types(session):
    with pytest.raises(TypeError, match="key is both bigint and int"):
        salted_join(
            make_skewed_df(session),
            create_small_dataframe(session, [(0,)], "key int"),
            ["key"],
            "left",
        )


def test_salted_join_distributes_identical_rows_across_partitions(session):
    skewed_df = make_skewed_df(session)
    lookup_df = session.range(3).selectExpr("id AS key")
    assert get_max_partition_fraction(skewed_df.join(lookup_df, "key", "left")) > 0.5
    assert (
        get_max_partition_fraction(salted_join(skewed_df, lookup_df, ["key"], "left"))
        < 0.3
    )


def test_payment_attribution_distributes_hot_key_across_partitions(session):
    payments_df = session.range(ROW_COUNT).selectExpr(
        "string(id) AS payment_id",
        "'A' AS provider_id",
        "date_add(DATE '2025-02-10', int(id = 0)) AS payment_date",
        "1 AS total_amount",
    )
    orders = [order("in force", "A", "2025-01-01"), order("next", "A", "2025-02-11")]
    attributed_df = attribute_payments(
        payments_df, make_df(session, FACT_ORDERS, orders)
    )
    assert get_max_partition_fraction(attributed_df) < 0.3
    assert_rows(
        attributed_df.groupBy("order_id").count(),
        [("in force", ROW_COUNT - 1), ("next", 1)],
    )


def with_broadcast_limit(spark, limit):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    return session


@pytest.mark.parametrize(
    ("limit", "is_small", "most_shuffled"),
    [
        ("1MB", True, None),
        ("8KB", False, 1200),
        ("2KB", False, 5000),
        ("-1", False, 20_000),
    ],
)
def test_key_set_matches_exactly_at_any_broadcast_threshold(
    spark, limit, is_small, most_shuffled
):
    session = with_broadcast_limit(spark, limit)
    batch_rows = [(n % 2, f"key {n}") for n in range(9500, 10_500)] + [(0, "Key 1")] * 2
    table_rows = [(n % 3, f"key {n}") for n in range(10_000)] * 2
    batch_df, table_df = (
        create_small_dataframe(session, r, "n int, key string")
        for r in (batch_rows, table_rows)
    )
    common_keys = {key for _, key in batch_rows} & {key for _, key in table_rows}
    key_set = KeySet(batch_df, ["key"])
    assert key_set.is_small == is_small
    assert is_small or key_set.candidates(table_df).count() <= most_shuffled
    assert_rows(
        key_set.keep(table_df), [row for row in table_rows if row[1] in common_keys]
    )
    assert_rows(
        key_set.drop(table_df), [row for row in table_rows if row[1] not in common_keys]
    )
    assert_rows(
        key_set.absent_from(table_df),
        [row for row in batch_rows if row[1] not in common_keys],
    )


def test_broadcast_depends_on_byte_size_not_row_count(spark):
    session = with_broadcast_limit(spark, "1KB")
    assert KeySet(session.range(10), ["id"]).is_small
    assert KeySet(session.range(10_000).selectExpr("id % 10 AS id"), ["id"]).is_small
    assert not KeySet(
        session.range(1).selectExpr("repeat('x', 2000) AS id"), ["id"]
    ).is_small


def test_repeat_rows_is_exact_across_chunk_boundaries(spark):
    counts = [0, 1, 63, 64, 65, 128, 1000]
    df = create_small_dataframe(
        spark, [(count, count) for count in counts], "name int, times int"
    )
    assert collect_row_counts(repeat_rows(df, "times")) == Counter(
        {(count,): count for count in counts}
    )
