"""Test the query plan properties that each step needs to scale to large datasets."""

import contextlib
import io
import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from lapsewise.llm import queries
from lapsewise.llm.frames import materialize_lookup


def get_query_plan(df):
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


@pytest.mark.parametrize(
    "query",
    [
        queries.quality_verdicts,
        queries.benchmark_contamination,
        queries.document_shards,
    ],
    ids=lambda query: query.__name__,
)
def test_plans_avoid_python_execution_cross_joins_and_text_shuffles(
    spark, sample_dir, monkeypatch, query
):
    plans = []
    original_write = DataFrameWriter.parquet
    original_conf = spark.conf.getAll

    def explain_and_write(writer, path):
        plans.append(get_query_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    plans.append(get_query_plan(query(spark, sample_dir)))
    assert len(plans) > 3 and spark.conf.getAll == original_conf
    for plan in plans:
        assert not re.search("Python|Pandas|Arrow|RDD|Cartesian|NestedLoop", plan)
        assert not re.search(r"\) Exchange\nInput .*\btext#", plan)


def test_lookup_is_broadcast_only_within_size_threshold(cramped_spark, monkeypatch):
    monkeypatch.setattr("lapsewise.llm.frames.BROADCAST_BYTES", 10_000)
    for length, is_broadcast in ((10, True), (2000, False)):
        names_df = cramped_spark.range(10).selectExpr(
            "id", f"repeat('x', {length}) AS name"
        )
        lookup_df = materialize_lookup(names_df, F.octet_length("name"))
        assert (
            "Broadcast"
            in get_query_plan(cramped_spark.range(100).join(lookup_df, "id"))
        ) == is_broadcast
