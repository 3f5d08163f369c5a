"""Test every operator and stage on empty input and on edge-case rows with conflicting column names."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lapsewise.llm import (
    decontamination,
    katz,
    mixing,
    pii,
    quality,
    secret_scan,
    sharding,
    simhash,
)
from lapsewise.llm.queries import read_table
from lapsewise.llm.records import measure
from lapsewise.llm.substrings import remove_repeated_passages
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    collect_nested_row_counts,
)

# The operators' intermediate and output column names, plus names that need quoting.
CONFLICTING_COLUMNS = (
    "size Size2 record_hash cell lane name start turn shard slot n_words Words x0 kept distance "
    "fingerprint root first document copy token result spans entities digest row_hash cuts count "
    "served group_hash spread passenger_1 a.b `q`"
).split()

OPERATORS = {
    "mix": lambda docs, _: mixing.mix_sources(measure(docs)),
    "sanitise": lambda docs, _: pii.sanitise(docs),
    "remove_repeated_passages": lambda docs, _: remove_repeated_passages(docs),
    "assign_shards": lambda docs, _: sharding.assign_shards(measure(docs), 3),
    "score": lambda docs, _: katz.score(katz.fit(docs), docs),
    "with_components": lambda docs, _: simhash.with_components(
        simhash.with_fingerprints(docs)
    ),
    "scan_secrets": lambda docs, _: secret_scan.scan_secrets(docs),
    "with_verdicts": lambda docs, _: quality.with_verdicts(
        quality.with_statistics(docs)
    ),
    "with_contamination": decontamination.with_contamination,
}
STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def tables(spark):
    edge_case_df = make_documents_df(spark, make_edge_case_rows()).select(
        "*", *(F.lit(n).alias(n) for n in CONFLICTING_COLUMNS)
    )
    return {"odd": edge_case_df, "empty": make_documents_df(spark, [])}


@pytest.fixture(scope="module")
def results(spark, sample_dir, tables):
    """Run each operator and stage on each table concurrently; yield futures of (columns, row counts)."""

    def run_case(name, table_name):
        if name in STAGES:
            result_df = STAGES[name](spark, tables[table_name], sample_dir)
        else:
            result_df = OPERATORS[name](
                tables[table_name], read_table(spark, sample_dir, "benchmark")
            )
        return result_df.columns, collect_nested_row_counts(result_df)

    with ThreadPoolExecutor(6) as pool:
        cases = [
            (name, table_name)
            for name in (*OPERATORS, *STAGES)
            for table_name in tables
        ]
        yield {case: pool.submit(run_case, *case) for case in cases}


@pytest.mark.parametrize("name", [*OPERATORS, *STAGES])
def test_empty_table_returns_no_rows(results, name):
    assert not results[name, "empty"].result()[1]


@pytest.mark.parametrize("name", [*OPERATORS, "sharding"])
def test_conflicting_columns_are_preserved_or_replaced_but_never_duplicated(
    results, name
):
    columns, rows = results[name, "odd"].result()
    assert len({column.lower() for column in columns}) == len(columns)
    assert name == "mix" or rows.total() == len(make_edge_case_rows())
    if name != "score":
        assert set(CONFLICTING_COLUMNS) <= set(columns)
        for passthrough_column in (
            "cell",
            "Words",
            "root",
            "document",
            "result",
            "passenger_1",
            "a.b",
            "`q`",
        ):
            assert {row[columns.index(passthrough_column)] for row in rows} == {
                passthrough_column
            }


@pytest.mark.parametrize("name", list(STAGES)[:-1])
def test_filter_stage_returns_subset_of_input_rows(results, tables, name):
    columns, rows = results[name, "odd"].result()
    assert columns == tables["odd"].columns
    assert rows and rows <= collect_nested_row_counts(tables["odd"])
