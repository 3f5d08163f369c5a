"""Test the built-in corpus queries and the pipeline on the sample tables."""

import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from lapsewise.llm import pii, queries, queries_sql, secret_scan
from tests.comparing import assert_matches_sql
from tests.llm.test_quality import compute_expected_text_stats
from tests.llm.test_simhash import fingerprint, find_connected_components

SQL_BY_QUERY = {
    queries.repeated_passages: queries_sql.REPEATED_PASSAGES,
    queries.benchmark_contamination: queries_sql.BENCHMARK_CONTAMINATION,
}
ENTRY_POINTS = (
    corpus_pipeline.run,
    queries.language_model_scores,
    queries.quality_verdicts,
    queries.near_duplicates,
    queries.benchmark_contamination,
    queries.personal_data,
    queries.leaked_secrets,
    queries.source_mix,
    queries.document_shards,
    queries.chat_perspectives,
)


@pytest.fixture(scope="module")
def result(spark, sample_dir):
    with ThreadPoolExecutor(6) as pool:
        futures = {
            fn: pool.submit(lambda fn=fn: fn(spark, sample_dir).collect())
            for fn in ENTRY_POINTS
        }
        yield lambda entry_point: futures[entry_point].result()


@pytest.fixture(scope="module")
def table(sample_dir):
    return lambda name: pq.read_table(f"{sample_dir}/{name}.parquet").to_pylist()


@pytest.fixture(scope="module")
def texts(table):
    return {doc["doc_id"]: doc["text"] or "" for doc in table("documents")}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, sample_dir, query):
    assert_matches_sql(query(spark, sample_dir), SQL_BY_QUERY[query], sample_dir)


@pytest.mark.parametrize(
    ("query", "find", "kinds"),
    [
        (queries.personal_data, pii.find_entities, pii.ENTITY_KINDS),
        (queries.leaked_secrets, secret_scan.find_patterns, secret_scan.PATTERN_KINDS),
    ],
    ids=["personal data", "secrets"],
)
def test_span_reports_include_all_matches_and_do_not_flag_clean_texts(
    result, texts, query, find, kinds
):
    assert sorted(row.doc_id for row in result(query)) == sorted(texts)
    for row in result(query):
        spans = find(texts[row.doc_id])
        span_strings = [":".join(map(str, span)) for span in spans]
        assert Counter({kind: row[f"n_{kind}"] for kind in kinds}) == Counter(
            s[0] for s in spans
        )
        assert row.base_sha256 == sha256(",".join(span_strings).encode()).hexdigest()
        assert set(span_strings) <= set(row.spans.split(",")) and bool(
            row.spans
        ) == bool(span_strings)


def test_language_model_trains_on_90_percent_split(result, texts):
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    token_counts = {
        doc_id: len(text.encode().split()) + 1 for doc_id, text in texts.items()
    }
    rows = result(queries.language_model_scores)
    assert {row.doc_id: row.n_tokens for row in rows} == token_counts
    assert {row.doc_id for row in rows if row.held_out} == held_out_ids
    assert {row.train_tokens for row in rows} == {
        sum(token_counts[n] for n in set(texts) - held_out_ids)
    }
    assert all(row.n_known == row.n_tokens for row in rows if not row.held_out)
    held_out_rows = [row for row in rows if row.held_out]
    assert (
        sum(row.base_score for row in held_out_rows)
        < sum(row.score for row in held_out_rows)
        < 0
    )


def test_near_duplicates_match_all_pairs_comparison(result, texts):
    rows = result(queries.near_duplicates)
    assert all(
        row.fingerprint == f"{fingerprint(texts[row.doc_id]):016x}"
        for row in rows[::10]
    )
    fingerprints = {row.doc_id: int(row.fingerprint, 16) for row in rows}
    components = find_connected_components(fingerprints.values())
    assert {row.doc_id: row.component_id for row in rows} == {
        doc_id: min(
            other_id
            for other_id in texts
            if fingerprints[other_id] in components[fingerprints[doc_id]]
        )
        for doc_id in texts
    }


def test_quality_results_agree_with_ground_truth_labels(result, texts, table):
    quality_results = {row.doc_id: row for row in result(queries.quality_verdicts)}
    assert [quality_results[n][1:6] for n in texts] == [
        compute_expected_text_stats(text)[:5] for text in texts.values()
    ]
    confusion_matrix = Counter(
        (row["quality"], quality_results[row["doc_id"]].kept) for row in table("labels")
    )
    assert confusion_matrix[1, True] > 10 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] > 3 * confusion_matrix[0, True]


def test_shard_manifest_and_source_mix_cover_documents(result, texts):
    manifest = {
        row.doc_id: (row.size, row.text_crc32)
        for row in result(queries.document_shards)
    }
    assert manifest == {
        n: (len(t.encode()) + 1, zlib.crc32(t.encode())) for n, t in texts.items()
    }
    text_shard_pairs = {
        (texts[row.doc_id], row.shard) for row in result(queries.document_shards)
    }
    assert len(text_shard_pairs) == len(set(texts.values())) < len(texts)
    turns = {segment.turn for segment in result(queries.source_mix)}
    assert turns == set(range(len(turns)))
    assert len({segment.doc_id for segment in result(queries.source_mix)}) > 0.9 * len(
        texts
    )


def test_every_speaker_of_every_conversation_has_an_example(result, table):
    speakers = {(turn["conv_id"], turn["role"]) for turn in table("conversations")}
    actual = Counter(
        (row.conv_id, row.perspective) for row in result(queries.chat_perspectives)
    )
    assert actual == Counter(speaker for speaker in speakers if speaker[1] != "system")


def test_pipeline_applies_every_stage(result, texts):
    rows = result(corpus_pipeline.run)
    high_quality_ids = {
        row.doc_id for row in result(queries.quality_verdicts) if row.kept
    }
    contaminated_ids = {
        row.doc_id
        for row in result(queries.benchmark_contamination)
        if row.contaminated
    }
    fingerprints = {
        row.doc_id: int(row.fingerprint, 16) for row in result(queries.near_duplicates)
    }
    assert (
        contaminated_ids
        and {row.doc_id for row in rows} < high_quality_ids - contaminated_ids
    )
    assert len(rows) > 0.75 * len(high_quality_ids - contaminated_ids)
    components = find_connected_components([fingerprints[row.doc_id] for row in rows])
    assert [len(component) for component in components.values()] == [1] * len(rows)
    assert all(row.text == texts[row.doc_id] for row in rows)
    shard_counts = Counter(row.shard for row in rows)
    assert {(row.shard, row.slot) for row in rows} == {
        (shard, slot) for shard in range(8) for slot in range(shard_counts[shard])
    }
