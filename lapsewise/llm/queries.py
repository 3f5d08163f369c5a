"""Predefined queries that run the corpus operators on a directory of Parquet tables.

Each query takes a session and the directory, reads its full input table, and returns per-record
results. Rewritten texts are returned as digests, so that two runs can be compared without storing
the corpus twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.llm import (
    chat,
    decontamination,
    katz,
    mixing,
    pii,
    quality,
    records,
    secret_scan,
    sharding,
    simhash,
    substrings,
)
from lapsewise.llm.frames import PassthroughColumns
from lapsewise.llm.text import coalesce_empty

SHARDS = 8

_MANIFEST_COLUMNS = ("size", "text_crc32", "law", "shard", "slot", "grown_shard")


def read_table(
    spark: SparkSession, data_dir: str, name: str, *columns: str
) -> DataFrame:
    """Read ``<name>.parquet``, optionally selecting only the given columns."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet").select(*columns or "*")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Pfair mixing schedule that downweights large sources, with one row per piece."""
    docs_df = read_table(spark, data_dir, "documents", "doc_id", "text", "source")
    return mixing.mix_sources(records.measure(docs_df).drop("text")).drop("record_hash")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's personal data, and the terms that disclose it."""
    return _build_span_report(
        pii.sanitise(_read_document_texts(spark, data_dir)), pii.ENTITY_KINDS
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing 50-word passages that occur in earlier documents."""
    return substrings.remove_repeated_passages(
        _read_document_texts(spark, data_dir)
    ).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every conversation from each participant's perspective, with its loss mask."""
    return chat.render_per_participant(read_table(spark, data_dir, "conversations"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a position in one of eight shards of nearly equal byte size."""
    return shard_manifest(_read_document_texts(spark, data_dir)).drop("text")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a bigram model trained on 90% of the corpus.

    Documents with a null id are scored but excluded from training, and their ``held_out`` is null.
    """
    docs_df = _read_document_texts(spark, data_dir)
    is_held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    model = katz.fit(docs_df.filter(~is_held_out))
    return katz.score(model, docs_df).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the first document in its near-duplicate cluster."""
    fingerprints_df = simhash.with_fingerprints(
        _read_document_texts(spark, data_dir)
    ).drop("text")
    hex_fingerprint = F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias(
        "fingerprint"
    )
    return simhash.with_components(fingerprints_df).select(
        "doc_id", hex_fingerprint, "component_id"
    )


def leaked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the secrets detected in each document by pattern matching and randomness tests."""
    scanned_df = secret_scan.scan_secrets(_read_document_texts(spark, data_dir))
    return _build_span_report(scanned_df, secret_scan.PATTERN_KINDS)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's statistics and whether they are typical of its language and source."""
    docs_df = read_table(
        spark, data_dir, "documents", "doc_id", "text", "lang", "source"
    )
    return quality.with_verdicts(quality.with_statistics(docs_df).drop("text")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        F.round("distance", 6).alias("distance"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, and which items they match."""
    benchmark_df = read_table(spark, data_dir, "benchmark")
    return decontamination.with_contamination(
        _read_document_texts(spark, data_dir), benchmark_df
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        "contaminated",
    )


def shard_manifest(docs_df: DataFrame) -> DataFrame:
    """Add each document's ``shard``, its ``slot`` (position within the shard), and a checksum.

    The sharding strategy (``law``) balances shards by byte size, and identical texts share a shard
    unless they would exceed its capacity. Adding a shard creates a new version of the slot map, so
    the new assignment cannot be derived from the id and ``grown_shard`` is null.
    """
    passthrough = PassthroughColumns(docs_df, "doc_id", "text")
    checksum = F.crc32(coalesce_empty("text").cast("binary"))
    measured_df = records.measure(passthrough.rows).withColumn("text_crc32", checksum)
    manifest_df = sharding.assign_shards(measured_df, SHARDS, group="text").withColumns(
        {
            "law": F.lit("bytes"),
            "slot": F.col("position"),
            "grown_shard": F.lit(None).cast("int"),
        }
    )
    return passthrough.restore(
        manifest_df, *_MANIFEST_COLUMNS, "virtual_slot", "map_version"
    )


def _read_document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents", "doc_id", "text")


def _build_span_report(scanned_df: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Return the span count for each of ``kinds``, a digest of those spans, and all spans as text."""

    def filter_spans(*selected_kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*selected_kinds))

    def format_spans(spans: Column) -> Column:
        items = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.concat_ws(",", items)

    return scanned_df.select(
        "doc_id",
        *(F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        F.sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
