"""From raw documents to training shards: filter, deduplicate, decontaminate, mix and shard.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All but the last return a subset of the input rows with the schema unchanged, regardless of column
names. Every stage returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lapsewise.llm import decontamination, mixing, quality, records, simhash
from lapsewise.llm.frames import PassthroughColumns, materialize
from lapsewise.llm.queries import read_table, shard_manifest


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and outliers within each language and source.

    A null language or source forms its own group. Duplicate rows are kept or dropped together.
    """
    return quality.drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each cluster of near-duplicates.

    Identical rows count as duplicates, as do all null and blank texts.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop every row whose text shares a word-level 10-gram with a benchmark item.

    Null and empty texts are kept. Null or duplicate ids do not affect the result.
    """
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources by keeping only the documents that start within the Pfair mix.

    No rows are added and no text is truncated. A null source is treated as its own source, a null
    text counts as one byte, and duplicate rows are counted separately.
    """
    passthrough = PassthroughColumns(docs, "doc_id", "text", "source")
    return passthrough.restore(
        mixing.select_mixed_records(records.measure(passthrough.rows))
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every row, even with duplicates or nulls, a unique position in one of eight shards.

    Shards are balanced by byte size. The position columns overwrite any columns of the same name.
    """
    return shard_manifest(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
