"""Semi- and anti-joins between a table and a batch's keys that minimise shuffling of the table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise.operators.skew import check_key_types, salted_join
from lapsewise.session import get_conf_bytes

# Broadcast hash table overhead per row and per value, on top of the values' string length.
_BYTES_PER_SLOT = 16

# The Bloom filter is a table of 64-bit words; each key sets four bits in one word. The false
# positive rate is about 0.5% at four keys per word, and about 40% at maximum load.
_BYTES_PER_WORD = 32
_KEYS_PER_WORD = 4
_MOST_KEYS_PER_WORD = 24


class KeySet:
    """The join keys of a batch, for matching against a potentially much larger table.

    The keys' estimated size is compared with ``spark.sql.autoBroadcastJoinThreshold``. Oversized
    keys that are mostly duplicates are deduplicated and checked again. Keys that fit are broadcast,
    so the table is never shuffled. Otherwise a salted shuffle join is used, with the rows
    prefiltered by a Bloom filter if one fits under the threshold. All strategies are exact.
    """

    def __init__(self, batch_df: DataFrame, key_cols: Sequence[str]):
        self._batch = batch_df
        self._columns = list(key_cols)
        self._keys = batch_df.select(self._columns)
        broadcast_threshold = get_conf_bytes(
            batch_df.sparkSession, "spark.sql.autoBroadcastJoinThreshold"
        )
        key_count, size_bytes = _estimate_broadcast_size(self._keys)
        if (
            size_bytes > broadcast_threshold > 0
            and 2 * _estimate_distinct_count(self._keys) < key_count
        ):
            self._keys = self._keys.distinct()
            key_count, size_bytes = _estimate_broadcast_size(self._keys)
        self.is_small = size_bytes <= broadcast_threshold
        num_words = min(
            key_count // _KEYS_PER_WORD + 1, broadcast_threshold // _BYTES_PER_WORD
        )
        use_bloom_filter = (
            not self.is_small and key_count < num_words * _MOST_KEYS_PER_WORD
        )
        self._filter_words = num_words if use_bloom_filter else 0

    def keep(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set (left semi join)."""
        return self._match(self.candidates(df), self._keys, "left_semi")

    def drop(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the set (left anti join)."""
        unmatched_df = self._match(self.candidates(df), self._keys, "left_anti")
        if self._filter_words:
            return self._probe(df, "left_anti").union(unmatched_df)
        return unmatched_df

    def absent_from(self, table_df: DataFrame) -> DataFrame:
        """Return the batch rows whose key is not in ``table_df``, reading only its key columns."""
        table_keys_df = table_df.select(self._columns)
        existing_keys_df = (
            self.keep(table_keys_df).distinct()
            if self.is_small
            else self.candidates(table_keys_df)
        )
        return self._match(self._batch, existing_keys_df, "left_anti")

    def screen(self, df: DataFrame) -> DataFrame:
        """Prefilter rows without a shuffle, keeping all matches and possibly false positives."""
        return self.keep(df) if self.is_small else self.candidates(df)

    def candidates(self, df: DataFrame) -> DataFrame:
        """Return the join candidates: rows that pass the Bloom filter, or all if there is none."""
        return self._probe(df, "left_semi") if self._filter_words else df

    def _probe(self, df: DataFrame, how: str) -> DataFrame:
        check_key_types(df, self._keys, self._columns)
        # The low 24 bits of the hash select the four bit positions; the rest select the word.
        key_hash = f"xxhash64({', '.join(self._columns)})"
        word_index = F.expr(f"pmod({key_hash} >> 24, {self._filter_words})")
        mask = F.expr(
            " | ".join(f"(1L << int(({key_hash} >> {n}) & 63))" for n in (0, 6, 12, 18))
        )
        bloom_filter_df = self._keys.groupBy(word_index.alias("_word")).agg(
            F.bit_or(mask).alias("_bits")
        )
        might_contain = (F.col("_word") == word_index) & (
            F.col("_bits").bitwiseAND(mask) == mask
        )
        return df.join(F.broadcast(bloom_filter_df), might_contain, how)

    def _match(self, df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
        if self.is_small:
            joined_df = df.join(F.broadcast(keys), self._columns, how)
        else:
            joined_df = salted_join(df, keys.distinct(), self._columns, how)
        return joined_df.select(df.columns)


def _estimate_broadcast_size(keys: DataFrame) -> tuple[int, int]:
    """Return the row count and the estimated broadcast size in bytes."""
    key_string = F.concat_ws(
        "", *(F.col(column).cast("string") for column in keys.columns)
    )
    row_bytes = F.octet_length(key_string) + _BYTES_PER_SLOT * (len(keys.columns) + 1)
    row_count, size_bytes = keys.agg(F.count("*"), F.sum(row_bytes)).first()
    return row_count, size_bytes or 0


def _estimate_distinct_count(keys: DataFrame) -> int:
    return keys.agg(F.approx_count_distinct(F.xxhash64(*keys.columns), 0.1)).first()[0]
