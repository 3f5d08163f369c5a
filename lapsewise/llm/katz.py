"""A word n-gram language model with Good-Turing discounts and Katz backoff (Katz, 1987).

    P(w | h) = discounted(count(h w)) / total(h)    if h w was seen
             = backoff(h) * P(w | h without its first word)    otherwise

``backoff(h)`` distributes exactly the probability mass reserved by discounting over the words not
seen after ``h``. The mass reserved at the unigram level is the unknown-word probability. N-grams
are stored without pruning, partitioned by their 64-bit hash. No table is broadcast or collected.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.llm.frames import PassthroughColumns
from lapsewise.llm.packed import (
    Entries,
    Lookup,
    PackedTable,
    Rows,
    write_bucketed,
    combine_hashes,
    flat,
    gather,
    scatter,
    iter_single_rows,
    with_lookups,
)
from lapsewise.llm.text import coalesce_empty
from lapsewise.sources.paths import StoragePath

# Words never contain a space, so the start token cannot be mistaken for a word.
_START_TOKEN_HASH = xxhash.xxh3_64_intdigest(b" ") >> 1

# An n-gram is keyed by its hashes without the first word, without the last word, and without
# both, where applicable. A unigram is its own suffix.
_KEYS = ("suffix", "history", "shorter_history")

# Fixed overhead per text, so that empty texts also count towards the block size.
_BYTES_PER_TEXT = 16

_METADATA_FILE = "model.json"
_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, unigram_score double, score double"
)


@dataclass(frozen=True)
class NgramLevel:
    """The counts, backoff weights and discounts for one n-gram order.

    ``ngrams`` holds the counts and ``contexts`` holds each history's ``total`` and ``backoff``
    (unigrams have no history). ``discounts[r]`` is the discount factor for a count of ``r``, and
    the last element applies to all higher counts.
    """

    ngrams: PackedTable
    contexts: PackedTable | None
    discounts: tuple[float, ...]


@dataclass(frozen=True)
class KatzModel:
    """A fitted model: its levels from unigrams up, training token count and vocabulary size."""

    levels: tuple[NgramLevel, ...]
    tokens: int
    vocabulary: int
    unigram_total: float
    unknown_probability: float

    def save(self, path: str) -> None:
        """Save the model to a new directory. Metadata is written last as a completion marker."""
        root = StoragePath(self.levels[0].ngrams.rows.sparkSession, path)
        if root.exists():
            raise FileExistsError(f"{root} exists already.")
        for length, level in enumerate(self.levels, start=1):
            level.ngrams.save(root / f"ngrams_{length}")
            if level.contexts:
                level.contexts.save(root / f"contexts_{length}")
        metadata = vars(self) | {"levels": [level.discounts for level in self.levels]}
        (root / _METADATA_FILE).write_text(json.dumps(metadata))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> KatzModel:
        """Load a model written by :meth:`save`."""
        root, levels = StoragePath(spark, path), []
        metadata = json.loads((root / _METADATA_FILE).read_text())
        for length, discounts in enumerate(metadata.pop("levels"), start=1):
            ngrams = PackedTable.load(spark, root / f"ngrams_{length}")
            contexts = (
                PackedTable.load(spark, root / f"contexts_{length}") if levels else None
            )
            levels.append(NgramLevel(ngrams, contexts, tuple(discounts)))
        return cls(tuple(levels), **metadata)


def fit(
    docs: DataFrame, order: int = 2, max_discounted: int = 5, part_bytes: int = 8 << 20
) -> KatzModel:
    """Count every n-gram up to ``order`` in ``text``, and store the counts and backoff weights.

    Tokens are ASCII-lowercased words plus one end token per text. Histories extend back to a start
    token. Counts up to ``max_discounted`` are discounted. Each task processes the n-grams of
    ``part_bytes`` of text at a time, which bounds memory use without affecting the result.

    Null or empty text yields only the end token. Rows are not deduplicated. A history with no
    reserved mass gets a pseudocount for one unseen continuation, so no probability is zero. A model
    fitted on empty input treats every token as the unknown word, with probability 1.
    """
    if order < 1:
        raise ValueError("order must be at least 1.")
    texts = PassthroughColumns(docs, "text").rows.select("text")
    total_bytes = (
        texts.agg(F.sum(F.octet_length(coalesce_empty("text")) + 1)).first()[0] or 1
    )
    num_partitions = math.ceil(total_bytes / part_bytes)

    higher_orders = [
        _count_ngrams(texts, length, num_partitions, part_bytes)
        for length in range(2, order + 1)
    ]
    unigrams = (
        _derive_unigram_counts(higher_orders[0])
        if higher_orders
        else _count_ngrams(texts, 1, num_partitions, part_bytes)
    )
    spectrum, num_tokens = _compute_frequency_spectrum(unigrams, max_discounted)
    discounts = good_turing_discounts(spectrum, max_discounted)
    reserved_mass = sum(
        n * count * (1 - _get_discount_factors(count, discounts))
        for count, n in spectrum.items()
    )
    total, reserved_mass = map(
        float, _add_unseen_pseudocount(num_tokens, reserved_mass)
    )
    levels = [NgramLevel(unigrams, None, discounts)]
    for ngrams in higher_orders:
        discounts = good_turing_discounts(
            _compute_frequency_spectrum(ngrams, max_discounted)[0], max_discounted
        )
        levels.append(
            NgramLevel(
                ngrams,
                _compute_backoff_weights(ngrams, discounts, levels[-1], total),
                discounts,
            )
        )
    return KatzModel(
        tuple(levels), num_tokens, sum(spectrum.values()), total, reserved_mass / total
    )


def score(
    model: KatzModel,
    docs: DataFrame,
    smoothing: float = 0.1,
    part_bytes: int = 8 << 20,
    waves: int = 2,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known`` and two log10 probabilities per document.

    ``score`` comes from the Katz model. ``unigram_score`` is a baseline that adds ``smoothing`` to
    every unigram count. N-grams are looked up in ``waves`` passes: more passes use less disk but
    take longer.

    Null or empty text is scored as just the end token. Each row is scored on its full text, even if
    its id is null or duplicated. Other columns are ignored, and empty input returns no rows.
    """
    texts = PassthroughColumns(docs, "doc_id", "text").rows.select(
        F.col("doc_id").cast("long"), "text"
    )
    blocks = texts.mapInArrow(
        partial(_pack_text_blocks, part_bytes=part_bytes),
        "doc_id array<long>, length array<long>, vocabulary array<long>, word array<int>",
    )
    blocks = write_bucketed(blocks.withColumn("part", F.monotonically_increasing_id()))
    lookups = []
    for length, level in enumerate(model.levels, start=1):
        if level.contexts:
            get_history_keys = partial(_block_keys, length=length, keys=("history",))
            lookups.append(
                Lookup(level.contexts, ("total", "backoff"), get_history_keys)
            )
        get_ngram_keys = partial(_block_keys, length=length, keys=level.ngrams.keys)
        lookups.append(
            Lookup(level.ngrams, ("count",), get_ngram_keys, waves if length > 1 else 1)
        )
    discounts = [level.discounts for level in model.levels]
    total = model.unigram_total
    unknown_probability = model.unknown_probability
    smoothed_total = model.tokens + smoothing * (model.vocabulary + 1)

    def score_block(block: Rows, lookup_results: list[Entries]) -> pa.RecordBatch:
        counts = [result["count"] for result in lookup_results[::2]]
        contexts = lookup_results[1::2]

        def compute_probability(level: int) -> np.ndarray:
            discounted_counts = counts[level] * _get_discount_factors(
                counts[level], discounts[level]
            )
            if level == 0:
                return np.where(
                    discounted_counts > 0,
                    discounted_counts / total,
                    unknown_probability,
                )
            context = contexts[level - 1]
            backoff = np.where(context["total"] > 0, context["backoff"], 1.0)
            seen_probability = discounted_counts / np.maximum(context["total"], 1)
            return np.where(
                discounted_counts > 0,
                seen_probability,
                backoff * compute_probability(level - 1),
            )

        lengths = flat(block, "length")
        sum_per_doc = partial(np.add.reduceat, indices=np.cumsum(lengths) - lengths)
        return pa.record_batch(
            {
                "doc_id": pc.list_flatten(block["doc_id"]).combine_chunks(),
                "n_tokens": lengths,
                "n_known": sum_per_doc((counts[0] > 0).astype(np.int64)),
                "unigram_score": sum_per_doc(
                    np.log10((counts[0] + smoothing) / smoothed_total)
                ),
                "score": sum_per_doc(np.log10(compute_probability(len(counts) - 1))),
            }
        )

    return with_lookups(blocks, lookups, score_block, _SCORES_SCHEMA)


def good_turing_discounts(
    spectrum: Mapping[int, int], max_discounted: int
) -> tuple[float, ...]:
    """Compute the Katz discount factor for each count from the counts of counts in ``spectrum``.

    A factor falls back to 1 if the corpus is too small or repetitive to give a value in (0, 1).
    """
    factors = [1.0] * (max_discounted + 2)
    singletons = spectrum.get(1, 0)
    cutoff_mass = (max_discounted + 1) * spectrum.get(max_discounted + 1, 0)
    for count in range(1, max_discounted + 1):
        if spectrum.get(count) and singletons > cutoff_mass:
            good_turing_ratio = (
                (count + 1) * spectrum.get(count + 1, 0) / (count * spectrum[count])
            )
            factor = (good_turing_ratio * singletons - cutoff_mass) / (
                singletons - cutoff_mass
            )
            factors[count] = factor if 0 < factor < 1 else 1.0
    return tuple(factors)


def _get_discount_factors(counts, discounts: Sequence[float]):
    return np.array(discounts)[np.minimum(counts, len(discounts) - 1).astype(np.int64)]


def _add_unseen_pseudocount(total, reserved_mass):
    """Add one unseen continuation to each history that has no reserved mass."""
    return total + (reserved_mass == 0), reserved_mass + (reserved_mass == 0)


def _count_ngrams(
    texts: DataFrame, length: int, num_partitions: int, part_bytes: int
) -> PackedTable:
    keys = _KEYS[:length]

    def emit_partial_counts(batches):
        for block in _pack_text_blocks(batches, part_bytes):
            ngrams = _compute_ngram_keys(block, length)
            yield scatter(
                ngrams | {"count": np.ones_like(ngrams["suffix"])}, keys, num_partitions
            )

    schema = ", ".join(
        ["part long", *(f"{name} array<long>" for name in (*keys, "count"))]
    )
    return gather(texts.mapInArrow(emit_partial_counts, schema), keys, num_partitions)


def _derive_unigram_counts(bigrams: PackedTable) -> PackedTable:
    """Derive unigram counts without rescanning the texts, since each token ends one bigram."""
    num_partitions = bigrams.parts
    suffix_counts = bigrams.rows.select("part", "suffix", "count")

    def emit_partial_counts(batches):
        for partition in iter_single_rows(batches):
            entries = {name: flat(partition, name) for name in ("suffix", "count")}
            yield scatter(entries, ["suffix"], num_partitions)

    return gather(
        suffix_counts.mapInArrow(emit_partial_counts, suffix_counts.schema),
        ["suffix"],
        num_partitions,
    )


def _compute_frequency_spectrum(
    ngrams: PackedTable, max_discounted: int
) -> tuple[dict[int, int], int]:
    """Return the counts of counts, with all high counts in one bucket, and the total count."""
    counts = ngrams.rows.select(F.explode_outer("count").alias("count"))
    buckets = counts.groupBy(F.least("count", F.lit(max_discounted + 2)))
    rows = buckets.agg(F.count("*"), F.sum("count")).collect()
    return {count: n for count, n, _ in sorted(rows)}, sum(
        total for _, _, total in rows
    )


def _compute_backoff_weights(
    ngrams: PackedTable,
    discounts: Sequence[float],
    lower_level: NgramLevel,
    unigram_total: float,
) -> PackedTable:
    """Compute each history's total and the backoff weight that normalises its probabilities."""
    lookups = [Lookup(lower_level.ngrams, ("count",), partial(flat, name="suffix"))]
    if lower_level.contexts:
        lookups.append(
            Lookup(
                lower_level.contexts, ("total",), partial(flat, name="shorter_history")
            )
        )
    num_partitions = ngrams.parts
    lower_discounts = lower_level.discounts

    def compute_partial_masses(
        partition: Rows, lookup_results: list[Entries]
    ) -> pa.RecordBatch:
        counts = flat(partition, "count")
        lower_counts = lookup_results[0]["count"]
        lower_totals = lookup_results[-1].get("total", unigram_total)
        entries = {
            "history": flat(partition, "history"),
            "total": counts,
            "freed": counts * (1 - _get_discount_factors(counts, discounts)),
            "covered": lower_counts
            * _get_discount_factors(lower_counts, lower_discounts)
            / lower_totals,
        }
        return scatter(entries, ["history"], num_partitions)

    def compute_weights(sums: Entries) -> Entries:
        total, reserved_mass = _add_unseen_pseudocount(sums["total"], sums["freed"])
        backoff = reserved_mass / total / (1 - sums["covered"])
        return {"history": sums["history"], "total": total, "backoff": backoff}

    base_schema = "part long, history array<long>, total array<long>"
    partial_masses = with_lookups(
        ngrams.rows,
        lookups,
        compute_partial_masses,
        f"{base_schema}, freed array<double>, covered array<double>",
    )
    return gather(
        partial_masses,
        ["history"],
        num_partitions,
        compute_weights,
        f"{base_schema}, backoff array<double>",
    )


def _pack_text_blocks(
    batches: Iterable[pa.RecordBatch], part_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield one packed row for roughly every ``part_bytes`` of input, without splitting a text."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        sizes = (
            pc.binary_length(batch["text"]).fill_null(0).to_numpy() + _BYTES_PER_TEXT
        )
        while len(batch):
            num_rows = (
                np.searchsorted(np.cumsum(sizes), part_bytes - buffered_bytes) + 1
            )
            buffer.append(batch[:num_rows])
            buffered_bytes = buffered_bytes + sizes[:num_rows].sum()
            batch = batch[num_rows:]
            sizes = sizes[num_rows:]
            if buffered_bytes >= part_bytes:
                yield _encode_documents(pa.concat_batches(buffer))
                buffer, buffered_bytes = [], 0
    if buffer:
        yield _encode_documents(pa.concat_batches(buffer))


def _encode_documents(docs: pa.RecordBatch) -> pa.RecordBatch:
    """Encode texts as token counts and indices into a hashed vocabulary, keeping any ids."""
    # Appending a space before splitting gives each text one empty token, used as its end token.
    texts = pc.ascii_lower(docs["text"].fill_null("").cast(pa.string()))
    texts = pc.ascii_ltrim_whitespace(pc.binary_join_element_wise(texts, "", " "))
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    words = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    columns = {name: docs[name] for name in docs.column_names if name != "text"} | {
        "length": pc.list_value_length(tokens).cast(pa.int64()),
        "vocabulary": np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64).view(
            np.int64
        ),
        "word": encoded.indices,
    }
    arrays = [
        pa.ListArray.from_arrays([0, len(values)], values)
        for values in columns.values()
    ]
    return pa.record_batch(arrays, list(columns))


def _compute_ngram_keys(block: Rows, length: int) -> dict[str, np.ndarray]:
    """Compute the ``_KEYS`` hashes of the n-gram ending at each token in a block."""
    keys = [flat(block, "vocabulary")[flat(block, "word")]]
    lengths = flat(block, "length")
    for _ in range(length - 1):
        suffix = combine_hashes(*keys)
        history = np.roll(suffix, 1)
        history[np.cumsum(lengths) - lengths] = _START_TOKEN_HASH
        keys = [suffix, history, *keys[1:2]]
    return dict(zip(_KEYS, keys, strict=False))


def _block_keys(block: Rows, length: int, keys: Sequence[str]) -> np.ndarray:
    ngrams = _compute_ngram_keys(block, length)
    return combine_hashes(*(ngrams[key] for key in keys))
