"""Tests for SimHash clustering against a brute-force pairwise comparison of fingerprints."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
import xxhash

from lapsewise.llm import golay
from lapsewise.llm.components import connected_components
from lapsewise.llm.simhash import (
    drop_near_duplicates,
    with_components,
    with_fingerprints,
)
from lapsewise.session import create_small_dataframe
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    collect_nested_row_counts,
)


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, 1)) if words]
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(fingerprints, max_distance=3):
    """Map each fingerprint to the set of fingerprints in its connected component."""
    components = {bits: {bits} for bits in fingerprints}
    for a, b in combinations(components, 2):
        if (a ^ b).bit_count() <= max_distance and components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def test_golay_decoding_corrects_up_to_three_bit_errors():
    generator_multiples = {0}
    for shift in range(12):
        generator_multiples |= {
            word ^ 0b110001110101 << shift for word in generator_multiples
        }
    codewords = np.array(sorted(generator_multiples))
    assert min(np.bitwise_count(codewords[1:])) == 7
    for error in (0, 1, 1 << 22 | 1 << 11, 1 << 22 | 1 << 10 | 1):
        assert (golay.decode(codewords ^ error) == np.arange(4096)).all()


@pytest.mark.parametrize(
    "bits", [0, 2**64 - 1, *map(random.Random(0).getrandbits, [64] * 6)]
)
def test_fingerprints_within_hamming_distance_three_share_a_key(bits):
    masks = [
        sum(1 << bit for bit in positions)
        for n in range(4)
        for positions in combinations(range(64), n)
    ]
    base_keys, _ = golay.fingerprint_keys(np.array([to_signed_int64(bits)]))
    keys, row_indices = golay.fingerprint_keys(
        np.array([to_signed_int64(bits ^ mask) for mask in masks])
    )
    assert len(set(row_indices[np.isin(keys, base_keys)].tolist())) == len(masks)


def test_key_collisions_are_rare_for_random_fingerprints():
    keys, _ = golay.fingerprint_keys(
        np.random.default_rng(0).integers(-(2**63), 2**63, 20_000)
    )
    assert len(keys) < 60 * 20_000
    assert len(keys) - len(set(keys.tolist())) < 200


def test_fingerprints_match_bitwise_majority_of_shingle_hashes(spark):
    texts = [
        "One",
        "one  TWO",
        "a b c",
        "a b c d",
        "a a a a a b",
        generate_text(1, 500),
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    actual = collect_nested_row_counts(
        with_fingerprints(make_documents_df(spark, rows)), "doc_id", "fingerprint"
    )
    assert actual == Counter(
        (row[0], to_signed_int64(fingerprint(row[1]))) for row in rows
    )


@pytest.mark.parametrize(
    ("session", "max_bucket", "distance"),
    [("spark", 4096, 3), ("spark", 3, 3), ("cramped_spark", 4096, 2)],
    ids=["plain", "crowded buckets", "two bits"],
)
def test_components_match_brute_force(
    request, monkeypatch, session, max_bucket, distance
):
    monkeypatch.setattr("lapsewise.llm.simhash.MAX_BUCKET", max_bucket)
    rng, fingerprints = random.Random(3), [0, 0, 1 << 63, 2**64 - 1]
    for _ in range(12):
        random_walk = [rng.getrandbits(64)]
        for _ in range(20):
            flipped_bits = rng.sample(range(64), rng.choice([0, 1, 2, 3, 3, 4]))
            random_walk.append(
                rng.choice(random_walk[-3:]) ^ sum(1 << bit for bit in flipped_bits)
            )
        fingerprints += random_walk
    rng.shuffle(fingerprints)
    rows = [(doc_id, to_signed_int64(bits)) for doc_id, bits in enumerate(fingerprints)]
    df = create_small_dataframe(
        request.getfixturevalue(session), rows, "doc_id long, fingerprint long"
    )
    components = find_connected_components(fingerprints, distance)
    assert collect_nested_row_counts(
        with_components(df, distance), "doc_id", "component_id"
    ) == Counter(
        (doc_id, min(map(fingerprints.index, components[bits])))
        for doc_id, bits in enumerate(fingerprints)
    )


def test_chain_and_star_graphs_each_resolve_to_a_single_root(spark):
    chain = random.Random(1).sample(range(60), 60)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])]
    edges += [(999, leaf) for leaf in range(100, 400)]
    components_df = connected_components(
        create_small_dataframe(spark, edges, "node long, root long")
    )
    assert dict(components_df.collect()) == dict.fromkeys(
        range(1, 60), 0
    ) | dict.fromkeys([*range(101, 400), 999], 100)


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    long_text = generate_text(7, 4000)
    rows = [
        (5, f"{long_text} more"),
        (3, long_text.upper()),
        (None, long_text),
        (4, long_text),
        *make_edge_case_rows(),
    ]
    components = find_connected_components([fingerprint(row[1]) for row in rows])
    ids_by_component = defaultdict(list)
    for row in rows:
        ids_by_component[min(components[fingerprint(row[1])])] += (
            [] if row[0] is None else [row[0]]
        )
    deduplicated = drop_near_duplicates(make_documents_df(spark, rows)).collect()
    assert Counter(
        (min(components[fingerprint(row.text)]), row.doc_id) for row in deduplicated
    ) == Counter(
        (component, min(doc_ids, default=None))
        for component, doc_ids in ids_by_component.items()
    )
    assert {row.doc_id for row in deduplicated} & {3, 4, 5} == {3}


def test_rejects_unsupported_max_distance(spark):
    with pytest.raises(ValueError, match="max_distance"):
        with_components(
            create_small_dataframe(spark, [(1, 1)], "doc_id long, fingerprint long"), 4
        )
