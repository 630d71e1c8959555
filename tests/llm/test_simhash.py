"""Tests for SimHash near-duplicate grouping, checked against an all-pairs comparison."""

import random
from collections import Counter
from functools import reduce
from itertools import combinations
from operator import xor

import pytest
import xxhash

from rxledger.llm.components import connected_components
from rxledger.llm.simhash import (
    CoveringCode,
    SimHashSettings,
    drop_near_duplicates,
    group_fingerprints,
    near_duplicate_groups,
)
from rxledger.runtime import records_to_dataframe
from tests.compare import rows
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, prose

NEAR_DUPLICATES = [
    (10 * group + n, f"{prose(group, 400)} {prose(n, n)}")
    for group in range(1, 6)
    for n in range(8)
]
SHORT_TEXTS = [
    (1, "A\x0bB"),
    (2, " a b "),
    (3, "É b"),
    (4, "é b"),
    (None, "a b"),
    (5, "a\xa0b"),
]
CORPUS = NEAR_DUPLICATES + EDGE_CASE_DOCUMENTS + SHORT_TEXTS


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hash_counts = Counter(xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles)
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(n for h, n in hash_counts.items() if h >> bit & 1) > len(shingles)
    )


def reference_groups(fingerprints: set[int], max_distance: int) -> dict[int, frozenset]:
    groups = {fingerprint: frozenset([fingerprint]) for fingerprint in fingerprints}
    for left, right in combinations(fingerprints, 2):
        if (
            (left ^ right) % 2**64
        ).bit_count() <= max_distance and right not in groups[left]:
            groups |= dict.fromkeys(
                groups[left] | groups[right], groups[left] | groups[right]
            )
    return groups


@pytest.fixture(scope="module")
def expected():
    doc_fingerprints = [
        (doc_id, reference_fingerprint(text)) for doc_id, text in CORPUS
    ]
    groups = reference_groups({fingerprint for _, fingerprint in doc_fingerprints}, 3)
    member_ids = {
        fingerprint: [
            doc_id for doc_id, candidate in doc_fingerprints if candidate in group
        ]
        for fingerprint, group in groups.items()
    }
    min_ids = {
        fingerprint: min(set(ids) - {None}, default=None)
        for fingerprint, ids in member_ids.items()
    }
    return [
        (
            doc_id,
            f"{fingerprint:016x}",
            min_ids[fingerprint],
            len(member_ids[fingerprint]),
        )
        for doc_id, fingerprint in doc_fingerprints
    ]


def test_fingerprints_and_groups_match_reference(spark, expected):
    assert Counter(
        map(tuple, near_duplicate_groups(documents(spark, CORPUS)).collect())
    ) == Counter(expected)
    assert (
        len({fingerprint for _, fingerprint, group_id, _ in expected if group_id == 10})
        > 1
    )


def test_deduplication_keeps_one_row_per_group(at_scale, expected):
    docs_df = documents(at_scale, CORPUS)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert Counter(row["doc_id"] for row in rows(deduplicated_df)) == Counter(
        row[0] for row in set(expected) if row[0] == row[2]
    )


@pytest.mark.parametrize("max_distance", [3, 6])
def test_splitting_skewed_anchor_buckets_preserves_groups(at_scale, max_distance):
    rng, fingerprints = random.Random(max_distance), set()
    for base in [rng.getrandbits(64) for _ in range(150)] + [
        rng.getrandbits(16) << 48 for _ in range(60)
    ]:
        flipped_bits = rng.sample(range(64), max_distance + rng.randint(0, 1))
        fingerprints |= {
            value - 2**63
            for value in (base, base ^ sum(1 << bit for bit in flipped_bits))
        }
    fingerprints_df = records_to_dataframe(
        at_scale,
        [{"fingerprint": value} for value in fingerprints],
        "fingerprint bigint",
    )
    actual = rows(
        group_fingerprints(
            fingerprints_df, SimHashSettings(max_distance=max_distance, block_size=16)
        )
    )
    groups = {
        frozenset(
            row["fingerprint"]
            for row in actual
            if row["component"] == member["component"]
        )
        for member in actual
    }
    assert groups == set(reference_groups(fingerprints, max_distance).values())


@pytest.mark.parametrize("width", [8, 16, 32])
def test_flip_masks_reach_all_codewords_within_two_bits_nearest_first(width):
    def compute_syndrome(word: int) -> int:
        return reduce(xor, (bit for bit in range(width) if word >> bit & 1), 0)

    candidate_masks = {
        1 << low | 1 << high for low in range(width) for high in range(width)
    } | {0}
    for syndrome, masks in enumerate(CoveringCode(width).flips()):
        assert sorted(masks) == sorted(
            mask for mask in candidate_masks if compute_syndrome(mask) == syndrome
        )
        assert masks[0].bit_count() == (syndrome != 0)


def test_chain_and_star_graphs_each_form_one_component(spark):
    edges = [
        *({"a": n, "b": n + 1} for n in range(60)),
        *({"a": 100 + n, "b": 100} for n in range(200)),
    ]
    labels = rows(
        connected_components(records_to_dataframe(spark, edges, "a bigint, b bigint"))
    )
    assert sorted(Counter(row["component"] for row in labels).values()) == [61, 200]
