"""Test SimHash grouping against a brute-force pairwise comparison of reference fingerprints."""

import random
from collections import Counter

import pytest
from xxhash import xxh64_intdigest

from tests.comparing import assert_same_rows, collect_sorted_tuples
from tests.llm.corpora import (
    create_df,
    ascii_lower,
    edge_case_documents,
    random_text,
    split_words,
)
from tripmill.llm.simhash import SimHashGroups, find_near_duplicate_edges


def reference_simhash(text: str | None) -> int:
    words = split_words(ascii_lower(text))
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(nodes, edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return components


def components_within_distance(
    fingerprints: set[int], distance: int
) -> dict[int, frozenset]:
    return reference_components(
        fingerprints,
        (
            (a, b)
            for a in fingerprints
            for b in fingerprints
            if (a ^ b).bit_count() <= distance
        ),
    )


def make_corpus() -> list[tuple]:
    """Build chains of texts that each differ from the previous by one word, plus case and whitespace variants."""
    rows = []
    for chain in range(6):
        words = random_text(chain, 250).split()
        for step in range(15):
            words[step * 7] = f"edit{step}"
            rows.append((len(rows) * 37 % 101, " ".join(words)))
    return [
        *rows,
        (500, rows[0][1].upper()),
        (501, rows[0][1].replace(" ", "\n")),
        *edge_case_documents(),
    ]


@pytest.fixture(scope="module")
def groups(spark) -> SimHashGroups:
    return SimHashGroups(create_df(spark, make_corpus()))


@pytest.fixture(scope="module")
def expected() -> list[tuple]:
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in make_corpus()]
    components = components_within_distance(
        {fingerprint for _, fingerprint in fingerprints}, 3
    )

    def get_min_doc_id(fingerprint: int) -> int | None:
        return min(
            (
                i
                for i, other in fingerprints
                if other in components[fingerprint] and i is not None
            ),
            default=None,
        )

    assert any((a ^ b).bit_count() > 3 for a in components for b in components[a])
    return [
        (doc_id, fingerprint, get_min_doc_id(fingerprint), components[fingerprint])
        for doc_id, fingerprint in fingerprints
    ]


def test_components_match_brute_force(groups, expected):
    actual = [
        (doc_id, signed_fingerprint % 2**64, min_id)
        for doc_id, signed_fingerprint, min_id in collect_sorted_tuples(
            groups.components()
        )
    ]
    assert_same_rows(actual, [row[:3] for row in expected])


def test_keeps_exactly_one_row_per_group(spark, groups, expected):
    deduplicated_df = groups.survivors()
    assert deduplicated_df.columns == create_df(spark, []).columns
    min_ids = {component: min_id for _, _, min_id, component in expected}
    assert Counter(
        doc_id for (doc_id,) in collect_sorted_tuples(deduplicated_df, "doc_id")
    ) == Counter(min_ids.values())


@pytest.mark.parametrize(
    "distance, search",
    [
        (3, {"points_per_block": 8}),
        (2, {"segment_bits": 8, "fixed_groups": 1}),
        (5, {"segment_bits": 4}),
        (0, {}),
    ],
)
def test_skewed_buckets_preserve_connectivity_with_few_edges(spark, distance, search):
    rng = random.Random(distance)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(40))]
    fingerprints = {
        c ^ sum(1 << b for b in rng.sample(range(64), n))
        for c in centres
        for n in range(8)
    }
    fingerprints |= {centres[2] ^ rng.getrandbits(10) << 54 for _ in range(400)}
    signed_df = create_df(
        spark, [((fp + 2**63) % 2**64 - 2**63,) for fp in fingerprints], "value long"
    )
    edges = collect_sorted_tuples(
        find_near_duplicate_edges(
            signed_df.selectExpr("value AS fingerprint"), distance, **search
        )
    )
    assert reference_components(
        fingerprints, ((a % 2**64, b % 2**64) for a, b in edges)
    ) == components_within_distance(fingerprints, distance)
    assert "points_per_block" in search or len(set(edges)) < 10 * len(fingerprints)
