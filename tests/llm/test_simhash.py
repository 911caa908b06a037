import random

import pytest
import xxhash

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    prose,
    read_sample_records,
    table,
    make_texts_df,
)
from tests.support import LARGE_DATA_CONF, get_data_dir, rows, make_isolated_session
from tillcast.llm import jobs
from tillcast.llm.components import connected_components
from tillcast.llm.simhash import (
    split_into_segments,
    drop_near_duplicates,
    find_near_duplicates,
    find_spanning_edges,
)

ALL_BITS = 2**64 - 1


def fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_components(
    fingerprints: set[int], max_distance: int = 4
) -> list[set[int]]:
    groups: list[set[int]] = []
    for value in fingerprints:
        adjacent_groups = [
            group
            for group in groups
            if any(((value ^ v) & ALL_BITS).bit_count() <= max_distance for v in group)
        ]
        groups = [group for group in groups if group not in adjacent_groups] + [
            {value}.union(*adjacent_groups)
        ]
    return groups


def expected_rows(records: list[tuple]) -> list[tuple]:
    doc_fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in records]
    component_ids = {}
    for group in brute_force_components({value for _, value in doc_fingerprints}):
        doc_ids = [
            doc_id
            for doc_id, value in doc_fingerprints
            if value in group and doc_id is not None
        ]
        component_ids.update(dict.fromkeys(group, min(doc_ids, default=None)))
    return [(doc_id, value, component_ids[value]) for doc_id, value in doc_fingerprints]


def test_simhash_job_matches_brute_force(spark):
    records = sorted(
        (row["doc_id"], row["text"])
        for row in read_sample_records("documents", "sf0.001")
    )
    expected = [
        (doc_id, f"{value:016x}", component)
        for doc_id, value, component in expected_rows(records)
    ]
    assert any(doc_id != component for doc_id, _, component in expected)
    assert rows(jobs.simhash_groups(spark, get_data_dir("sf0.001"))) == expected


def test_handles_edge_case_rows_and_skewed_duplicate_group(spark):
    rng = random.Random(1)
    duplicate_text = prose(rng, 300)
    texts = [
        *EDGE_CASE_TEXTS,
        prose(rng, 20_000),
        *[duplicate_text] * 60,
        duplicate_text.upper(),
        f"{duplicate_text} more",
    ]
    records = [(None, duplicate_text), (0, texts[0]), *enumerate(texts)]
    result = rows(
        find_near_duplicates(
            make_texts_df(make_isolated_session(spark, LARGE_DATA_CONF), records)
        )
    )
    assert [
        (doc_id, value & ALL_BITS, component) for doc_id, value, component in result
    ] == expected_rows(records)


@pytest.mark.parametrize(
    "segments, max_distance", [(2, 4), (3, 4), (4, 4), (None, 7), (None, 0)]
)
def test_spanning_edges_match_brute_force_components_for_any_segment_count(
    spark, segments, max_distance
):
    rng, fingerprints = random.Random(2), set()
    for _ in range(30):
        value = rng.getrandbits(64)
        for _ in range(10):
            value ^= sum(
                1 << bit
                for bit in rng.sample(range(64), max_distance + rng.choice([0, 0, 1]))
            )
            fingerprints.add(value)
    fingerprints |= {value ^ rng.getrandbits(14) for _ in range(200)}
    fingerprints = {value - 2**63 for value in fingerprints}
    fingerprints_df = table(
        spark, "fingerprint long", [(value,) for value in fingerprints]
    )
    edges = find_spanning_edges(
        fingerprints_df, max_distance, segments, block_size=16
    ).collect()
    assert len(edges) <= 8 * len(fingerprints)
    groups = {value: frozenset([value]) for value in fingerprints}
    for a, b in edges:
        groups.update(dict.fromkeys(groups[a] | groups[b], groups[a] | groups[b]))
    assert set(groups.values()) == set(
        map(frozenset, brute_force_components(fingerprints, max_distance))
    )


def test_segment_radii_satisfy_pigeonhole_bound():
    for num_segments in range(2, 9):
        for max_distance in range(12):
            assert (
                sum(
                    segment.radius + 1
                    for segment in split_into_segments(num_segments, max_distance)
                )
                == max_distance + 1
            )


def test_connected_components_of_shuffled_chain_and_skewed_star_graph(spark):
    chain = random.Random(3).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *[(500, leaf) for leaf in range(100, 200)],
        (7, 7),
        (900, 900),
    ]
    result_df = connected_components(
        table(make_isolated_session(spark, LARGE_DATA_CONF), "a long, b long", edges)
    )
    assert rows(result_df) == [
        *[(node, 0) for node in range(1, 40)],
        *[(node, 100) for node in [*range(101, 200), 500]],
    ]


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    records = [
        (3, "a b c"),
        (2, "A  b c"),
        (2, "A  b c"),
        (None, "a b c"),
        (4, None),
        (5, ""),
        (6, "other"),
    ]
    expected = [(2, "A  b c"), (4, None), (6, "other")]
    assert rows(drop_near_duplicates(make_texts_df(spark, records))) == [
        (*row, *CONFLICTING_COLUMNS) for row in expected
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(make_texts_df(spark, [])).collect() == []
