import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from emberline.llm import queries
from emberline.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    group_by_simhash,
)
from emberline.sources.constants import create_dataframe
from tests.llm.support import (
    assert_rows_preserved,
    make_edge_case_rows,
    documents,
    many_partitions,
    generate_text,
    find_connected_components,
)
from tests.support import assert_rows, read_table_rows


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if (hashes >> np.uint64(bit) & np.uint64(1)).sum() > len(hashes) / 2
    )


def find_near_duplicate_pairs(fingerprints, max_distance=3):
    return [
        pair
        for pair in combinations(set(fingerprints), 2)
        if ((pair[0] ^ pair[1]) % 2**64).bit_count() <= max_distance
    ]


def brute_force_groups(rows):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    roots = find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints)
    )
    min_doc_ids = {}
    for (doc_id, _), fingerprint in zip(rows, fingerprints):
        if doc_id is not None:
            min_doc_ids[roots[fingerprint]] = min(
                doc_id, min_doc_ids.get(roots[fingerprint], doc_id)
            )
    return [
        (doc_id, fingerprint, min_doc_ids.get(roots[fingerprint]))
        for (doc_id, _), fingerprint in zip(rows, fingerprints)
    ]


def test_query_matches_brute_force(spark, data_dir):
    expected = brute_force_groups(
        [(row["doc_id"], row["text"]) for row in read_table_rows(data_dir, "documents")]
    )
    assert any(doc_id != component for doc_id, _, component in expected)
    assert_rows(
        queries.near_duplicates(spark, data_dir),
        [
            (doc_id, f"{fingerprint:016x}", component)
            for doc_id, fingerprint, component in expected
        ],
    )


def test_groups_edge_case_rows_and_large_near_duplicate_cluster(spark):
    original = generate_text(7, 400)
    rows = [
        *make_edge_case_rows(),
        *((100 + n, f"{original} {generate_text(n, n % 6)}") for n in range(300)),
        (None, original),
    ]
    with many_partitions(spark):
        actual = group_by_simhash(documents(rows)).collect()
    assert_rows(
        [
            (doc_id, fingerprint % 2**64, component)
            for doc_id, fingerprint, component in actual
        ],
        brute_force_groups(rows),
    )


@pytest.mark.parametrize(
    ("max_distance", "slice_size"),
    [(0, 512), (1, 512), (2, 512), (3, 512), (3, 8), (6, 8)],
)
def test_index_yields_same_components_as_brute_force(spark, max_distance, slice_size):
    rng, fingerprints = random.Random(max_distance), set()
    for distance in (max_distance, max_distance + 1):
        for positions in combinations(range(8), distance):
            base_hash = rng.getrandbits(64)
            fingerprints |= {
                base_hash,
                base_hash
                ^ sum(1 << 8 * position + rng.randrange(8) for position in positions),
            }
    fingerprints |= {base_hash ^ rng.getrandbits(24) for _ in range(300)}
    fingerprints = [value - 2**63 for value in fingerprints]
    edges_df = link_fingerprints(
        create_dataframe([(value,) for value in fingerprints], "node long"),
        max_distance,
        slice_size,
    )
    assert find_connected_components(
        fingerprints, edges_df.collect()
    ) == find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, max_distance)
    )


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    first, second, third, fourth = (generate_text(seed, 3000) for seed in range(4))
    retained_rows = [(1, first), (4, second), (None, third), (1, fourth), (7, None)]
    duplicate_rows = [
        (1, first),
        (2, first.upper()),
        (3, f"{first} more"),
        (None, second),
        (None, third),
        (8, ""),
        (9, " "),
    ]
    docs_df = documents(duplicate_rows + retained_rows)
    assert_rows_preserved(drop_near_duplicates(docs_df), docs_df, retained_rows)


def test_empty_table(spark):
    assert group_by_simhash(documents([])).isEmpty()
