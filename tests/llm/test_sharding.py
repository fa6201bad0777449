"""Tests for shard tree key distribution and rebalancing, and for the shard write/read round trip."""

from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pytest

from fleetroll.llm.shard_tree import Shard, ShardTree
from fleetroll.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import (
    collect_and_check_conflicting_columns,
    documents,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)
from tests.support.compare import assert_same_rows

KEYS = np.arange(60_000, dtype=np.uint64)
SHARDS = [
    Shard(n, f"region {n // 6}", f"rack {n // 2 % 3}", weight=1 + n % 3)
    for n in range(18)
]
ROWS = [*((n, generate_text(n % 50, 8)) for n in range(600)), *make_edge_case_rows()]


@pytest.mark.parametrize("count", [1, 3, 4, 15, 16, 17, 40, 48])
def test_adding_shard_rebalances_keys_only_to_new_shard(count):
    before = ShardTree.even(count).place(KEYS)
    after = ShardTree.even(count + 1).place(KEYS)
    assert set(after[before != after]) == {count}
    assert np.bincount(after) == pytest.approx(
        [len(KEYS) / (count + 1)] * (count + 1), rel=0.12
    )


def test_key_distribution_matches_shard_weights():
    shares = np.bincount(ShardTree(SHARDS).place(KEYS)) / len(KEYS)
    assert shares == pytest.approx([shard.weight / 36 for shard in SHARDS], rel=0.1)


def test_increasing_shard_weight_moves_keys_only_into_its_ancestor_subtrees():
    before = ShardTree(SHARDS).place(KEYS)
    after = ShardTree([replace(SHARDS[0], weight=6), *SHARDS[1:]]).place(KEYS)
    moves = set(zip(before[before != after].tolist(), after[before != after].tolist()))
    assert all(new < 6 for _, new in moves)
    assert all(new < 2 for old, new in moves if old < 6) and all(
        new == 0 for old, new in moves if old < 2
    )


def test_vacating_shard_moves_only_its_keys():
    before = ShardTree(SHARDS).place(KEYS)
    after = ShardTree(
        replace(shard, vacant=shard.number == 7) for shard in reversed(SHARDS)
    ).place(KEYS)
    assert np.array_equal(before != after, before == 7)


@pytest.mark.parametrize(
    "shards",
    [
        [],
        [SHARDS[0]] * 2,
        [replace(SHARDS[0], weight=0)],
        [replace(SHARDS[0], vacant=True)],
    ],
)
def test_rejects_invalid_trees(shards):
    with pytest.raises(ValueError):
        ShardTree(shards)


def test_written_shards_contain_every_row_in_contiguous_slots(
    spark, tmp_path, many_partitions
):
    docs = add_conflicting_columns(documents(spark, ROWS), "shard", "slot")
    written_rows = collect_and_check_conflicting_columns(
        write_shards(docs, ShardTree.even(5), str(tmp_path / "shards"))
    )
    assert_same_rows([(row.doc_id, row.text) for row in written_rows], ROWS)
    assert len(list((tmp_path / "shards").glob("shard=*"))) == 5
    slots_by_shard = defaultdict(list)
    for row in written_rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert set(
        Counter(
            doc_id for doc_id, _ in {(row.doc_id, row.shard) for row in written_rows}
        ).values()
    ) == {1}


def test_slots_are_independent_of_partitioning(spark, settings):
    def collect_assignments(num_partitions):
        settings({"spark.sql.shuffle.partitions": str(num_partitions)})
        return assign_shards(
            documents(spark, ROWS, num_partitions), ShardTree.even(3)
        ).toArrow()

    assert_same_rows(collect_assignments(1), collect_assignments(11))


def test_handles_empty_input(spark, tmp_path):
    assert (
        write_shards(documents(spark, []), ShardTree.even(40), str(tmp_path / "shards"))
        .select("shard")
        .isEmpty()
    )
