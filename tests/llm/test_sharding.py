from collections import Counter

import pytest

from ledgerlake.llm import sharding

NAMES = [f"s{i}" for i in range(7)]


def test_table_is_full_and_even():
    counts = Counter(sharding.lookup_table(NAMES, 1009))
    assert set(counts) == set(range(7))
    assert max(counts.values()) - min(counts.values()) <= 1


def test_removing_a_shard_moves_few_other_slots():
    before, after = sharding.lookup_table(NAMES, 10007), sharding.lookup_table(NAMES[:-1], 10007)
    stayed = [a == b for a, b in zip(before, after) if b != 6 and a != 6]
    assert sum(stayed) > 0.8 * len(stayed)


@pytest.mark.parametrize("names, size", [([], 11), (["a", "a"], 11), (["a"], 12), (NAMES, 5)])
def test_bad_tables_are_refused(names, size):
    with pytest.raises(ValueError):
        sharding.lookup_table(names, size)


def test_rows_keep_columns_and_follow_the_table(spark):
    df = spark.createDataFrame([(i % 500 if i else None, f"it's {i}") for i in range(1000)], "id long, text string")
    rows = sharding.assign_shards(df, ["id"], NAMES[:-1] + ["o'neil\\"], 101).collect()
    table = sharding.lookup_table(NAMES[:-1] + ["o'neil\\"], 101)
    assert len(rows) == 1000 and all((NAMES[:-1] + ["o'neil\\"])[table[r.slot]] == r.shard for r in rows)
    assert all(len({r.shard for r in rows if r.id == k}) == 1 for k in (None, 5, 250))


def test_clashing_names_and_empty_tables(spark):
    df = spark.createDataFrame([], "id long, Shard int")
    with pytest.raises(ValueError):
        sharding.assign_shards(df, ["id"], NAMES)
    assert sharding.assign_shards(df, ["id"], NAMES, shard_column="target").count() == 0
