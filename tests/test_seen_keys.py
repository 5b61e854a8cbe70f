"""The index of stored keys, against a plain set of keys."""

from __future__ import annotations

import random

from lodgeflow.sources import seen_keys


def test_first_load_of_a_key_wins(spark, tmp_path):
    index, pick = str(tmp_path), random.Random(5)
    loads = [[pick.choice([None, f"booking-{pick.randrange(900)}"]) if pick.random() < 0.1 else f"booking-{pick.randrange(900)}" for _ in range(300)] for _ in range(3)]
    loads.insert(1, [])
    tables = [spark.createDataFrame([(k, i) for i, k in enumerate(load)], "id string, load_id int") for load in loads]

    def run(number):
        new = seen_keys.unseen(tables[number], "id", number, index, buckets=8)
        found = sorted(map(str, new.collect()))
        seen_keys.remember(new, "id", number, index, buckets=8)
        return found

    first, known = [], set()
    for number, load in enumerate(loads):
        first.append(run(number))
        assert first[-1] == sorted(str(r) for r in tables[number].collect() if r.id not in known)
        known |= set(load) - {None}
    assert run(2) == first[2] and run(3) == first[3]  # repeated loads find the same rows new


def test_only_buckets_that_may_hold_a_key_are_opened(spark, tmp_path):
    index = str(tmp_path)
    ids = lambda first, last: spark.range(first, last).selectExpr("concat('booking-', id) as id")
    assert seen_keys.candidate_buckets(ids(0, 10), "id", 0, index) == []
    seen_keys.remember(ids(0, 5000), "id", 0, index)
    assert seen_keys.candidate_buckets(ids(5000, 10000), "id", 1, index) == []
    mixed = ids(4998, 10000)
    opened = seen_keys.candidate_buckets(mixed, "id", 1, index)
    assert 1 <= len(opened) <= 2
    new = seen_keys.unseen(mixed, "id", 1, index)
    assert new.count() == 5000
    plan = new._jdf.queryExecution().toString()
    assert "PartitionFilters" in plan and all(str(b) in plan.split("PartitionFilters: [")[1].split("\n")[0] for b in opened)
