"""Shared guests when one guest has stayed almost everywhere.  All stays are made up for the test."""

import random
from itertools import combinations

import pytest

from staylens.plans import guests


def test_guests_with_many_stays_count_in_full(spark, monkeypatch):
    monkeypatch.setattr(guests, "BLOCK", 7)
    stays = [(1, i) for i in range(60)] + [(1, 3)] + [(2, 4), (2, 9), (3, 9), (3, 4), (3, 99), (4, 5), (None, 5), (None, 6)]
    reviews = spark.createDataFrame(stays, "reviewer_id long, listing_id long")
    found = guests.guests_also_stayed(spark.range(70), reviews).where("id in (0, 4, 9, 99)").orderBy("id", "rank").collect()
    assert [tuple(r) for r in found] == [(0, i, i, 1) for i in range(1, 6)] + [
        (4, 1, 9, 3), *[(4, i + 2, i, 1) for i in range(4)], (9, 1, 4, 3), *[(9, i + 2, i, 1) for i in range(4)]
    ]


@pytest.mark.parametrize("busiest", [2, 63])
def test_busy_guests_share_what_plain_pairs_would(spark, monkeypatch, busiest):
    monkeypatch.setattr(guests, "BLOCK", 7)
    monkeypatch.setattr(guests, "BUSIEST", busiest)
    rng = random.Random(3)
    stays = {(g, i) for g in range(6) for i in rng.sample(range(90), 12 * g + 5)} | {(g, rng.randrange(100)) for g in range(10, 60) for _ in range(3)}
    shared = {}
    for g in {g for g, _ in stays}:
        for a, b in combinations(sorted(i for h, i in stays if h == g), 2):
            for pair in ((a, b), (b, a)):
                shared[pair] = shared.get(pair, 0) + 1
    expected = set()
    for i in range(100):
        best = sorted((-n, b) for (a, b), n in shared.items() if a == i)[:5]
        expected |= {(i, at, b, -n) for at, (n, b) in enumerate(best, 1)}
    found = guests.guests_also_stayed(spark.range(100), spark.createDataFrame(sorted(stays), "reviewer_id long, listing_id long"))
    assert {tuple(r) for r in found.collect()} == expected


def test_pairs_do_not_grow_with_the_square_of_a_guests_stays(spark):
    stays = spark.range(6_000).selectExpr("id % 2 reviewer_id", "id div 2 + 500 * (id % 2) listing_id")
    assert guests.shared_guests(stays, 5).count() <= 6 * 3_500
