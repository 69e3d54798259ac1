"""Gaps between trips equal a minute-by-minute account of made-up trips."""

import random
from datetime import datetime, timedelta

from tripyard.operators import vehicles

START = datetime(2019, 3, 30, 22)


def at(minute):
    return START + timedelta(minutes=minute)


def plain_gaps(spells):
    """(idle_from, idle_to) of one vehicle, found by checking every pair of an end and the next start."""
    found = []
    for end in {b for _, b in spells}:
        later = [a for a, _ in spells if a > end]
        if later and not any(a <= end < b or end < b and a < min(later) for a, b in spells):
            found.append((end, min(later)))
    return sorted(found)


def test_gaps_equal_brute_force(spark):
    draw = random.Random(5)
    rows, spells = [], {}
    for _ in range(900):
        vehicle, start = draw.randint(1, 12), draw.randint(0, 6000)
        length = draw.choice([0, 1, 5, 30, 200, -3, 2000 if draw.random() < 0.02 else 10])
        rows += [(vehicle, draw.choice(["green", "fhv"]), at(start), at(start + length))] * draw.choice([1, 1, 2])
        if length >= 0:
            spells.setdefault(vehicle, []).append((start, start + length))
    rows += [(None, "fhv", at(1), at(2)), (1, "fhv", at(1), None), (99, "fhv", at(1), at(2))]
    trips = spark.createDataFrame(
        rows, "vehicle_id bigint, service string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz")
    got = vehicles.shift_gaps(trips).collect()
    expected = []
    for vehicle, own in spells.items():
        shift = 1
        for end, start in plain_gaps(own):
            expected.append((vehicle, at(end), at(start), start - end, start - end >= 240, shift))
            shift += start - end >= 240
    assert sorted(map(tuple, got)) == sorted(expected) and len(expected) > 300
    assert vehicles.shift_gaps(trips.limit(0)).count() == 0
