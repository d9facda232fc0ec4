"""Tests that replaying skewed ports' berth queues in blocks matches replaying each queue in full."""

from random import Random

import pytest

from tests.builders import at, minutes
from wakeline.analytics import berths


def test_blockwise_replay_of_skewed_ports_matches_full_replay(spark, monkeypatch):
    rng, rows = Random(15), []
    for n in range(190):
        arrival = at("2025-02-28") + minutes(10 * rng.randrange(120))
        rows.append(
            (
                1 if n < 120 else 2 if n < 130 else 3,
                str(n),
                arrival,
                arrival + minutes(rng.randint(10, 30)),
            )
        )
    port_calls_df = spark.createDataFrame(
        rows,
        "port_id long, user_id string, arrived_at timestamp, departed_at timestamp",
    )
    expected = sorted(berths.compute_required_berths(port_calls_df).collect())
    original_replay = berths._replay

    def replay_with_size_check(arrivals, *args):
        assert len(arrivals) <= 60
        return original_replay(arrivals, *args)

    monkeypatch.setattr(berths, "CALLS_PER_BLOCK", 30)
    monkeypatch.setattr(berths, "_replay", replay_with_size_check)
    assert [
        tuple(row)
        for row in sorted(berths.compute_required_berths(port_calls_df).collect())
    ] == [pytest.approx(tuple(row)) for row in expected]
