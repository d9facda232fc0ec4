"""Estimate how many berths a port needs by simulating its observed calls as a FIFO queue.

A call's start time depends on all earlier calls, but only through the berth release times. Calls at high-volume
ports are therefore split into blocks that are simulated in parallel, then rerun with the previous block's release
times until those converge. Every other port is processed as a single block.
"""

import heapq
import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Mapping, Sequence
from datetime import timedelta
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wakeline.functions.clock import micros_between, to_micros
from wakeline.sources.scratch import materialize

# Approximate upper bound on the number of calls per task.
CALLS_PER_BLOCK = 200_000

_BERTH_PLAN_SCHEMA = "port_id bigint, calls bigint, berths bigint, delayed_calls bigint, wait_seconds double"
_ARRIVAL_ORDER = [("arrival", "ascending"), ("user_id", "ascending")]
_SIMULATION_SCHEMA = pa.schema(
    dict.fromkeys(("port_id", "block", "berths", "delayed"), pa.int64())
    | {"seconds": pa.float64(), "busy": pa.list_(pa.int64())}
)

# (port_id, berth count)
_Trial = tuple[int, int]
_TRIALS_PER_ROUND = 6


def compute_required_berths(
    port_calls: DataFrame,
    max_wait: timedelta = timedelta(minutes=15),
    max_delayed_percent: int = 5,
) -> DataFrame:
    """Return the minimum `berths` per port such that at most `max_delayed_percent` of calls wait over `max_wait`.

    Calls are served in arrival order, with ties broken by vessel id, and occupy a berth for their observed duration.
    The result also includes the `delayed_calls` and total `wait_seconds` at that berth count.
    """
    max_wait_micros = to_micros(max_wait)

    def plan_port_berths(calls: pa.Table) -> pa.Table:
        calls = calls.sort_by(_ARRIVAL_ORDER)
        arrivals = calls["arrival"].to_numpy()
        stays = calls["stay"].to_numpy()

        def meets_delay_target(berths: int) -> bool:
            waits, _ = _replay(arrivals, stays, berths)
            return 100 * (waits > max_wait_micros).sum() <= max_delayed_percent * len(
                arrivals
            )

        # Binary search is valid: adding a berth never increases a wait, and capacity for peak occupancy means no waits.
        departed = np.searchsorted(np.sort(arrivals + stays), arrivals, "right")
        peak_occupancy = int((np.arange(1, len(arrivals) + 1) - departed).max())
        berths = bisect_left(range(peak_occupancy), True, lo=1, key=meets_delay_target)
        waits, _ = _replay(arrivals, stays, berths)
        return pa.table(
            {
                "port_id": calls["port_id"][:1],
                "calls": [len(waits)],
                "berths": [berths],
                "delayed_calls": [int((waits > max_wait_micros).sum())],
                "wait_seconds": [float((waits / 1e6).sum())],
            }
        )

    arrival = F.unix_micros("arrived_at")
    stay = micros_between("arrived_at", "departed_at")
    calls = materialize(
        port_calls.select(
            "port_id", "user_id", arrival.alias("arrival"), stay.alias("stay")
        )
    )
    large_ports = dict(
        calls.groupBy("port_id")
        .count()
        .where(F.col("count") > CALLS_PER_BLOCK)
        .collect()
    )
    plans = (
        calls.where(~F.col("port_id").isin(list(large_ports)))
        .groupBy("port_id")
        .applyInArrow(plan_port_berths, _BERTH_PLAN_SCHEMA)
    )
    if not large_ports:
        return plans
    max_delayed = {
        port_id: max_delayed_percent * count // 100
        for port_id, count in large_ports.items()
    }
    large_port_plans = _search_berth_counts(
        calls.where(F.col("port_id").isin(list(large_ports))),
        large_ports,
        max_wait_micros,
        max_delayed,
    )
    rows = [
        (port_id, large_ports[port_id], *plan)
        for port_id, plan in large_port_plans.items()
    ]
    return plans.union(calls.sparkSession.createDataFrame(rows, _BERTH_PLAN_SCHEMA))


def _search_berth_counts(
    calls: DataFrame,
    counts: Mapping[int, int],
    max_wait_micros: int,
    max_delayed: Mapping[int, int],
) -> dict[int, tuple[int, int, float]]:
    """Return (berths, delayed calls, wait seconds) per port. Each round tests several berth counts for all ports."""
    num_partitions = math.ceil(sum(counts.values()) / CALLS_PER_BLOCK)
    partitioned = calls.repartitionByRange(
        num_partitions, "port_id", "arrival", "user_id"
    )
    blocks = materialize(partitioned.withColumn("block", F.spark_partition_id()))
    blocks_by_port = defaultdict(list)
    for port_id, block_no in sorted(
        blocks.select("port_id", "block").distinct().collect()
    ):
        blocks_by_port[port_id].append(block_no)
    max_infeasible = dict.fromkeys(counts, 0)
    plans = {}

    def get_candidate_counts(port_id: int) -> Sequence[int]:
        lower_bound = max_infeasible[port_id] + 1
        if port_id not in plans:
            return [lower_bound << doublings for doublings in range(_TRIALS_PER_ROUND)]
        return range(
            lower_bound,
            plans[port_id][0],
            1 + (plans[port_id][0] - lower_bound) // _TRIALS_PER_ROUND,
        )

    while trials := [
        (port_id, berths)
        for port_id in counts
        for berths in get_candidate_counts(port_id)
    ]:
        outcomes = _simulate_trials(
            blocks, blocks_by_port, trials, max_wait_micros, max_delayed
        )
        for (port_id, berths), (delayed_calls, wait_seconds) in sorted(
            outcomes.items(), reverse=True
        ):
            if delayed_calls <= max_delayed[port_id]:
                plans[port_id] = berths, delayed_calls, wait_seconds
            else:
                max_infeasible[port_id] = max(max_infeasible[port_id], berths)
    return plans


def _simulate_trials(
    blocks: DataFrame,
    blocks_by_port: Mapping[int, list],
    trials: list[_Trial],
    max_wait_micros: int,
    max_delayed: Mapping[int, int],
) -> dict[_Trial, tuple[int, float]]:
    """Return (delayed calls, wait seconds) per trial, batching all trials into one job per iteration.

    Rerunning a block can only increase waits, so a trial stops early once it exceeds `max_delayed`.
    """
    input_states = {
        (port_id, block_no, berths): []
        for port_id, berths in trials
        for block_no in blocks_by_port[port_id]
    }
    block_results, outcomes, stale = {}, {}, dict(input_states)

    def simulate_block(calls: pa.Table) -> pa.Table:
        calls, block_key, rows = (
            calls.sort_by(_ARRIVAL_ORDER),
            (calls["port_id"][0].as_py(), calls["block"][0].as_py()),
            [],
        )
        for berths in (key[2] for key in stale if key[:2] == block_key):
            waits, busy_until = _replay(
                calls["arrival"].to_numpy(),
                calls["stay"].to_numpy(),
                berths,
                stale[*block_key, berths],
            )
            rows.append(
                (
                    *block_key,
                    berths,
                    int((waits > max_wait_micros).sum()),
                    float((waits / 1e6).sum()),
                    busy_until,
                )
            )
        return pa.Table.from_struct_array(pa.array(rows, pa.struct(_SIMULATION_SCHEMA)))

    while stale:
        stale_blocks = {block_no for _, block_no, _ in stale}
        stale_calls = blocks.where(
            F.col("block").isin(stale_blocks)
            & F.col("port_id").isin({key[0] for key in stale})
        )
        groups = stale_calls.repartition(len(stale_blocks), "block").groupBy(
            "port_id", "block"
        )
        block_results |= {
            row[:3]: row
            for row in groups.applyInArrow(
                simulate_block, from_arrow_schema(_SIMULATION_SCHEMA)
            ).collect()
        }
        stale = {}
        for port_id, berths in trials:
            keys = [(port_id, block_no, berths) for block_no in blocks_by_port[port_id]]
            delayed_calls = sum(block_results[key].delayed for key in keys)
            outcomes[port_id, berths] = delayed_calls, math.fsum(
                block_results[key].seconds for key in keys
            )
            if delayed_calls <= max_delayed[port_id]:
                new_states = {
                    next_key: block_results[prev_key].busy
                    for prev_key, next_key in pairwise(keys)
                }
                stale |= {
                    key: busy_until
                    for key, busy_until in new_states.items()
                    if busy_until != input_states[key]
                }
        input_states |= stale
    return outcomes


def _replay(
    arrivals: np.ndarray, stays: np.ndarray, berths: int, busy_until: Sequence[int] = ()
) -> tuple[np.ndarray, list[int]]:
    """Return each call's wait and the release times of the berths still occupied after the last arrival."""
    release_times = sorted(
        [*busy_until, *[int(arrivals[0])] * (berths - len(busy_until))]
    )
    waits = np.empty(len(arrivals), np.int64)
    for call_idx, (arrival, stay) in enumerate(
        zip(arrivals.tolist(), stays.tolist(), strict=True)
    ):
        start = max(arrival, release_times[0])
        heapq.heapreplace(release_times, start + stay)
        waits[call_idx] = start - arrival
    return waits, sorted(time for time in release_times if time > arrivals[-1])
