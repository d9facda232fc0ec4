"""Test that sketch-based estimates are within their stated error bounds of the exact results."""

import math
from datetime import timedelta
from random import Random

import numpy as np
import pandas as pd
import pytest

from tests.builders import at, report
from tests.compare import to_normalized_pandas, sql_to_pandas
from wakeline.quality import queries

INPUT_FIXTURES = ["sample_dir", "odd_dir", "crowded_dir", "empty_dir"]


@pytest.fixture(scope="module")
def crowded_dir(tables) -> str:
    """Build a dataset with too many vessels for any sketch to be exact, ending with a few heavy hitters."""
    rng, start = Random(6), at("2025-01-31 12:00")
    senders = (
        [str(rng.randrange(25_000)) for _ in range(40_000)]
        + ["a"] * 8000
        + ["b"] * 520
        + ["c"] * 200
    )
    times = [start + timedelta(seconds=rng.uniform(0, 86_400)) for _ in senders]
    lags = [timedelta(seconds=rng.lognormvariate(0, 2) - 0.2) for _ in senders]
    return tables(
        position_reports=[
            report(user_id, time, time + lag)
            for user_id, time, lag in zip(senders, times, lags)
        ]
    )


def read_raw_rows(data_dir: str) -> pd.DataFrame:
    return sql_to_pandas(data_dir, "-- uses: cleaned\nFROM cleaned")


@pytest.mark.parametrize("inputs", INPUT_FIXTURES)
def test_distinct_vessels(spark, request, inputs):
    data_dir = request.getfixturevalue(inputs)
    raw_pdf = read_raw_rows(data_dir).query(
        "abs(latitude) <= 90 and abs(longitude) <= 180"
    )
    exact = {}
    for period_format in ("%Y-%m-%d", "%Y-%m", "all"):
        cells = raw_pdf.groupby(
            [
                np.floor(raw_pdf.latitude),
                np.floor(raw_pdf.longitude),
                raw_pdf.produced_at.dt.strftime(period_format),
            ]
        )
        exact |= {key: (len(cell), cell.user_id.nunique()) for key, cell in cells}

    estimates = to_normalized_pandas(queries.approx_distinct_vessels(spark, data_dir))
    assert len(estimates) == len(exact)
    for row in estimates.itertuples():
        stored_rows, vessel_count = exact[row.cell_y, row.cell_x, row.period_name]
        assert row.stored_rows == stored_rows
        assert row.vessels >= 1 and abs(row.vessels - vessel_count) <= max(
            0.05 * vessel_count, 2
        )


@pytest.mark.parametrize("inputs", INPUT_FIXTURES)
def test_lag_percentiles(spark, request, inputs):
    data_dir = request.getfixturevalue(inputs)
    raw_pdf = read_raw_rows(data_dir)
    lags_by_period = {
        name: np.sort(period.lag_ms)
        for period_format in ("%Y-%m-%d", "all")
        for name, period in raw_pdf.groupby(
            raw_pdf.consumed_at.dt.strftime(period_format)
        )
    }
    estimates = to_normalized_pandas(queries.approx_lag_quantiles(spark, data_dir))
    assert sorted(estimates.period_name) == sorted(lags_by_period)
    for row in estimates.itertuples():
        lags = lags_by_period[row.period_name]
        assert row.stored_rows == len(lags) and row.p50_ms <= row.p95_ms <= row.p99_ms
        for quantile, estimate in (
            (0.5, row.p50_ms),
            (0.95, row.p95_ms),
            (0.99, row.p99_ms),
        ):
            ranks = np.flatnonzero(lags == estimate) + 1
            assert np.abs(ranks - quantile * len(lags)).min() <= 0.002 * len(lags) + 1


@pytest.mark.parametrize("inputs", INPUT_FIXTURES)
def test_heavy_senders(spark, request, inputs):
    data_dir = request.getfixturevalue(inputs)
    raw_pdf = read_raw_rows(data_dir)
    estimates = to_normalized_pandas(queries.approx_heavy_senders(spark, data_dir))
    assert estimates.empty == raw_pdf.empty
    for yyyymm, month_pdf in raw_pdf.groupby(
        raw_pdf.produced_at.dt.year * 100 + raw_pdf.produced_at.dt.month
    ):
        counts = month_pdf.user_id.value_counts()
        heavy_hitters = estimates[estimates.yyyymm == yyyymm]
        assert (
            heavy_hitters.user_id.is_unique
            and (heavy_hitters.month_rows == len(month_pdf)).all()
        )
        assert set(counts[counts >= 0.01 * len(month_pdf)].index) <= set(
            heavy_hitters.user_id
        )
        for row in heavy_hitters.itertuples():
            assert counts[row.user_id] >= 0.005 * len(month_pdf)
            assert abs(row.estimated_rows - counts[row.user_id]) <= math.ceil(
                0.0025 * len(month_pdf)
            )
