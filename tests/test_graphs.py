"""Test connected components and shortest paths against plain Python reference results."""

import heapq
import math
from collections import Counter, defaultdict
from itertools import pairwise, product
from random import Random

import pytest

from tests.builders import at, make_fix, metres, minutes, make_port
from tests.compare import sql_to_pandas
from wakeline.analytics import queries, sea_routes
from wakeline.operators import graph


@pytest.mark.parametrize("chunk_edges", [graph.CHUNK_EDGES, 1])
def test_connected_components_of_chains_stars_and_cycles(
    spark, monkeypatch, chunk_edges
):
    monkeypatch.setattr(graph, "CHUNK_EDGES", chunk_edges)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 5)
    nodes = Random(1).sample(range(10_000), 400)
    chain = nodes[:250]
    star = nodes[250:390]
    cycle = nodes[390:399]
    singleton = nodes[399:]
    edges = [
        *pairwise(chain),
        *((star[0], leaf) for leaf in star),
        *pairwise(cycle + cycle),
        (singleton[0], singleton[0]),
    ]

    members = defaultdict(list)
    for node, component in graph.connected_components(
        session.createDataFrame(edges, "a long, b long")
    ).collect():
        members[component].append(node)
    assert sorted(map(sorted, members.values())) == sorted(
        map(sorted, (chain, star, cycle, singleton))
    )
    assert all(component in group for component, group in members.items())


def reference_routes(data_dir: str) -> dict[tuple[int, int], tuple[int, float | None]]:
    def query_cells(statement: str) -> list[tuple[int, int]]:
        positions_pdf = sql_to_pandas(data_dir, statement)
        return [
            (math.floor(y * 64), math.floor(x * 64))
            for y, x in zip(
                positions_pdf.latitude, positions_pdf.longitude, strict=True
            )
        ]

    def get_centre(cell: tuple[int, int]) -> tuple[float, float]:
        return (cell[0] + 0.5) / 64, (cell[1] + 0.5) / 64

    fix_counts = Counter(query_cells("-- uses: fixes\nFROM fixes"))
    port_cells = set(query_cells("FROM ports"))
    navigable_cells = {
        cell for cell, count in fix_counts.items() if count >= 3
    } | port_cells
    distances = {}
    frontier = sorted((0.0, cell) for cell in port_cells)
    while frontier:
        distance, cell = heapq.heappop(frontier)
        if cell not in distances:
            distances[cell] = distance
            for neighbour in navigable_cells.intersection(
                product(
                    range(cell[0] - 1, cell[0] + 2), range(cell[1] - 1, cell[1] + 2)
                )
            ):
                heapq.heappush(
                    frontier,
                    (
                        distance + metres(get_centre(cell), get_centre(neighbour)),
                        neighbour,
                    ),
                )
    return {cell: (fix_counts[cell], distances.get(cell)) for cell in navigable_cells}


def assert_routes_match_reference(spark, data_dir: str) -> None:
    rows = queries.sea_route_distances(spark, data_dir).collect()
    expected = reference_routes(data_dir)
    assert len(rows) == len(expected)
    for row in rows:
        assert (row.fixes, row.route_m) == pytest.approx(
            expected[row.cell_y, row.cell_x]
        )


@pytest.mark.parametrize("inputs", ["sample_dir", "odd_dir", "empty_dir"])
def test_sea_routes(spark, request, inputs):
    assert_routes_match_reference(spark, request.getfixturevalue(inputs))


def test_sea_routes_spanning_many_tiles(spark, tables, monkeypatch):
    monkeypatch.setattr(sea_routes, "TILE_CELLS", 6)
    rng, start = Random(2), at("2025-02-28 12:00")
    positions = [
        ((y + 0.5) / 64, (x + 0.5) / 64)
        for y, x in product(range(-9, 9), repeat=2)
        if rng.random() < 0.5
    ]
    fixes = [
        make_fix(str(n), start + minutes(minute), position)
        for n, position in enumerate(positions)
        for minute in range(3)
    ]
    assert_routes_match_reference(
        spark,
        tables(
            position_reports=fixes,
            ports=[make_port(1, positions[3]), make_port(2, (50.0, 50.0))],
        ),
    )
