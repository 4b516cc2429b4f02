"""Min-cost flow solver that assigns GPUs from a few demand classes to a few regions by successive augmenting paths."""

from collections import Counter
from collections.abc import Collection, Iterator, Mapping, Sequence
from typing import NamedTuple


class Demand(NamedTuple):
    """GPUs that currently cost ``price`` each and can move to any region in ``targets``."""

    gpus: int
    price: float
    targets: Collection[str]


class Offer(NamedTuple):
    free: int
    price: float


def _augmenting_paths(
    source: int, demands: Sequence[Demand], flows: Counter
) -> Iterator[list[tuple[int, str]]]:
    """Yield a path to each reachable region by breadth-first search of the residual graph.

    Every second edge is a reverse edge that cancels another class's flow so it can be rerouted.
    """
    paths = [[(source, region)] for region in demands[source].targets]
    visited = set(demands[source].targets)
    for path in paths:
        yield path
        for demand_index, region in (
            edge for edge, gpus in flows.items() if gpus and edge[1] == path[-1][1]
        ):
            unvisited = [
                target
                for target in demands[demand_index].targets
                if target not in visited
            ]
            visited.update(unvisited)
            paths.extend(
                [*path, (demand_index, region), (demand_index, target)]
                for target in unvisited
            )


def solve_min_cost_flow(
    demands: Sequence[Demand], offers: Mapping[str, Offer]
) -> dict[tuple[int, str], int]:
    """Return the number of GPUs to move, keyed by (demand index, region).

    A path's savings depend only on its endpoints because intermediate prices cancel out. Repeatedly augmenting along
    the path with the highest savings, until none has positive savings, minimizes total cost.
    """
    remaining_demand = [demand.gpus for demand in demands]
    remaining_supply = {region: offer.free for region, offer in offers.items()}
    flows = Counter()

    def unit_savings(path: list[tuple[int, str]]) -> float:
        return demands[path[0][0]].price - offers[path[-1][1]].price

    while True:
        paths = (
            path
            for source, gpus in enumerate(remaining_demand)
            if gpus
            for path in _augmenting_paths(source, demands, flows)
        )
        best_path = max(
            (path for path in paths if remaining_supply[path[-1][1]]),
            key=unit_savings,
            default=None,
        )
        if best_path is None or unit_savings(best_path) <= 0:
            return dict(+flows)
        (source, _), (_, sink) = best_path[0], best_path[-1]
        gpus = min(
            remaining_demand[source],
            remaining_supply[sink],
            *(flows[edge] for edge in best_path[1::2])
        )
        remaining_demand[source] -= gpus
        remaining_supply[sink] -= gpus
        for step, edge in enumerate(best_path):
            flows[edge] += -gpus if step % 2 else gpus
