"""An ordered decision diagram over pass/fail variables, with counts stored on its nodes.

Each level tests one variable, and identical sub-diagrams share a node. Adjacent levels can be
swapped without modifying any other level (Rudell, 1993), so all variable orderings can be
enumerated at the cost of one swap each.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from operator import add

Weight = tuple[int, ...]


@dataclass(eq=False, slots=True)
class Node:
    """A node whose `weight` sums the counts over all paths below it. Leaves have no children."""

    weight: Weight
    passing: Node | None = None
    failing: Node | None = None


class DecisionDiagram:
    """A diagram of `counts` per observed bitmask, where bit v is set if variable v fails.

    Attributes:
        order: The variable tested at each level, from the root down.
        levels: The nodes at each level.
    """

    def __init__(self, counts: Mapping[int, Weight], num_variables: int) -> None:
        self.order = list(range(num_variables))
        self.levels: list[list[Node]] = []
        zero_weight = (0,) * len(next(iter(counts.values())))
        leaves = {weight: Node(weight) for weight in (zero_weight, *counts.values())}
        # Map each outcome of the levels above to its node. None stands for any unobserved outcome.
        node_by_mask = {None: leaves[zero_weight]} | {
            mask: leaves[weight] for mask, weight in counts.items()
        }
        for variable in reversed(self.order):
            bit, unique_table, zero_node = 1 << variable, {}, node_by_mask.pop(None)
            node_by_mask = {None: _shared(unique_table, zero_node, zero_node)} | {
                prefix: _shared(
                    unique_table,
                    node_by_mask.get(prefix, zero_node),
                    node_by_mask.get(prefix | bit, zero_node),
                )
                for prefix in {mask & ~bit for mask in node_by_mask}
            }
            self.levels.insert(0, list(unique_table.values()))
        self._root = node_by_mask[0]

    def swap(self, level: int) -> None:
        """Swap the variables at `level` and `level + 1`, preserving each upper node's function."""
        unique_table = {}
        for node in self.levels[level]:
            pass_child = node.passing
            fail_child = node.failing
            node.passing = _shared(unique_table, pass_child.passing, fail_child.passing)
            node.failing = _shared(unique_table, pass_child.failing, fail_child.failing)
        self.levels[level + 1] = list(unique_table.values())
        self.order[level], self.order[level + 1] = (
            self.order[level + 1],
            self.order[level],
        )

    def all_pass_path(self) -> Iterator[tuple[int, Weight, Weight]]:
        """Yield (variable, passing weight, failing weight) at each level of the all-pass path."""
        node = self._root
        for variable in self.order:
            yield variable, node.passing.weight, node.failing.weight
            node = node.passing


def generate_adjacent_swaps(size: int) -> Iterator[int]:
    """Yield the adjacent swaps that visit every permutation of `size` elements exactly once.

    Uses the Steinhaus-Johnson-Trotter algorithm: the last element sweeps back and forth, and the
    remaining elements advance by one swap between sweeps.
    """
    if size < 2:
        return
    sweep = range(size - 2, -1, -1)
    yield from sweep
    for sweep_index, level in enumerate(generate_adjacent_swaps(size - 1)):
        yield level + 1 - sweep_index % 2
        sweep = sweep[::-1]
        yield from sweep


def _shared(
    unique_table: dict[tuple[Node, Node], Node], passing: Node, failing: Node
) -> Node:
    if (passing, failing) not in unique_table:
        weight = tuple(map(add, passing.weight, failing.weight))
        unique_table[passing, failing] = Node(weight, passing, failing)
    return unique_table[passing, failing]
