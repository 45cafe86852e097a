"""Minimum-cost repair of chat role sequences using dynamic programming.

The state machine tracks the role of the last message. A valid chat has at most one system message,
at the start, followed by pairs of user and assistant messages.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from math import inf
from operator import add

START, SYSTEM, USER, ASSISTANT = STATES = ("start", "system", "user", "assistant")
VALID_TRANSITIONS = {
    START: (SYSTEM, USER),
    SYSTEM: (USER,),
    USER: (ASSISTANT,),
    ASSISTANT: (USER,),
}

# The turn index (None for an inserted empty message), the assigned role, and whether the turn is
# merged into the previous message.
RepairStep = tuple[int | None, str, bool]
# Minimum repair cost of a sequence of turns, indexed by start and end state in `STATES` order.
CostMatrix = list[list[float]]
# A path's total cost and its steps, stored as a linked list in reverse order.
_Path = tuple[int, tuple | None]


@dataclass(frozen=True)
class RepairCosts:
    """Cost of each repair operation.

    By default, relabelling a turn costs more than any other single repair but less than any two.
    Merging a turn into a message with a different role incurs both the merge and relabel costs.
    """

    merge: int = 3
    insert: int = 4
    relabel: int = 5

    def __post_init__(self) -> None:
        if min(self.merge, self.insert, self.relabel) <= 0:
            raise ValueError("every repair must cost something")


def find_min_cost_repair(
    roles: Sequence[str | None],
    costs: RepairCosts,
    before: str = START,
    after: str = ASSISTANT,
) -> list[RepairStep]:
    """Return the minimum-cost repair steps for `roles`, from state `before` to state `after`."""
    steps = []
    node = _find_min_cost_paths(roles, costs, before)[after][1]
    while node:
        step, node = node
        steps.append(step)
    return steps[::-1]


def compute_cost_matrix(roles: Sequence[str | None], costs: RepairCosts) -> CostMatrix:
    paths = (_find_min_cost_paths(roles, costs, before) for before in STATES)
    return [
        [float(best_paths.get(after, (inf,))[0]) for after in STATES]
        for best_paths in paths
    ]


def min_plus_product(crossings: Sequence[CostMatrix]) -> CostMatrix:
    """Combine the cost matrices of consecutive segments using the min-plus product."""

    def multiply(left: CostMatrix, right: CostMatrix) -> CostMatrix:
        return [[min(map(add, row, column)) for column in zip(*right)] for row in left]

    return reduce(multiply, crossings)


def cheapest_states(
    crossings: Sequence[CostMatrix], before: str, after: str
) -> list[str]:
    """Return segment boundary states on the minimum-cost path, `before` and `after` included."""
    totals, backpointers = [0 if state == before else inf for state in STATES], []
    for matrix in crossings:
        candidate_costs = [
            [sum(pair) for pair in zip(totals, column)] for column in zip(*matrix)
        ]
        totals = [min(costs) for costs in candidate_costs]
        backpointers.append([costs.index(min(costs)) for costs in candidate_costs])
    states = [STATES.index(after)]
    for predecessors in reversed(backpointers):
        states.append(predecessors[states[-1]])
    return [STATES[state_idx] for state_idx in reversed(states)]


def _find_min_cost_paths(
    roles: Sequence[str | None], costs: RepairCosts, before: str
) -> dict[str, _Path]:
    best_paths = _with_insertions({before: (0, None)}, costs)
    for turn_idx, original_role in enumerate(roles):
        next_paths: dict[str, _Path] = {}
        for state, (cost, prev_steps) in best_paths.items():
            for role in VALID_TRANSITIONS[state] + ((state,) if state != START else ()):
                step_cost = costs.merge * (role == state) + costs.relabel * (
                    role != original_role
                )
                _relax_edge(
                    next_paths,
                    cost + step_cost,
                    (turn_idx, role, role == state),
                    prev_steps,
                )
        best_paths = _with_insertions(next_paths, costs)
    return best_paths


def _with_insertions(
    best_paths: dict[str, _Path], costs: RepairCosts
) -> dict[str, _Path]:
    """Extend paths by inserting empty messages. Two insertions cover every reachable state."""
    for _ in range(2):
        for state, (cost, prev_steps) in list(best_paths.items()):
            for role in VALID_TRANSITIONS[state]:
                _relax_edge(
                    best_paths, cost + costs.insert, (None, role, False), prev_steps
                )
    return best_paths


def _relax_edge(
    best_paths: dict[str, _Path], cost: int, step: RepairStep, prev_steps: tuple | None
) -> None:
    role = step[1]
    if role not in best_paths or cost < best_paths[role][0]:
        best_paths[role] = cost, (step, prev_steps)
