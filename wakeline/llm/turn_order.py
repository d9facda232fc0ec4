"""Minimum-cost repair of conversation role order, using dynamic programming with square-root checkpointing.

A valid conversation is either empty or an optional system turn followed by user/assistant turn pairs. A four-state
automaton recognizes this pattern. Each row is a *step*, which defines the transitions available from each state.
"""

from collections.abc import Sequence
from math import inf, isqrt
from typing import NamedTuple

STATES = START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"

# A row's code is its role's initial or OTHER (uppercase if its text is truncated), or REMOVED if it must be deleted.
OTHER, REMOVED = "o", "x"

_NEXT_STATE = (AFTER_USER, AFTER_USER, AFTER_ASSISTANT, AFTER_USER)


class EditCosts(NamedTuple):
    """The cost of each edit type and the penalty for keeping a truncated turn. `insert` must be positive."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1


class Transition(NamedTuple):
    """A sequence of `edits`, their total `cost`, and the resulting `state`."""

    edits: str
    cost: float
    state: int


# The cost-to-go from each state. Only relative costs matter, so each step normalizes the minimum to zero.
CostToGo = tuple[float, ...]


class Step:
    """The transitions (`moves`) available from each state, sorted lexicographically by their edits.

    States are only a few insertions apart, so the cost-to-go takes few distinct values and results are memoized.
    """

    def __init__(self, moves: Sequence[Sequence[Transition]]):
        self.moves = moves
        self._known: dict[CostToGo, tuple[CostToGo, list[Transition]]] = {}

    def back(self, next_costs: CostToGo) -> tuple[CostToGo, list[Transition]]:
        """Return the cost-to-go before this step and each state's first optimal transition, given `next_costs`."""
        if next_costs not in self._known:

            def total_cost(move: Transition) -> float:
                return move.cost + next_costs[move.state]

            best = [
                min(moves, key=total_cost, default=Transition("", inf, START))
                for moves in self.moves
            ]
            min_cost = min(map(total_cost, best))
            self._known[next_costs] = (
                tuple(
                    total_cost(m) - min_cost if min_cost < inf else inf for m in best
                ),
                best,
            )
        return self._known[next_costs]


def find_min_cost_paths(
    steps: Sequence[Step], terminal_costs: Sequence[float], entry_states: Sequence[int]
) -> dict[int, list[Transition]]:
    """Return the minimum-cost path through all steps from each feasible entry state, breaking ties lexicographically.

    `terminal_costs` gives the cost of ending in each state. The backward pass checkpoints the cost-to-go every sqrt(n)
    steps. The forward pass recomputes it one block at a time and takes the first optimal transition at each step.
    """
    block_size = isqrt(len(steps)) + 1
    costs = tuple(terminal_costs)
    checkpoints = {len(steps): costs}
    for step_index in reversed(range(len(steps))):
        costs, _ = steps[step_index].back(costs)
        if step_index % block_size == 0:
            checkpoints[step_index] = costs

    paths: dict[int, list[Transition]] = {
        state: [] for state in entry_states if costs[state] < inf
    }
    for start in range(0, len(steps), block_size):
        block_steps = steps[start : start + block_size]
        costs, best_moves_by_step = checkpoints[start + len(block_steps)], []
        for step in reversed(block_steps):
            costs, best_moves = step.back(costs)
            best_moves_by_step.append(best_moves)
        for entry_state, path in paths.items():
            for best_moves in reversed(best_moves_by_step):
                path.append(best_moves[path[-1].state if path else entry_state])
    return paths


class RepairPlanner:
    """Plans the edits for a conversation segment, encoded as a string with one code per row."""

    def __init__(self, costs: EditCosts):
        codes = f"suaSUA{OTHER}O{REMOVED}"
        self._steps = {
            code: Step([_get_transitions(code, state, costs) for state in STATES])
            for code in codes
        }
        self._endings = [INSERT * count for count in (0, 2, 1, 0)]
        self.final = [costs.insert * len(ending) for ending in self._endings]

    def plan(
        self, codes: str, entry_state: int = START, exit_state: int | None = None
    ) -> Transition:
        """Return the minimum-cost edits from `entry_state` to `exit_state` (by default, a valid conversation end)."""
        if exit_state is not None:
            return self._crossings(
                codes, _terminal_costs_for(exit_state), [entry_state]
            )[entry_state]
        edits, cost, state = self._crossings(codes, self.final, [entry_state])[
            entry_state
        ]
        return Transition(edits + self._endings[state], cost + self.final[state], state)

    def summarize(self, codes: str) -> Step:
        """Collapse a segment into one step with the best transition per state pair, sorted but with edits omitted."""
        moves_by_exit = [
            self._crossings(codes, _terminal_costs_for(state), STATES)
            for state in STATES
        ]
        moves_by_entry = (
            sorted(moves[entry] for moves in moves_by_exit if entry in moves)
            for entry in STATES
        )
        return Step(
            [[move._replace(edits="") for move in moves] for moves in moves_by_entry]
        )

    def _crossings(
        self, codes: str, terminal_costs: Sequence[float], entry_states: Sequence[int]
    ) -> dict[int, Transition]:
        paths = find_min_cost_paths(
            [self._steps[code] for code in codes], terminal_costs, entry_states
        )
        return {
            entry: Transition(
                "".join(move.edits for move in path),
                sum(move.cost for move in path),
                path[-1].state,
            )
            for entry, path in paths.items()
        }


def apply_edits(
    codes: str, entry_state: int, edits: str
) -> list[tuple[str, int | None, str | None]]:
    """Return each output turn's edit, source row index (None if inserted) and new role (None if unchanged)."""
    turns = []
    row_index = 0
    expects_assistant = entry_state == AFTER_USER
    for edit in edits:
        if edit != DELETE:
            expected_role = "assistant" if expects_assistant else "user"
            turns.append(
                (
                    edit,
                    None if edit == INSERT else row_index,
                    None if edit == KEEP else expected_role,
                )
            )
            expects_assistant ^= edit != KEEP or codes[row_index].lower() != "s"
        row_index += edit != INSERT
    return turns


def _get_transitions(code: str, state: int, costs: EditCosts) -> list[Transition]:
    """List the transitions for one row, with up to two insertions before it. A third would only revisit a state."""
    moves = []
    penalty = costs.truncated * code.isupper()
    for num_inserts in range(3):
        prefix = INSERT * num_inserts
        cost = costs.insert * num_inserts
        next_state = _NEXT_STATE[state]
        moves.append(Transition(prefix + DELETE, cost + costs.delete, state))
        if code != REMOVED:
            moves.append(
                Transition(prefix + REROLE, cost + costs.rerole + penalty, next_state)
            )
        if code.lower() == ("a" if state == AFTER_USER else "u"):
            moves.append(Transition(prefix + KEEP, cost + penalty, next_state))
        if code.lower() == "s" and state == START:
            moves.append(Transition(prefix + KEEP, cost + penalty, AFTER_SYSTEM))
        state = next_state
    return sorted(moves)


def _terminal_costs_for(exit_state: int) -> list[float]:
    return [0 if state == exit_state else inf for state in STATES]
