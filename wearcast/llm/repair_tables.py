"""Minimum-cost repair of a conversation's role order, using Four Russians lookup tables.

A valid conversation is either empty, or an optional system turn followed by user/assistant pairs.
This defines a four-state automaton, and a cost vector holds the remaining cost from each state.
After normalizing by the minimum entry, only finitely many vectors occur. The transition for every
vector and every short block of turns is precomputed, so a conversation takes one lookup per block.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from functools import reduce
from itertools import batched
from typing import NamedTuple

import numpy as np

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)

# A turn's symbol is its role's index in INITIALS (or OTHER_ROLE), plus TRUNCATED if truncated.
INITIALS = "sua"
OTHER_ROLE = 3
TRUNCATED = 4
UNUSABLE = 8
PADDING = 9
N_SYMBOLS = 10

# Id of the cost vector after a conversation's last turn.
AT_END = 0

# (expected role, next state), indexed by the current state.
_EXPECTED_ROLES = [("user", AFTER_USER)] * 2 + [
    ("assistant", AFTER_ASSISTANT),
    ("user", AFTER_USER),
]


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit operation, and the penalty for keeping a truncated turn."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self) -> None:
        if not all(isinstance(cost, int) and 0 < cost <= 20 for cost in astuple(self)):
            raise ValueError(f"Costs must be whole numbers from 1 to 20: {self}")


class EditStep(NamedTuple):
    """A single edit: its one-letter operation code, assigned role, resulting state and cost."""

    edit: str
    role: str | None
    state: int
    cost: int


class BlockTables:
    """Transition tables for the normalized cost vectors over all blocks of ``block_turns`` turns.

    Costs propagate backward from the end of a conversation. The *effect* of a sequence of turns is
    a transition matrix with one row per possible suffix cost vector. Each row holds the optimal
    exit state for each of the four entry states, then the id of the cost vector before the turns.
    """

    def __init__(self, costs: EditCosts = EditCosts(), block_turns: int = 3):
        self.costs, self.block_turns = costs, block_turns
        self.vectors = [(0, 2 * costs.insert, costs.insert, 0)]
        vector_ids = {self.vectors[0]: AT_END}
        self._steps, effects, cost_deltas = [], [], []
        for suffix_costs in self.vectors:
            self._steps.append([])
            for symbol in range(N_SYMBOLS):
                totals, steps = zip(
                    *(self._best(state, symbol, suffix_costs) for state in STATES)
                )
                normalized = tuple(total - min(totals) for total in totals)
                if normalized not in vector_ids:
                    vector_ids[normalized] = len(self.vectors)
                    self.vectors.append(normalized)
                exit_states = [
                    path[-1].state if path else state
                    for state, path in enumerate(steps)
                ]
                self._steps[-1].append(steps)
                effects.append([*exit_states, vector_ids[normalized]])
                cost_deltas.append(min(totals))

        # Indexed by the suffix vector id, then by the block's symbols in reverse order.
        turn_effects = np.array(effects, np.int16).reshape(
            len(self.vectors), N_SYMBOLS, -1
        )
        turn_deltas = np.array(cost_deltas, np.int16).reshape(
            len(self.vectors), N_SYMBOLS
        )
        self._ahead = turn_effects[..., -1].tolist()
        self._effects = turn_effects
        self._gains = turn_deltas
        for _ in range(block_turns - 1):
            earlier = turn_effects[self._effects[..., -1]]
            self._gains = self._gains[..., None] + turn_deltas[self._effects[..., -1]]
            exit_states = np.take_along_axis(
                self._effects[..., None, :], earlier[..., :-1], -1
            )
            self._effects = np.concatenate([exit_states, earlier[..., -1:]], -1)

    def _insertions(self, state: int) -> Iterator[tuple[tuple[EditStep, ...], int]]:
        """Yield zero to two insertions with the resulting state. A third would only add a cycle."""
        steps = ()
        for _ in range(3):
            yield steps, state
            role, state = _EXPECTED_ROLES[state]
            steps += (EditStep("I", role, state, self.costs.insert),)

    def _choices(self, state: int, symbol: int) -> Iterator[EditStep]:
        yield EditStep("D", None, state, self.costs.delete)
        if symbol != UNUSABLE:
            is_truncated, role_index = divmod(symbol, TRUNCATED)
            penalty = is_truncated * self.costs.truncated
            role, next_state = _EXPECTED_ROLES[state]
            yield EditStep("R", role, next_state, self.costs.rerole + penalty)
            if role_index == INITIALS.index(role[0]):
                yield EditStep("K", None, next_state, penalty)
            elif (state, role_index) == (START, INITIALS.index("s")):
                yield EditStep("K", None, AFTER_SYSTEM, penalty)

    def _best(
        self, state: int, symbol: int, behind: Sequence[int]
    ) -> tuple[int, tuple[EditStep, ...]]:
        """Return the minimum remaining cost and this turn's edits, breaking ties alphabetically."""
        if symbol == PADDING:
            return behind[state], ()
        paths = [
            (*insertions, step)
            for insertions, next_state in self._insertions(state)
            for step in self._choices(next_state, symbol)
        ]
        return min(
            (sum(step.cost for step in path) + behind[path[-1].state], path)
            for path in paths
        )

    def _blocks_backward(self, symbols: Sequence[int]) -> list[tuple[int, ...]]:
        padding = [PADDING] * (-len(symbols) % self.block_turns)
        return list(batched([*padding, *reversed(symbols)], self.block_turns))

    def effect(self, symbols: Sequence[int]) -> np.ndarray:
        """Return the transition matrix of one or more turns, independent of surrounding turns."""
        blocks = reversed(self._blocks_backward(symbols))
        return chained([self._effects[:, *block] for block in blocks])

    def trace(
        self, symbols: Sequence[int], state: int = START, behind: int | None = None
    ) -> tuple[int, list[EditStep]]:
        """Return the cost and the optimal edits for a sequence of turns, starting from ``state``.

        ``behind`` is the id of the suffix cost vector for the rest of the conversation, or None if
        the conversation ends here. Each block is expanded backward from its suffix vector. Because
        the suffix costs are exact, greedily taking the first minimum-cost edit is always optimal.
        """
        blocks = self._blocks_backward(symbols)
        boundary_ids, cost = [behind or AT_END], 0
        for block in blocks:
            cost += self._gains.item(boundary_ids[-1], *block)
            boundary_ids.append(self._effects.item(boundary_ids[-1], *block, -1))
        cost += self.vectors[boundary_ids[-1]][state]

        steps: list[EditStep] = []
        for block, vector_id in reversed(list(zip(blocks, boundary_ids))):
            block_steps = []
            for symbol in block:
                block_steps.append(self._steps[vector_id][symbol])
                vector_id = self._ahead[vector_id][symbol]
            for steps_by_state in reversed(block_steps):
                steps += steps_by_state[state]
                state = steps[-1].state
        if behind is not None:
            return cost - self.vectors[behind][state], steps
        endings = (
            path
            for path, end in self._insertions(state)
            if end in (START, AFTER_ASSISTANT)
        )
        return cost, [*steps, *next(endings)]


def chained(effects: Sequence[np.ndarray]) -> np.ndarray:
    """Compose the transition matrices of consecutive chunks of turns."""

    def compose(earlier: np.ndarray, later: np.ndarray) -> np.ndarray:
        aligned = earlier[later[:, -1]]
        return np.column_stack(
            [np.take_along_axis(later, aligned[:, :-1], 1), aligned[:, -1]]
        )

    return reduce(compose, effects)


def borders_of(
    effects: Sequence[np.ndarray], state: int, behind: int
) -> Iterator[tuple[int, int]]:
    """Yield each chunk's entry state and suffix vector id, given those of the whole sequence."""
    vector_ids = [behind]
    for effect in effects[:0:-1]:
        vector_ids.append(effect.item(vector_ids[-1], -1))
    for effect, vector_id in zip(effects, reversed(vector_ids)):
        yield state, vector_id
        state = effect.item(vector_id, state)
