"""Deterministic weighted finite-state transducers, and their composition."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable
from dataclasses import dataclass
from typing import NamedTuple


class Arc(NamedTuple):
    """A transition on one input symbol: the next state, the output symbol and the weight names.

    Weights are referenced by name so their values can be learned after the transducer is built.
    A path's weight is the product of its arc weights.
    """

    state: Hashable
    output: Hashable
    weights: tuple[str, ...] = ()


@dataclass(frozen=True)
class Transducer:
    """A complete transition table, ``arcs[state][symbol]``, with 0 as the start state."""

    arcs: tuple[dict[Hashable, Arc], ...]

    @classmethod
    def of(
        cls,
        transition: Callable[[Hashable, Hashable], Arc],
        start: Hashable,
        symbols: Iterable[Hashable],
    ) -> Transducer:
        """Build a transducer by evaluating a transition function on all reachable states."""
        symbols = list(symbols)
        states = [start]
        state_ids = {start: 0}
        arcs = []
        for state in states:
            arcs.append({})
            for symbol in symbols:
                arc = transition(state, symbol)
                if arc.state not in state_ids:
                    state_ids[arc.state] = len(states)
                    states.append(arc.state)
                arcs[-1][symbol] = arc._replace(state=state_ids[arc.state])
        return cls(tuple(arcs))

    def then(self, other: Transducer) -> Transducer:
        """Compose two transducers, using this one's output as the input to ``other``."""

        def compose_arcs(states: tuple[int, int], symbol: Hashable) -> Arc:
            first = self.arcs[states[0]][symbol]
            second = other.arcs[states[1]][first.output]
            return Arc(
                (first.state, second.state),
                second.output,
                first.weights + second.weights,
            )

        return Transducer.of(compose_arcs, (0, 0), self.arcs[0])

    def path(self, symbols: Iterable[Hashable]) -> list[Arc]:
        """Run the transducer and return the arc taken for each input symbol."""
        arcs, arc = self.arcs, Arc(0, None)
        return [arc := arcs[arc[0]][symbol] for symbol in symbols]
