"""Find the minimum-cost edits that turn a role sequence into a valid dialogue, using weighted generalised LR parsing.

    dialogue  -> (empty) | exchanges | system exchanges
    exchanges -> user assistant | exchanges user assistant

Besides shifting a message unchanged, the parser can delete it, shift it with a different role, or insert a missing
message. It explores all of these actions at once on a graph-structured stack, whose branches share common prefixes.
In this grammar, the top state alone determines which input can follow. Branches with the same top state are therefore
merged, keeping the one with the lowest ``(cost, audit)``, so at most five are active at a time. ``audit`` is the edit
script, with one character per edit.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

KEEP, REROLE, DELETE, INSERT = "KRDI"
ROLE_NAMES = {"u": "user", "a": "assistant"}

# LR parse table for the grammar, with role initials as terminals. ``END`` is the accept state.
START, END = 0, -1
_SHIFTS = {0: {"s": 1, "u": 2}, 1: {"u": 2}, 2: {"a": 3}, 4: {"u": 5}, 5: {"a": 6}}
_REDUCE_LENGTHS = {3: 2, 6: 3}
_GOTO_TABLE = {0: 4, 1: 4}
_ACCEPTING_STATES = (0, 4)

# The shortest input that leaves each state on top of the stack.
_STATE_PREFIXES = {0: "", 1: "s", 2: "u", 4: "ua", 5: "uau"}
STATES = tuple(_STATE_PREFIXES)


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit, plus an extra penalty for retaining a ``truncated`` message. ``KEEP`` itself is free."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self):
        if min(self.rerole, self.delete, self.insert) <= 0 or self.truncated < 0:
            raise ValueError(
                "Every edit must cost something, and a truncated message cannot earn anything."
            )


class Symbol(NamedTuple):
    """A message as parser input: its role initial, whether it must be deleted and whether it is truncated."""

    initial: str
    must_go: bool = False
    truncated: bool = False


class StackNode(NamedTuple):
    """A node of the graph-structured stack, holding one parser state."""

    state: int
    below: StackNode | None = None

    def shift(self, initial: str) -> StackNode:
        """Shift a role that is valid in this state, apply any resulting reduction and return the new stack top."""
        top = StackNode(_SHIFTS[self.state][initial], self)
        if top.state not in _REDUCE_LENGTHS:
            return top
        for _ in range(_REDUCE_LENGTHS[top.state]):
            top = top.below
        return StackNode(_GOTO_TABLE[top.state], top)

    @property
    def due(self) -> str:
        """The expected next role, which is the only role a relabelled or inserted message can be given."""
        return "u" if "u" in _SHIFTS[self.state] else "a"


class Branch(NamedTuple):
    """A stack top, with the edit script that produced it and its total cost."""

    cost: int
    audit: str
    top: StackNode

    def then(self, edit: str, cost: int, initial: str | None = None) -> Branch:
        """Return a new branch with ``edit`` applied, shifting ``initial`` unless the edit is a deletion."""
        return Branch(
            self.cost + cost,
            self.audit + edit,
            self.top.shift(initial) if initial else self.top,
        )


def _build_stack(state: int) -> StackNode:
    top = StackNode(START)
    for initial in _STATE_PREFIXES[state]:
        top = top.shift(initial)
    return top


def _merge_branches(branches: Iterable[Branch]) -> dict[int, Branch]:
    best_by_state = {}
    for branch in branches:
        if (best := best_by_state.get(branch.top.state)) is None or branch[:2] < best[
            :2
        ]:
            best_by_state[branch.top.state] = branch
    return best_by_state


def _expand_insertions(
    best_by_state: dict[int, Branch], costs: EditCosts
) -> dict[int, Branch]:
    frontier = list(best_by_state.values())
    while frontier:
        expanded = [
            branch.then(INSERT, costs.insert, branch.top.due) for branch in frontier
        ]
        best_by_state = _merge_branches([*best_by_state.values(), *expanded])
        frontier = [
            branch for branch in expanded if best_by_state[branch.top.state] is branch
        ]
    return best_by_state


def _expand_branch(
    branch: Branch, symbol: Symbol, costs: EditCosts
) -> Iterator[Branch]:
    yield branch.then(DELETE, costs.delete)
    if not symbol.must_go:
        penalty = costs.truncated * symbol.truncated
        if symbol.initial in _SHIFTS[branch.top.state]:
            yield branch.then(KEEP, penalty, symbol.initial)
        if symbol.initial != branch.top.due:
            yield branch.then(REROLE, costs.rerole + penalty, branch.top.due)


def parse(
    symbols: Sequence[Symbol], costs: EditCosts, start_state: int = START
) -> dict[int, Branch]:
    """Parse ``symbols`` from ``start_state`` and return the best branch for each reachable final state and for ``END``.

    Messages are inserted before a symbol, and after the last symbol only to reach ``END``. The edit scripts of
    consecutive segments of a conversation can therefore be concatenated, and compare the same way as full scripts.
    """
    best_by_state = {start_state: Branch(0, "", _build_stack(start_state))}
    for symbol in symbols:
        branches = _expand_insertions(best_by_state, costs).values()
        best_by_state = _merge_branches(
            successor
            for branch in branches
            for successor in _expand_branch(branch, symbol, costs)
        )
    accepted = [
        branch
        for state, branch in _expand_insertions(best_by_state, costs).items()
        if state in _ACCEPTING_STATES
    ]
    return best_by_state | {END: min(accepted, key=lambda branch: branch[:2])}


def replay_edits(
    symbols: Sequence[Symbol], edit_script: str, start_state: int = START
) -> Iterator[tuple[str, int | None, str | None]]:
    """Yield each edit with its message index (None for insertions) and the role it assigns, if any."""
    top = _build_stack(start_state)
    indices = iter(range(len(symbols)))
    for edit in edit_script:
        index = None if edit == INSERT else next(indices)
        yield edit, index, ROLE_NAMES[top.due] if edit in (REROLE, INSERT) else None
        if edit != DELETE:
            top = top.shift(symbols[index].initial if edit == KEEP else top.due)
