"""Edit lattice for repairing a conversation's roles to an optional system turn followed by user/assistant pairs.

The state is the last speaker. Each row is one step, whose arcs combine any inserts before the row with the row's own
edit. Arc labels are the initials of the edits, and ties are broken by ASCII label order. A row's labels are
prefix-free, so comparing paths is equivalent to comparing their concatenated labels.

Each row is encoded as a one-character *shape*: the initial of a known role or ``OTHER_ROLE`` (both upper case if the
text is truncated), or ``UNUSABLE``. The ``END`` sentinel follows the last row.
"""

from collections.abc import Iterator
from dataclasses import astuple, dataclass

from caseflow.llm.auction import Arc, Step, find_shortest_path

NOBODY, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {SYSTEM: "system", USER: "user", ASSISTANT: "assistant"}
OTHER_ROLE, UNUSABLE, END = "x", "-", "."
KEEP, REROLE, DELETE, INSERT = "KRDI"

_VALID_ROLE_CODES = [*(role[0] for role in ROLES.values()), OTHER_ROLE]


@dataclass(frozen=True)
class EditCosts:
    """Integer edit costs. Keeping a row is free; a truncated row adds the ``truncated`` penalty unless deleted."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1

    def __post_init__(self) -> None:
        if (
            not all(isinstance(cost, int) and cost >= 0 for cost in astuple(self))
            or not self.insert
        ):
            raise ValueError(
                "costs are whole numbers from 0, and an insert can't be free"
            )

    def steps(self) -> dict[str, Step]:
        """Build the lattice step (the outgoing arcs of every state) for each shape."""
        shapes = [*_VALID_ROLE_CODES, *map(str.upper, _VALID_ROLE_CODES), UNUSABLE, END]
        return {
            shape: [self._best_arcs(shape, state) for state in range(ASSISTANT + 1)]
            for shape in shapes
        }

    def _best_arcs(self, shape: str, state: int) -> list[Arc]:
        candidates = []
        # Try at most two inserts: a third would reach the same state as the first.
        for n_inserts in range(3):
            for head, cost, label in self._edits(shape, state):
                candidates.append(
                    Arc(
                        head, cost + n_inserts * self.insert, INSERT * n_inserts + label
                    )
                )
            state = _next_speaker(state)
        best_arcs = {
            arc.head: arc
            for arc in sorted(
                candidates, key=lambda arc: (arc.cost, arc.label), reverse=True
            )
        }
        return sorted(best_arcs.values(), key=lambda arc: arc.label)

    def _edits(self, shape: str, state: int) -> Iterator[Arc]:
        if shape == END:
            yield from [Arc(NOBODY, 0)] * (state in (NOBODY, ASSISTANT))
            return
        yield Arc(state, self.delete, DELETE)
        if shape != UNUSABLE:
            penalty = self.truncated * shape.isupper()
            yield Arc(_next_speaker(state), self.rerole + penalty, REROLE)
            allowed = (SYSTEM, USER) if state == NOBODY else (_next_speaker(state),)
            yield from (
                Arc(speaker, penalty, KEEP)
                for speaker in allowed
                if ROLES[speaker][0] == shape.lower()
            )


def plan_edits(
    steps: dict[str, Step], shapes: str, start_state: int, end_state: int
) -> tuple[int, str, list[tuple]]:
    """Find the minimum-cost edits between two states, and return their cost, their initials and the resulting turns.

    Each turn is (edit, row index, new role). The row index is None for an insert, and the role is None for a keep.
    """
    path = find_shortest_path(
        [steps[shape] for shape in shapes], start_state, end_state
    )
    turns, state = [], start_state
    for row, arc in enumerate(path):
        for edit in arc.label.removesuffix(DELETE):
            state = _next_speaker(state)
            turns.append(
                (
                    edit,
                    None if edit == INSERT else row,
                    None if edit == KEEP else ROLES[state],
                )
            )
        state = arc.head
    return sum(arc.cost for arc in path), "".join(arc.label for arc in path), turns


def _next_speaker(state: int) -> int:
    return ASSISTANT if state == USER else USER
