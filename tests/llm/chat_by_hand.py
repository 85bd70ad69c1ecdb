"""Reference conversation repair using a uniform-cost search over edits, independent of the lattice and auction."""

import heapq
import re
from hashlib import sha256
from itertools import pairwise

from caseflow.llm.turn_lattice import EditCosts


def find_faults(rows: list[tuple]) -> list[str | None]:
    def classify_turn(index: int, role: str, text: str) -> str | None:
        if not re.search(r"[^\x20\x09-\x0D]", text):
            return "blank"
        if (role, text) in rows[:index]:
            return "duplicate"
        return None if re.search(r"[.!?][\x20\x09-\x0D]*\Z", text) else "truncated"

    return [classify_turn(index, *row) for index, row in enumerate(rows)]


def find_min_cost_repair(
    rows: list[tuple], faults: list, costs: EditCosts = EditCosts()
) -> tuple[int, str, tuple]:
    """Return the cost, edit script and resulting turns of the minimum-cost repair of (role, text) rows."""
    queue = [(0, "", 0, ())]
    visited = set()
    repairs = []
    while queue and not (repairs and queue[0][0] > repairs[0][0]):
        cost, edit_script, index, result = heapq.heappop(queue)
        role_initials = "".join(role[:1] or "?" for role, _ in result)
        if (
            not re.fullmatch("s?(ua)*u?", role_initials)
            or (index, role_initials[-1:]) in visited
        ):
            continue
        visited.add((index, role_initials[-1:]))
        if index == len(rows) and re.fullmatch("(s?(ua)+)?", role_initials):
            repairs.append((cost, edit_script, result))
        edits = [
            (costs.insert, "I", 0, ((role, ""),)) for role in ("user", "assistant")
        ]
        if index < len(rows):
            edits.append((costs.delete, "D", 1, ()))
            if faults[index] in (None, "truncated"):
                penalty = costs.truncated * bool(faults[index])
                edits.append((penalty, "K", 1, (rows[index],)))
                edits += [
                    (costs.rerole + penalty, "R", 1, ((role, rows[index][1]),))
                    for role in ("user", "assistant")
                ]
        for edit_cost, edit_code, n_consumed, turns in edits:
            heapq.heappush(
                queue,
                (
                    cost + edit_cost,
                    edit_script + edit_code,
                    index + n_consumed,
                    result + turns,
                ),
            )
    return min(repairs)


def reference_repair(turns: list[tuple]) -> tuple[tuple, tuple]:
    """Return the expected report (without the ID) and repaired (role, text) rows for (turn, role, text) rows."""
    turns = sorted(
        (turn is not None, turn, role or "", text or "") for turn, role, text in turns
    )
    rows = [turn[2:] for turn in turns]
    turn_numbers = {turn[1] for turn in turns} - {None}
    faults = find_faults(rows)
    cost, edit_script, repaired = find_min_cost_repair(rows, faults)
    report = (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(faults.count, ("blank", "duplicate", "truncated")),
        sum(
            prev[0][:1] + curr[0][:1] not in ("su", "ua", "au")
            for prev, curr in pairwise(rows)
        ),
        cost,
        edit_script,
        sha256(
            "\n".join(f"{role}:{text}" for role, text in repaired).encode()
        ).hexdigest(),
    )
    return report, repaired
