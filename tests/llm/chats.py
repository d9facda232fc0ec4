"""Reference implementation of conversation repair by exhaustive search. All chat turns in the tests are synthetic."""

import hashlib
import heapq
import re
from itertools import pairwise

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def find_violations(rows: list[tuple]) -> list[str | None]:
    violations, seen = [], set()
    for _, role, text in rows:
        body = text.strip(" \t\n\x0b\x0c\r")
        is_duplicate = (role, text) in seen
        violations.append(
            "blank"
            if not body
            else (
                "duplicate"
                if is_duplicate
                else None if body[-1] in ".!?" else "truncated"
            )
        )
        seen.add((role, text))
    return violations


def find_best_repair(rows: list[tuple]) -> tuple[int, str, tuple]:
    """Return the cost, edits and resulting turns of the minimum-cost valid repair, breaking ties by edit string."""
    violations = find_violations(rows)
    queue = [(0, "", 0, ())]
    visited = set()
    while True:
        cost, edits, position, turns = heapq.heappop(queue)
        role_codes = "".join(role[:1] or "?" for role, _ in turns)
        if (
            not re.fullmatch("s?(ua)*u?", role_codes)
            or (position, role_codes[-1:]) in visited
        ):
            continue
        visited.add((position, role_codes[-1:]))
        if position == len(rows) and re.fullmatch("(s?(ua)+)?", role_codes):
            return cost, edits, turns
        candidates = [(2, "I", 0, ((role, ""),)) for role in ("user", "assistant")]
        if position < len(rows):
            (_, role, text), penalty = (
                rows[position],
                violations[position] == "truncated",
            )
            candidates.append((3, "D", 1, ()))
            if violations[position] in (None, "truncated"):
                candidates.append((penalty, "K", 1, ((role, text),)))
                candidates += [
                    (2 + penalty, "R", 1, ((new_role, text),))
                    for new_role in ("user", "assistant")
                ]
        for edit_cost, edit_code, consumed, new_turns in candidates:
            heapq.heappush(
                queue,
                (
                    cost + edit_cost,
                    edits + edit_code,
                    position + consumed,
                    turns + new_turns,
                ),
            )


def group_by_conversation(rows: list[tuple]) -> dict[int | None, list[tuple]]:
    """Group rows by conversation ID into sorted lists of (turn, role, text)."""
    grouped = {}
    for conv_id, turn, role, text in rows:
        grouped.setdefault(conv_id, []).append((turn, role or "", text or ""))
    return {
        key: sorted(turns, key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
        for key, turns in grouped.items()
    }


def reference_report(rows: list[tuple]) -> tuple:
    """Return the expected report row for one conversation, excluding its ID."""
    turn_numbers = {turn for turn, _, _ in rows} - {None}
    violations = find_violations(rows)
    cost, edits, turns = find_best_repair(rows)
    return (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(violations.count, ("blank", "duplicate", "truncated")),
        sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairwise(rows)),
        cost,
        edits,
        hashlib.sha256("\n".join(map(":".join, turns)).encode()).hexdigest(),
    )
