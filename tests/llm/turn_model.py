"""Repair of one conversation by trying edits message by message, to compare the operator with."""

from __future__ import annotations

import hashlib
import re
from heapq import heappop, heappush

WORD = re.compile(r"[^\x20\x09-\x0D]")
ACCEPTED = re.compile(r"(s?(ua)+)?")


def faults(messages: list[tuple[str, str]]) -> list[str]:
    found = []
    for i, (role, text) in enumerate(messages):
        last = WORD.findall(text)[-1:]
        found.append("blank" if not last else "duplicate" if (role, text) in messages[:i]
                     else "truncated" if last[0] not in ".!?" else "")
    return found


def cheapest(messages: list[tuple[str, str]]) -> tuple[int, str, list[tuple[str, str]]]:
    """Cost, initials and result of the first accepted repair in order of cost and initials."""
    fault = faults(messages)
    queue, seen = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, roles, result = heappop(queue)
        if at == len(messages) and ACCEPTED.fullmatch(roles):
            return cost, audit, list(result)
        state = (at, roles[-2:] if "u" in roles else roles)
        if state in seen or not ACCEPTED.fullmatch(roles + {"s": "ua", "u": "a"}.get(roles[-1:], "")):
            continue
        seen.add(state)
        for new in ("user", "assistant"):
            heappush(queue, (cost + 2, audit + "I", at, roles + new[0], (*result, (new, ""))))
        if at < len(messages):
            role, text = messages[at]
            heappush(queue, (cost + 3, audit + "D", at + 1, roles, result))
            if fault[at] in ("", "truncated"):
                more = int(fault[at] == "truncated")
                heappush(queue, (cost + more, audit + "K", at + 1, roles + (role[:1] or "x"), (*result, (role, text))))
                for new in ("user", "assistant"):
                    heappush(queue, (cost + more + 2, audit + "R", at + 1, roles + new[0], (*result, (new, text))))


def repair(rows: list[tuple]) -> tuple:
    """gaps, blank, duplicate, truncated, illegal, cost, audit and digest for the (turn, role, text) of a conversation."""
    rows = sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0, row[1], row[2]))
    messages = [(role, text) for _, role, text in rows]
    turns = [turn for turn, _, _ in rows if turn is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    pairs = [one[0][:1] + other[0][:1] for one, other in zip(messages, messages[1:])]
    cost, audit, result = cheapest(messages)
    digest = hashlib.sha256("\n".join(f"{role}:{text}" for role, text in result).encode()).hexdigest()
    found = faults(messages)
    return (gaps, *map(found.count, ("blank", "duplicate", "truncated")),
            sum(pair not in ("su", "ua", "au") for pair in pairs), cost, audit, digest)
