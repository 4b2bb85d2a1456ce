"""Brute-force reference implementations of the periodic-run and conversation operators."""

import heapq
import re
from collections import defaultdict
from collections.abc import Iterable
from itertools import pairwise

import numpy as np

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def periodic_runs(words: list[str], min_words: int = 12) -> list[tuple[int, int, int]]:
    """Return all periodic runs as (start, length, period) by testing every period at every position."""
    runs = []
    word_ids = np.unique(np.array(words, object), return_inverse=True)[1]
    for period in range(1, len(words) // 2 + 1):
        boundaries = np.flatnonzero(
            np.diff(
                word_ids[period:] == word_ids[:-period], prepend=False, append=False
            )
        )
        starts = boundaries[::2]
        ends = boundaries[1::2] + period
        is_long = ends - starts >= max(min_words, 2 * period)
        for start, end in zip(starts[is_long].tolist(), ends[is_long].tolist()):
            run = words[start:end]
            if not any(run[shift:] == run[:-shift] for shift in range(1, period)):
                runs.append((start, len(run), period))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapsed(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    dropped_indices = {
        index
        for start, length, period in runs
        for index in range(start + period, start + length)
    }
    return " ".join(
        word for index, word in enumerate(words) if index not in dropped_indices
    )


def group_conversations(rows: Iterable[tuple]) -> dict[int | None, list[tuple]]:
    """Group rows by conv_id into sorted (turn, role, text) tuples, with null turn numbers first."""
    grouped = defaultdict(list)
    for conv_id, turn, role, text in rows:
        grouped[conv_id].append((turn, role or "", text or ""))
    return {
        conv_id: sorted(
            turns, key=lambda row: (row[0] is not None, row[0] or 0, *row[1:])
        )
        for conv_id, turns in grouped.items()
    }


def find_faults(turns: list[tuple]) -> list[str | None]:
    faults = []
    for index, (_, role, text) in enumerate(turns):
        if not (words := WORD.findall(text)):
            faults.append("blank")
        elif any(earlier[1:] == (role, text) for earlier in turns[:index]):
            faults.append("duplicate")
        else:
            faults.append(None if words[-1][-1] in ".!?" else "truncated")
    return faults


def best_edits(
    turns: list[tuple], rerole=2, delete=3, insert=2, truncated=1
) -> tuple[int, str, tuple]:
    """Return the cost, audit and (role, text) pairs of the minimum-cost valid edit script, breaking ties by audit."""
    faults = find_faults(turns)
    queue = [(0, "", 0, ())]
    visited = set()
    while True:
        cost, audit, index, repaired = heapq.heappop(queue)
        initials = "".join(role[:1] or "?" for role, _ in repaired)
        if (index, initials) in visited or not re.fullmatch("s?(ua)*u?", initials):
            continue
        visited.add((index, initials))
        if index == len(turns) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, repaired
        edits = [(insert, "I", 0, [(role, "")]) for role in ("user", "assistant")]
        if index < len(turns):
            edits.append((delete, "D", 1, []))
            if faults[index] in (None, "truncated"):
                (_, role, text), penalty = turns[index], (
                    truncated if faults[index] else 0
                )
                edits.append((penalty, "K", 1, [(role, text)]))
                edits += [
                    (penalty + rerole, "R", 1, [(new_role, text)])
                    for new_role in ("user", "assistant")
                ]
        for edit_cost, op_code, consumed, emitted in edits:
            heapq.heappush(
                queue,
                (
                    cost + edit_cost,
                    audit + op_code,
                    index + consumed,
                    (*repaired, *emitted),
                ),
            )


def repair(turns: list[tuple], **costs: int) -> dict:
    cost, audit, repaired = best_edits(turns, **costs)
    turn_numbers = {turn[0] for turn in turns} - {None}
    faults = find_faults(turns)
    return {
        "gaps": (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        **{fault: faults.count(fault) for fault in ("blank", "duplicate", "truncated")},
        "illegal": sum(
            prev[1][:1] + curr[1][:1] not in ("su", "ua", "au")
            for prev, curr in pairwise(turns)
        ),
        "cost": cost,
        "audit": audit,
        "lines": "\n".join(f"{role}:{text}" for role, text in repaired),
    }
