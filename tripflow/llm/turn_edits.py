"""Find the minimum-cost edits that make a conversation's roles alternate, encoding each path as one integer.

Edit sequences are paths through a DAG: each turn is a step, and each of its transitions connects two dialogue
states. The weight of a path is

    cost * 8^width + audit digits, left-aligned in `width` octal places and padded with zeros

where digits 1 to 4 encode the edit codes D, I, K and R. Comparing weights orders paths by cost and breaks ties by the
ASCII order of their audit strings. The minimum weight therefore both selects and encodes the best path.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT, END = STATES = range(5)

# A shape string encodes each turn as one character: its role's initial (s, u or a) or OTHER_ROLE, uppercased if the
# turn is truncated, or UNUSABLE if it must be deleted. CLOSING marks the end of the conversation.
OTHER_ROLE, UNUSABLE, CLOSING = "o", "x", "$"

DELETE, INSERT, KEEP, REROLE = "1234"
_DIGIT_TO_EDIT_CODE = str.maketrans("1234", "DIKR")
_DIGIT_BITS = 3
_DIGITS_PER_STEP = 2

# Maps each state to its (expected role, next state).
_EXPECTED_TRANSITIONS = {
    START: ("user", AFTER_USER),
    AFTER_SYSTEM: ("user", AFTER_USER),
    AFTER_USER: ("assistant", AFTER_ASSISTANT),
    AFTER_ASSISTANT: ("user", AFTER_USER),
}
_TURNS_TO_COMPLETE = {START: 0, AFTER_SYSTEM: 2, AFTER_USER: 1, AFTER_ASSISTANT: 0}


class EditCosts(NamedTuple):
    """The cost of each edit, plus a penalty for each `truncated` turn that is not deleted. Keeping a turn is free."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1


class Transition(NamedTuple):
    entry: int
    exit: int
    cost: int
    digits: str


Step = Sequence[Transition]


def build_steps(shape: str, costs: EditCosts) -> list[Step]:
    transitions_by_code = {
        turn_code: list(_generate_transitions(turn_code, costs))
        for turn_code in set(shape)
    }
    return [transitions_by_code[turn_code] for turn_code in shape]


def find_shortest_path(
    steps: Sequence[Step], entry_state: int, goal_state: int
) -> list[Transition]:
    """Return the transition taken at each step of the shortest path between two states."""
    digits, offset, path = (
        _shortest_paths_to_goal(steps, goal_state)[entry_state].digits,
        0,
        [],
    )
    for transitions in steps:
        path.append(
            next(
                edge
                for edge in transitions
                if edge.entry == entry_state and digits.startswith(edge.digits, offset)
            )
        )
        entry_state, offset = path[-1].exit, offset + len(path[-1].digits)
    return path


def compose_steps(steps: Sequence[Step]) -> list[Transition]:
    """Collapse `steps` into a single step whose transitions are the shortest paths between each pair of states.

    For paths with the same entry state and different exit states, neither audit string is a prefix of the other.
    Replacing each audit string with its single-digit rank therefore preserves the ordering of complete paths.
    """
    paths = [
        path
        for goal_state in STATES
        for path in _shortest_paths_to_goal(steps, goal_state).values()
    ]
    return [
        path._replace(
            digits=str(
                sum(
                    other.entry == path.entry and other.digits <= path.digits
                    for other in paths
                )
            )
        )
        for path in paths
    ]


def plan_edits(shape: str, entry_state: int, goal_state: int, costs: EditCosts) -> dict:
    """Return the `audit` and `cost` of the optimal edits, and each output turn's `source` and new `role`, if any."""
    path = find_shortest_path(build_steps(shape, costs), entry_state, goal_state)
    output_turns = []
    for source_index, edge in enumerate(path):
        state = edge.entry
        for digit in edge.digits.replace(DELETE, ""):
            role, state = _EXPECTED_TRANSITIONS[state]
            output_turns.append(
                {
                    "source": None if digit == INSERT else source_index,
                    "role": None if digit == KEEP else role,
                }
            )
    audit = "".join(edge.digits for edge in path).translate(_DIGIT_TO_EDIT_CODE)
    return {
        "audit": audit,
        "cost": sum(edge.cost for edge in path),
        "outcome": output_turns,
    }


def _generate_transitions(turn_code: str, costs: EditCosts) -> Iterator[Transition]:
    """Yield the candidate transitions for one turn.

    Two cases are pruned: inserting twice before a turn is never optimal, and inserting before a deletion loses the
    tie-break to inserting after it.
    """
    penalty = costs.truncated if turn_code.isupper() else 0
    for entry_state, missing_turns in _TURNS_TO_COMPLETE.items():
        if turn_code == CLOSING:
            yield Transition(
                entry_state, END, missing_turns * costs.insert, missing_turns * INSERT
            )
            continue
        yield Transition(entry_state, entry_state, costs.delete, DELETE)
        if turn_code == UNUSABLE:
            continue
        if entry_state == START and turn_code.lower() == "s":
            yield Transition(entry_state, AFTER_SYSTEM, penalty, KEEP)
        for state, cost, digits in (
            (entry_state, penalty, ""),
            (_EXPECTED_TRANSITIONS[entry_state][1], penalty + costs.insert, INSERT),
        ):
            role, next_state = _EXPECTED_TRANSITIONS[state]
            if turn_code.lower() == role[0]:
                yield Transition(entry_state, next_state, cost, digits + KEEP)
            else:
                yield Transition(
                    entry_state, next_state, cost + costs.rerole, digits + REROLE
                )


def _shortest_paths_to_goal(
    steps: Sequence[Step], goal_state: int
) -> dict[int, Transition]:
    """Return the shortest path to `goal_state` from each state that can reach it.

    Steps are processed in reverse, so each transition's digits are prepended.
    """
    width = _DIGITS_PER_STEP * len(steps)
    audit_bits = _DIGIT_BITS * width
    audit_mask = (1 << audit_bits) - 1
    weights = {goal_state: 0}
    for transitions in reversed(steps):
        next_weights, weights = weights, {}
        for entry_state, next_state, cost, digits in transitions:
            if (suffix_weight := next_weights.get(next_state)) is not None:
                shift = _DIGIT_BITS * len(digits)
                high_bits = ((suffix_weight >> audit_bits) + cost) << shift | int(
                    digits or "0", 8
                )
                weight = (
                    high_bits << (audit_bits - shift)
                    | (suffix_weight & audit_mask) >> shift
                )
                weights[entry_state] = min(weight, weights.get(entry_state, weight))
    return {
        entry_state: Transition(
            entry_state,
            goal_state,
            weight >> audit_bits,
            f"{weight & audit_mask:0{width}o}".rstrip("0"),
        )
        for entry_state, weight in weights.items()
    }
