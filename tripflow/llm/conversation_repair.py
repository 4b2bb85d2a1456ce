"""Repair logged conversations so that user and assistant turns alternate, after at most one system turn.

Built-in functions detect faults and apply edits. Python UDFs receive one character per turn and no text. A
multi-segment conversation is solved by tree reduction: each segment is composed into a single step, those steps are
grouped and composed recursively, and the states chosen at the root are propagated back down. The result is the same
as solving the unsplit conversation.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.columns import map_rows, with_computed
from tripflow.llm.conversations import (
    SEGMENT_TURNS,
    conversation_key,
    segment_conversations,
)
from tripflow.llm.tables import stored
from tripflow.llm.turn_edits import (
    CLOSING,
    END,
    OTHER_ROLE,
    START,
    UNUSABLE,
    EditCosts,
    Transition,
    Step,
    compose_steps,
    find_shortest_path,
    plan_edits,
    build_steps,
)
from tripflow.scratch import ScratchDir

FAULTS = ("blank", "duplicate", "truncated")
VALID_ROLE_TRANSITIONS = ("su", "ua", "au")

_WHITE_SPACE = " \t\n\x0b\x0c\r"
_NODE_KEY = ["conversation", "segment"]
_MOVES_SCHEMA = "array<struct<entry: int, exit: int, cost: long, digits: string>>"
_PLAN_SCHEMA = "struct<audit: string, cost: long, outcome: array<struct<source: int, role: string>>>"


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), segment_turns: int = SEGMENT_TURNS
) -> DataFrame:
    """Return each conversation's repaired `turns`, the edits applied, and its fault counts.

    A turn is labelled with its first matching fault: `blank` if it is only whitespace, `duplicate` if its role and text
    appeared earlier, or `truncated` if it does not end in one of .!? (ignoring trailing whitespace). Blank and
    duplicate turns are deleted. The rest are kept, relabelled with the expected role, or deleted, and empty turns are
    inserted, so as to minimise `cost`. `audit` encodes the edits as K, R, D and I, with ties broken by ASCII order.
    Roles are identified by their first character. `gaps` counts missing turn numbers and is null on overflow;
    `illegal` counts invalid role transitions between adjacent turns. Inserted turns have a null turn number.

    Returns one row per `segment` of `n_segments`, which is almost always one. Across a conversation's segments, counts
    are additive, and `turns` and `audit` concatenate in order. A repaired conversation may have no turns. Empty input
    returns no rows; see the `conversations` module for nulls, ties, duplicate rows, long texts and extra columns.
    """
    if costs.insert <= 0 or min(costs) < 0:
        raise ValueError(
            "no edit may have a negative cost, and inserting must cost something"
        )
    unsplit_df, split_df = segment_conversations(turns, segment_turns)
    boundary_cols = {
        "entry": F.lit(START),
        "exit": F.lit(END),
        "before": F.lit(None).cast("struct<turn: long, role: string>"),
    }
    repaired = _repair_segments(
        _diagnose_segments(_with_first_occurrences(unsplit_df)).withColumns(
            boundary_cols
        ),
        costs,
    )
    if split_df is None:
        return repaired
    return repaired.unionByName(
        _repair_segments(_with_segment_context(split_df, costs, segment_turns), costs)
    )


def explode_repaired_turns(repaired: DataFrame) -> DataFrame:
    """Explode repaired conversations into one row per turn. New turn numbers increase, with gaps between segments."""
    turns = repaired.select(
        "conv_id", "segment", F.posexplode("turns").alias("place", "said")
    )
    turn_number = F.shiftleft("segment", 32) + F.col("place")
    return turns.select("conv_id", turn_number.alias("turn"), "said.role", "said.text")


def _with_first_occurrences(unsplit_df: DataFrame) -> DataFrame:
    """Add `firsts`, the indices at which each (role, text) pair first occurs."""
    with_messages = with_computed(
        unsplit_df, spoken=F.arrays_zip("turns.role", "turns.text")
    )
    return with_messages.withColumn(
        "firsts",
        F.transform("spoken", lambda message: F.array_position("spoken", message) - 1),
    )


def _with_segment_context(
    split_df: DataFrame, costs: EditCosts, fan_in: int
) -> DataFrame:
    """Diagnose segments and add the preceding turn (`before`) and the `entry` and `exit` states on the optimal path."""
    segments = split_df.select("*", conversation_key())
    turns = segments.select(*_NODE_KEY, F.posexplode("turns").alias("place", "said"))
    grouped_by_content = turns.groupBy(
        "conversation", "said.role", F.sha2("said.text", 256)
    )
    first_occurrences = grouped_by_content.agg(
        F.min(F.struct("segment", "place")).alias("first")
    )
    first_indices = first_occurrences.groupBy("conversation", "first.segment").agg(
        F.collect_list("first.place").alias("firsts")
    )
    last_turn = F.element_at("turns", -1).dropFields("text").alias("before")
    previous_turns = segments.select(
        "conversation", (F.col("segment") + 1).alias("segment"), last_turn
    )

    with ScratchDir(split_df.sparkSession) as scratch:
        diagnosed = _diagnose_segments(segments.join(first_indices, _NODE_KEY, "left"))
        shapes = stored(
            diagnosed.select(*_NODE_KEY, "n_segments", "faults", "shape"), scratch
        )
        transitions = map_rows(
            lambda shape: compose_steps(build_steps(shape, costs)),
            _MOVES_SCHEMA,
            "shape",
        )
        states = _boundary_states(
            shapes.withColumn("moves", transitions), fan_in, scratch
        )
        context = stored(
            shapes.drop("n_segments")
            .join(states, _NODE_KEY)
            .join(previous_turns, _NODE_KEY, "left")
        )
    return segments.join(context, _NODE_KEY)


def _boundary_states(nodes: DataFrame, fan_in: int, scratch: ScratchDir) -> DataFrame:
    """Find each node's optimal entry and exit states from the nodes' `moves`. A row holds at most `fan_in` nodes."""
    parent_key = (
        F.floor(F.col("segment") / fan_in),
        F.ceil(F.col("n_segments") / fan_in),
    )
    child_steps = F.sort_array(F.collect_list(F.struct("segment", "moves")))["moves"]
    parents = stored(
        nodes.groupBy("conversation", *parent_key)
        .agg(child_steps)
        .toDF(*_NODE_KEY, "n_segments", "steps"),
        scratch,
    )

    parent_states = parents.filter(F.col("n_segments") == 1).withColumns(
        {"entry": F.lit(START), "exit": F.lit(END)}
    )
    inner_nodes = parents.filter(F.col("n_segments") > 1)
    if not inner_nodes.isEmpty():
        composed = inner_nodes.withColumn(
            "moves",
            map_rows(
                lambda steps: compose_steps(_parse_steps(steps)), _MOVES_SCHEMA, "steps"
            ),
        )
        parent_states = parent_states.unionByName(
            inner_nodes.join(_boundary_states(composed, fan_in, scratch), _NODE_KEY)
        )

    shortest_path = map_rows(
        lambda steps, *endpoints: find_shortest_path(_parse_steps(steps), *endpoints),
        _MOVES_SCHEMA,
        "steps",
        "entry",
        "exit",
    )
    transitions = parent_states.select(
        *_NODE_KEY, F.posexplode(shortest_path).alias("child", "move")
    )
    child_segment = (F.col("segment") * fan_in + F.col("child")).alias("segment")
    return transitions.select(
        "conversation", child_segment, "move.entry", "move.exit"
    ).repartition(*_NODE_KEY)


def _parse_steps(raw_steps: list[list[dict]]) -> list[Step]:
    return [[Transition(**transition) for transition in step] for step in raw_steps]


def _diagnose_segments(segments: DataFrame) -> DataFrame:
    """Add `faults`, each turn's first matching fault, and `shape`, the encoded turn sequence used to plan edits."""

    def detect_fault(turn: Column, index: Column) -> Column:
        last_char = F.right(F.btrim(turn["text"], F.lit(_WHITE_SPACE)), F.lit(1))
        is_first_occurrence = F.coalesce(
            F.array_contains("firsts", index), F.lit(False)
        )
        return (
            F.when(last_char == "", "blank")
            .when(~is_first_occurrence, "duplicate")
            .when(~last_char.isin(*".!?"), "truncated")
        )

    def encode_turn(turn: Column, fault: Column) -> Column:
        role_code = F.when(
            _role_initial(turn).isin(*"sua"), _role_initial(turn)
        ).otherwise(OTHER_ROLE)
        return (
            F.when(fault.isNull(), role_code)
            .when(fault == "truncated", F.upper(role_code))
            .otherwise(UNUSABLE)
        )

    end_marker = F.when(F.col("segment") == F.col("n_segments") - 1, CLOSING)
    with_faults = with_computed(segments, faults=F.transform("turns", detect_fault))
    return with_computed(
        with_faults,
        shape=F.concat_ws("", F.zip_with("turns", "faults", encode_turn), end_marker),
    )


def _repair_segments(segments: DataFrame, costs: EditCosts) -> DataFrame:
    def get_previous_turn(index: Column) -> Column:
        return F.when(index == 0, F.col("before")).otherwise(
            F.get("turns", index - 1).dropFields("text")
        )

    def is_invalid_transition(turn: Column, index: Column) -> Column:
        return ~F.concat(
            _role_initial(get_previous_turn(index)), _role_initial(turn)
        ).isin(*VALID_ROLE_TRANSITIONS)

    def apply_edit(edit: Column) -> Column:
        source = F.get("turns", edit["source"])
        role = F.coalesce(edit["role"], source["role"])
        text = F.coalesce(source["text"], F.lit(""))
        return F.struct(
            source["turn"].alias("turn"), role.alias("role"), text.alias("text")
        )

    plan = map_rows(
        lambda *args: plan_edits(*args, costs),
        _PLAN_SCHEMA,
        "shape",
        "entry",
        "exit",
        repetitive=True,
    )
    counts = {
        "gaps": _count_missing_turns(),
        **{
            fault: F.size(F.filter("faults", F.lit(fault).eqNullSafe))
            for fault in FAULTS
        },
        "illegal": F.size(F.filter("turns", is_invalid_transition)),
    }
    planned = segments.withColumns(
        {"plan": plan, **{name: count.cast("long") for name, count in counts.items()}}
    )
    repaired_turns = F.transform("plan.outcome", apply_edit).alias("turns")
    return planned.select(
        "conv_id",
        "segment",
        "n_segments",
        repaired_turns,
        "plan.audit",
        "plan.cost",
        *counts
    )


def _count_missing_turns() -> Column:
    """Count the missing turn numbers between the turn preceding a segment and the segment's last turn."""
    turn_numbers = F.array_distinct(
        F.array_compact(F.array_append("turns.turn", F.col("before.turn")))
    )
    missing_count = F.try_subtract(
        F.array_max(turn_numbers) - (F.size(turn_numbers) - 1),
        F.array_min(turn_numbers),
    )
    return F.when(F.size(turn_numbers) > 0, missing_count).otherwise(0)


def _role_initial(turn: Column) -> Column:
    return F.substring(turn["role"], 1, 1)
