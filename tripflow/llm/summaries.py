"""Compact summaries of large outputs, with texts replaced by digests, for comparing two pipeline runs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.chat_format import TAGGED, ChatFormat, loss_text, parse_turns
from tripflow.llm.columns import with_computed
from tripflow.llm.conversation_repair import FAULTS
from tripflow.llm.conversations import aggregate_segments

REPAIR_COUNTS = ["gaps", *FAULTS, "illegal", "cost"]


def summarize_runs(runs_df: DataFrame) -> DataFrame:
    """Summarize `find_periodic_runs` output per document: run count, longest run (earliest on ties) and digests."""

    def with_sort_key(run: Column) -> Column:
        fields = (run[name].alias(name) for name in ("start", "period", "length"))
        return F.struct((-run["length"]).alias("rank"), *fields)

    def format_run(run: Column) -> Column:
        return F.format_string("%s,%s,%s\n", run["start"], run["length"], run["period"])

    return runs_df.withColumn(
        "longest", F.array_min(F.transform("runs", with_sort_key))
    ).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "longest.start",
        "longest.length",
        "longest.period",
        F.expr("1000 * longest.length DIV longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", format_run), ""), 256).alias(
            "runs_sha256"
        ),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def summarize_repairs(repaired_df: DataFrame) -> DataFrame:
    """Summarize `repair_conversations` output per conversation: faults, cost, audit and a digest of role:text lines."""
    lines = F.transform(
        "turns", lambda turn: F.concat_ws(":", turn["role"], turn["text"])
    )
    segments = repaired_df.withColumn("repaired_sha256", F.array_join(lines, "\n"))
    return aggregate_segments(
        segments, REPAIR_COUNTS, ["repaired_sha256"], joined=["audit"], separator="\n"
    )


def summarize_formatting(
    formatted_df: DataFrame, chat_format: ChatFormat = TAGGED
) -> DataFrame:
    """Parse `format_conversations` output and return sizes and digests of the turns and the loss-mask text."""
    parsed_df = with_computed(
        formatted_df, turns=parse_turns(chat_format), learned=loss_text(chat_format)
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    counts = {
        "n_turns": F.size("turns"),
        "loss_chars": F.length("learned"),
        "formatted_chars": F.length("text"),
    }
    digest_inputs = {
        "turns_sha256": F.array_join(lines, ""),
        "loss_sha256": F.col("learned"),
    }
    segments = parsed_df.withColumns(
        {name: count.cast("long") for name, count in counts.items()} | digest_inputs
    )
    columns = (
        "conv_id",
        "n_turns",
        "turns_sha256",
        "loss_chars",
        "loss_sha256",
        "formatted_chars",
    )
    return aggregate_segments(segments, list(counts), list(digest_inputs)).select(
        *columns
    )
