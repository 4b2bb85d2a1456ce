"""Render conversations as training text with a loss mask, and parse them back.

To prevent message text from injecting a turn, the `escape` filter percent-encodes the first character of each control
string, and any percent sign that could be mistaken for such an escape sequence: `</turn>` becomes `%3C/turn>`, and
`%3C` becomes `%253C`. All other text is unchanged.
"""

import re
import string
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.columns import map_rows
from tripflow.llm.conversations import (
    SEGMENT_TURNS,
    conversation_key,
    segment_conversations,
)
from tripflow.llm.tables import stored
from tripflow.llm.template_compiler import (
    CompiledTemplate,
    RefusedConversationError,
    compile_template,
)
from tripflow.operators.skew import skew_join

TURN_TEMPLATE = r"""
{%- for message in messages -%}
    {{ opening ~ message.role | escape_role ~ separator }}
    {%- if message.role == 'assistant' -%}
        {% generation %}{{ message.content | escape }}{{ closing if learn_closing }}{% endgeneration %}
        {{- closing if not learn_closing }}
    {%- else -%}
        {{ message.content | escape ~ closing }}
    {%- endif -%}
    {{ '\n' }}
{%- endfor -%}
{% if add_generation_prompt %}{{ opening ~ 'assistant' ~ separator }}{% endif -%}
"""


@dataclass(frozen=True)
class ChatFormat:
    """A chat template and the markers it emits before a role, between role and text, and after a text.

    Markers are exposed to the template under their field names, along with the filters `escape` (for text) and
    `escape_role`. Both escape `opening`, `closing` and any additional `controls`; the latter also escapes `separator`.
    """

    opening: str
    separator: str
    closing: str
    controls: tuple[str, ...] = ()
    template: str = TURN_TEMPLATE

    def __post_init__(self):
        for control in (self.separator, *self._text_controls()):
            if not control or "%" in control or control[0] in string.hexdigits:
                raise ValueError(
                    f"{control!r} cannot be escaped: it is empty or could be part of a percent code"
                )

    def compile(self, **constants: str | int) -> CompiledTemplate:
        markers = {
            "opening": self.opening,
            "separator": self.separator,
            "closing": self.closing,
        }
        default_flags = {"add_generation_prompt": False, "learn_closing": False}
        text_controls = self._text_controls()
        filters = {
            "escape": self._escaper(text_controls),
            "escape_role": self._escaper([*text_controls, self.separator]),
        }
        return compile_template(
            self.template, markers | default_flags | constants, filters
        )

    def unescape(self, escaped: Column) -> Column:
        for character, code in self._codes().items():
            escaped = F.replace(escaped, F.lit(code), F.lit(character))
        return escaped

    def _text_controls(self) -> list[str]:
        return [self.opening, self.closing, *self.controls]

    def _codes(self) -> dict[str, str]:
        """Map each escapable character to its percent-encoding. `%` comes last because it must be decoded last."""
        characters = [
            *(control[0] for control in (*self._text_controls(), self.separator)),
            "%",
        ]
        return {
            character: "".join(f"%{byte:02X}" for byte in character.encode())
            for character in characters
        }

    def _escaper(self, controls: Iterable[str]) -> Callable[[str], str]:
        """Build an escape function. It also escapes a trailing partial control string, as a marker could complete it."""
        codes, control_patterns = self._codes(), []
        for control in controls:
            prefix_patterns = (
                re.escape(control[1:end]) + r"\Z" for end in range(1, len(control))
            )
            control_patterns.append(
                f"{re.escape(control[0])}(?={'|'.join([re.escape(control[1:]), *prefix_patterns])})"
            )
        pattern = re.compile(
            "|".join(
                [*control_patterns, *(f"%(?={code[1:]})" for code in codes.values())]
            )
        )
        return lambda text: pattern.sub(lambda match: codes[match[0]], text)


TAGGED = ChatFormat("<turn>", "\n", "</turn>")
CHATML = ChatFormat("<|im_start|>", "\n", "<|im_end|>", ("<|endoftext|>",))


def format_conversations(
    turns: DataFrame,
    chat_format: ChatFormat = TAGGED,
    segment_turns: int = SEGMENT_TURNS,
    **constants: str | int,
) -> DataFrame:
    """Render each conversation as `text`, with `loss_spans` marking the output of the template's generation blocks.

    Spans have a `start` and an exclusive `end`, in code points; by default they cover only the assistant's text.
    `constants` are passed to the template. The default template accepts `learn_closing`, to include the assistant's
    closing marker in the loss spans, and `add_generation_prompt`, to append the opening of an assistant turn.

    Returns one row per `segment` of `n_segments`, which is almost always one. A conversation's text is its segments
    concatenated in order, and span offsets are relative to their segment. Empty input returns no rows; see the
    `conversations` module for nulls, ties, duplicate rows, long texts and extra columns. An invalid template raises
    `TemplateError` before any job starts.

    If the template calls `raise_exception`, all segments of that conversation have empty text and spans, and `refusal`
    holds the first error message. Otherwise `refusal` is null.
    """
    template = chat_format.compile(**constants)
    unsplit_df, split_df = segment_conversations(turns, segment_turns)
    first_turn = (
        F.get("turns", 0)
        if template.reads_first_message
        else F.lit(None).cast("struct<text: string>")
    )
    formatted = _render_segments(
        unsplit_df.withColumn("first_turn", first_turn), template
    )
    if split_df is None:
        return formatted
    split_df = (
        _with_first_turn(split_df)
        if template.reads_first_message
        else split_df.withColumn("first_turn", first_turn)
    )
    split_df = _render_segments(split_df, template)
    return formatted.unionByName(
        _propagate_rejections(stored(split_df)) if template.can_refuse else split_df
    )


def _render_segments(segments: DataFrame, template: CompiledTemplate) -> DataFrame:
    def render(
        roles: list[str],
        texts: list[str],
        turns_before: int,
        n_turns: int,
        first_turn: dict | None,
    ) -> tuple:
        first_message = first_turn and (first_turn["role"], first_turn["text"])
        try:
            return (
                *template.render(
                    list(zip(roles, texts)), turns_before, n_turns, first_message
                ),
                None,
            )
        except RefusedConversationError as error:
            return "", [], str(error)

    result_ddl = "struct<text: string, loss_spans: array<struct<start: long, end: long>>, refusal: string>"
    rendered = map_rows(
        render,
        result_ddl,
        "turns.role",
        "turns.text",
        "turns_before",
        "n_turns",
        "first_turn",
    )
    return segments.withColumn("rendered", rendered).select(
        "conv_id", "segment", "n_segments", "rendered.*"
    )


def _with_first_turn(segments: DataFrame) -> DataFrame:
    first_segments = segments.filter(F.col("turns_before") == 0)
    return _join_conversation_metadata(
        segments,
        first_segments.select(
            conversation_key(), F.get("turns", 0).alias("first_turn")
        ),
    )


def _propagate_rejections(formatted: DataFrame) -> DataFrame:
    rejections = formatted.filter(F.col("refusal").isNotNull()).groupBy(
        conversation_key()
    )
    joined = _join_conversation_metadata(
        formatted.drop("refusal"),
        rejections.agg(F.min_by("refusal", "segment").alias("refusal")),
    )
    is_rejected = F.col("refusal").isNotNull()
    empty_values = {"text": F.lit(""), "loss_spans": F.array()}
    return joined.withColumns(
        {
            name: F.when(is_rejected, empty).otherwise(F.col(name))
            for name, empty in empty_values.items()
        }
    )


def _join_conversation_metadata(segments: DataFrame, metadata: DataFrame) -> DataFrame:
    """Left join segments with `metadata`, which has at most one row per `conversation`."""
    return skew_join(
        segments.select("*", conversation_key()), metadata, ["conversation"], "left"
    ).drop("conversation")


def parse_turns(chat_format: ChatFormat = TAGGED) -> Column:
    """Parse the `role` and `text` of each closed turn from the formatted `text` column, using only the markers."""

    def parse_turn(chunk: Column) -> Column:
        body = F.substring_index(chunk, chat_format.closing, 1)
        role = F.substring_index(body, chat_format.separator, 1)
        text = F.substr(body, F.length(role) + len(chat_format.separator) + 1)
        return F.struct(
            chat_format.unescape(role).alias("role"),
            chat_format.unescape(text).alias("text"),
        )

    chunks = F.split("text", re.escape(chat_format.opening))
    return F.transform(
        F.filter(
            chunks,
            lambda chunk, index: (index > 0) & chunk.contains(chat_format.closing),
        ),
        parse_turn,
    )


def loss_text(chat_format: ChatFormat = TAGGED) -> Column:
    """Unescape and concatenate the substrings of the formatted `text` column covered by `loss_spans`."""

    def extract_span(span: Column) -> Column:
        return chat_format.unescape(
            F.substr("text", span["start"] + 1, span["end"] - span["start"])
        )

    return F.array_join(F.transform("loss_spans", extract_span), "")
