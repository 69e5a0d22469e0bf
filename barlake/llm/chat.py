"""Format conversations for fine-tuning with any chat template and compute their loss masks.

The template is a black box: a function from turns to a string. It is called on successive prefixes of a conversation,
and the newly appended output is the span of the new turn. The turn's text is located within that span by substituting
probe texts and comparing the outputs. If an output does not start with the previous one, the template has rewritten
earlier output, e.g. by dropping reasoning. This is reported, and texts are then located in the final output.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from barlake.scratch import materialize


class Turn(NamedTuple):
    role: str
    text: str


Template = Callable[[Sequence[Turn]], str]

_RENDERED_SCHEMA = (
    "formatted string, spans array<struct<role string, start int, end int, text_start int, text_end int>>, "
    "rewritten_at int"
)
_PROBE_TEXTS = ("a", "b")
_MARKED_TURN_PATTERN = re.compile(r"### ((?:[^\\:]|\\.)*): (.*?)</turn>\n", re.DOTALL)


def marked_turns(turns: Sequence[Turn]) -> str:
    """Render the default template: ``### role: text</turn>`` and a newline. Delimiters in the input are escaped."""
    return "".join(
        f"### {escape(role).replace(':', '\\:')}: {escape(text)}</turn>\n"
        for role, text in turns
    )


def parse_marked_turns(formatted: str) -> list[Turn]:
    """Parse the output of :func:`marked_turns` back into turns."""
    return [
        Turn(unescape(role), unescape(text))
        for role, text in _MARKED_TURN_PATTERN.findall(formatted)
    ]


def escape(text: str) -> str:
    """Escape the default template's delimiters with backslashes."""
    return (
        text.replace("\\", "\\\\")
        .replace("##", "\\#\\#")
        .replace("</turn>", "<\\/turn>")
    )


def unescape(text: str) -> str:
    return re.sub(r"(?s)\\(.)", r"\1", text)


def format_conversations(
    turns: DataFrame,
    template: Template = marked_turns,
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = 256,
    is_concatenative: bool = False,
) -> DataFrame:
    """Apply a chat template to a DataFrame of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, ``part``, ``n_parts``, the ``formatted`` string, its ``spans`` (``role``, ``start``, ``end``,
    ``text_start`` and ``text_end`` of each turn, in code points), the ``loss_mask`` (``start`` and ``end`` of the texts
    of ``loss_roles``) and ``rewritten_at``, the index of the first turn that changed earlier output, or null. After a
    rewrite only texts are located; ``start`` and ``end`` are null, as is the span of any dropped text.

    A template may depend on any turn, so each conversation is rendered as a single part, in time quadratic in its
    number of turns. If the template only concatenates independently rendered turns (``is_concatenative``, implied for
    the default template), conversations are instead split into parts of ``turns_per_part`` rows, which concatenate to
    the same string. The job fails if a part violates this assumption.

    Null roles and texts are treated as empty. Rows are ordered by turn, nulls first, then by role and text. Duplicate
    rows count as separate turns. Rows with null ids form one conversation.
    """
    result_type = StructType.fromDDL(_RENDERED_SCHEMA)
    arrow_type = to_arrow_type(result_type)

    def render(parts: pa.Array, part_counts: pa.Array) -> pa.Array:
        results = []
        for part, n_parts in zip(parts, part_counts.to_pylist()):
            conversation = [Turn(row["role"], row["text"]) for row in part.as_py()]
            if n_parts > 1:
                _validate_template_concatenation(template, conversation)
            results.append(_render(template, conversation))
        return pa.array(results, arrow_type)

    parts = _split_conversations(
        turns, turns_per_part if is_concatenative or template is marked_turns else None
    )
    rendered = parts.withColumn(
        "rendered", F.arrow_udf(render, result_type)("turns", "n_parts")
    )
    loss_spans = F.filter(
        "spans",
        lambda span: span["role"].isin(*loss_roles) & span["text_start"].isNotNull(),
    )
    mask = F.transform(
        loss_spans,
        lambda span: F.struct(
            span["text_start"].alias("start"), span["text_end"].alias("end")
        ),
    )
    return rendered.select("conv_id", "part", "n_parts", "rendered.*").withColumn(
        "loss_mask", mask
    )


def _split_conversations(turns: DataFrame, turns_per_part: int | None) -> DataFrame:
    """Return one row per conversation part with its sorted ``turns``. ``turns_per_part=None`` disables splitting."""
    df = turns.select("conv_id", "turn", "role", "text").fillna("", ["role", "text"])
    sorted_turns = F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias(
        "turns"
    )
    single_part_cols = {"part": F.lit(0).cast("long"), "n_parts": F.lit(1).cast("long")}
    if turns_per_part is None:
        return df.groupBy("conv_id").agg(sorted_turns).withColumns(single_part_cols)
    part_counts = df.groupBy(F.col("conv_id").alias("long_id")).agg(
        F.ceil(F.count("*") / turns_per_part).alias("n_parts")
    )
    long_convs = materialize(part_counts.where(F.col("n_parts") > 1))
    join_condition = F.col("conv_id").eqNullSafe(F.col("long_id"))
    short_convs = (
        df.join(long_convs, join_condition, "left_anti")
        .groupBy("conv_id")
        .agg(sorted_turns)
        .withColumns(single_part_cols)
    )
    if long_convs.isEmpty():
        return short_convs
    ranked = _with_turn_index(df.join(long_convs, join_condition).drop("long_id"))
    part = F.floor(F.col("rank") / turns_per_part).alias("part")
    return short_convs.unionByName(
        ranked.groupBy("conv_id", part, "n_parts").agg(sorted_turns)
    )


def _with_turn_index(df: DataFrame) -> DataFrame:
    """Add a zero-based ``rank`` per conversation, using range partitioning so a conversation can span many tasks."""
    sorted_df = df.orderBy("conv_id", "turn", "role", "text")
    sorted_df = materialize(
        sorted_df.withColumns(
            {"range": F.spark_partition_id(), "at": F.monotonically_increasing_id()}
        )
    )
    segment_key = F.struct("conv_id", "range").alias("stretch")
    segment_stats = sorted_df.groupBy(segment_key).agg(
        F.min("at").alias("first"), F.count("*").alias("n_rows")
    )
    n_preceding = F.sum("n_rows").over(
        Window.partitionBy("stretch.conv_id").orderBy("stretch.range")
    ) - F.col("n_rows")
    rank_offsets = materialize(
        segment_stats.select("stretch", (n_preceding - F.col("first")).alias("shift"))
    )
    return (
        sorted_df.select("*", segment_key)
        .join(rank_offsets, "stretch")
        .withColumn("rank", F.col("at") + F.col("shift"))
    )


def _validate_template_concatenation(template: Template, turns: list[Turn]) -> None:
    """Check that the template only concatenates turns. Turns are repeated to test each before and after others."""
    if template(turns * 2) != "".join(template([turn]) for turn in turns) * 2:
        raise ValueError(
            "the template does more than concatenate turns, so its parts would not join up"
        )


def _render(
    template: Template, turns: list[Turn]
) -> tuple[str, list[tuple], int | None]:
    spans, output = [], ""
    for index, turn in enumerate(turns):
        previous_output, output = output, template(turns[: index + 1])
        if not output.startswith(previous_output):
            output = template(turns)
            text_spans = (
                _locate_text(template, turns, i, output, 0) for i in range(len(turns))
            )
            return (
                output,
                [
                    (role, None, None, *text_span)
                    for (role, _), text_span in zip(turns, text_spans)
                ],
                index,
            )
        text_span = _locate_text(
            template, turns[: index + 1], index, output, len(previous_output)
        )
        spans.append((turn.role, len(previous_output), len(output), *text_span))
    return output, spans, None


def _locate_text(
    template: Template, turns: list[Turn], index: int, output: str, offset: int
) -> tuple:
    """Find a turn's text span in ``output`` after ``offset``, using the common prefix and suffix of probe outputs."""
    role = turns[index].role
    probe_outputs = [
        template([*turns[:index], Turn(role, probe), *turns[index + 1 :]])[offset:]
        for probe in _PROBE_TEXTS
    ]
    prefix = commonprefix(probe_outputs)
    suffix = commonprefix([text[len(prefix) :][::-1] for text in probe_outputs])[::-1]
    start = offset + len(prefix)
    end = len(output) - len(suffix)
    if (
        probe_outputs[0] != probe_outputs[1]
        and start <= end
        and output.startswith(prefix, offset)
        and output.endswith(suffix)
    ):
        return start, end
    return None, None
