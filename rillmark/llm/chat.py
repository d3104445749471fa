"""Format conversations as training text with a loss mask."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    sort_array,
    struct,
)

from rillmark.llm.batches import sanitize_text
from rillmark.llm.chat_template import RenderResult, Template
from rillmark.llm.positions import with_row_index

TURNS_PER_PART = 512
_RENDER_BATCH_ROWS = 256
_SPAN_TYPE = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_RENDERED_TYPE = pa.struct(
    [("formatted", pa.string()), ("loss_spans", pa.list_(_SPAN_TYPE))]
)


class ChatFormat:
    """A chat template with escaping that prevents messages from injecting control tokens.

    In roles and texts, backslashes are doubled and a backslash is inserted after the first character of
    each control token. The token then never appears verbatim, so a tokenizer can't treat it as special.
    """

    def __init__(
        self,
        template: str,
        controls: Sequence[str],
        constants: Mapping[str, str | int | bool] | None = None,
    ):
        if not controls or any(
            len(control) < 2 or "\\" in control for control in controls
        ):
            raise ValueError(
                "give control strings of at least two characters, without backslashes"
            )
        self.template = Template(template, constants)
        control_pattern = "|".join(map(re.escape, controls))
        self._needs_backslash = re.compile(
            rf"\\|(?={control_pattern}).", re.DOTALL | re.IGNORECASE
        )

    def escape(self, text: str) -> str:
        return self._needs_backslash.sub(r"\g<0>\\", text)

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)

    def render(
        self,
        messages: Sequence[tuple[str, str]],
        start: int = 0,
        total: int | None = None,
    ) -> RenderResult:
        return self.template.render(
            [(self.escape(role), self.escape(text)) for role, text in messages],
            start,
            total,
        )


TAGGED_TURNS = ChatFormat(
    """
    {%- for message in messages -%}
        {{ "<turn>" + "<role>" }}{{ message.role }}</role>
        {%- if message.role == trained_role -%}
            {% generation %}{{ message.content }}{% endgeneration %}
        {%- else -%}
            {{ message.content }}
        {%- endif -%}
        </turn>{{ "" if loop.last else "\\n" }}
    {%- endfor -%}
    """,
    controls=["<turn>", "</turn>", "<role>", "</role>"],
    constants={"trained_role": "assistant"},
)


def parse_tagged_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse text rendered by ``TAGGED_TURNS`` back into (role, text) pairs."""
    turns = re.findall(r"<turn><role>(.*?)</role>(.*?)</turn>", formatted, re.DOTALL)
    return [
        (ChatFormat.unescape(role), ChatFormat.unescape(text)) for role, text in turns
    ]


def format_conversations(
    turns_df: DataFrame,
    chat_format: ChatFormat = TAGGED_TURNS,
    part_turns: int = TURNS_PER_PART,
) -> DataFrame:
    """Render conversations from ``conv_id``, ``turn``, ``role`` and ``text``, dropping other columns.

    A conversation whose turn numbers are below ``part_turns`` produces one row. A longer one produces a row
    per range of ``part_turns`` turn numbers, rendered in parallel; concatenating them in ``first_turn``
    order gives the full text. Each row covers ``n_turns`` of the conversation's ``total_turns`` and
    holds the ``formatted`` text and ``loss_spans``, the code point ranges to train on.

    Null roles and texts are treated as empty, and rows with a null ``conv_id`` form one conversation. Null
    turn numbers sort last, ties are broken by role and text, and rows are not deduplicated.
    """

    def render_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), _RENDER_BATCH_ROWS):
                results = [
                    chat_format.render(
                        list(zip(part["role"], part["text"])),
                        part["first_turn"],
                        part["total_turns"],
                    )
                    for part in batch[start : start + _RENDER_BATCH_ROWS].to_pylist()
                ]
                yield pa.array(
                    [(result.text, result.spans) for result in results], _RENDERED_TYPE
                )

    sanitized_df = turns_df.select(
        "conv_id",
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text("text").alias("text"),
    )
    turn_bucket = coalesce(expr(f"turn div {part_turns}"), lit(2**63 - 1))
    indexed_df = with_row_index(
        sanitized_df,
        "conv_id",
        turn_bucket,
        ["turn", "role", "text"],
        "at",
        cell="stretch",
    )
    parts_df = indexed_df.groupBy(
        "stretch", "conv_id", expr(f"at.index div {part_turns}")
    ).agg(
        F.min("at.index").alias("first_turn"),
        count("*").alias("n_turns"),
        F.max("at.size").alias("total_turns"),
        sort_array(collect_list(struct("at.index", "role", "text"))).alias("messages"),
    )
    render_udf = arrow_udf(
        render_batches,
        "formatted string, loss_spans array<struct<start: bigint, end: bigint>>",
    )
    message_fields = [col("messages")[name].alias(name) for name in ("role", "text")]
    rendered_col = render_udf(struct(*message_fields, "first_turn", "total_turns"))
    metadata_cols = ["conv_id", "first_turn", "n_turns", "total_turns"]
    return parts_df.select(*metadata_cols, rendered_col.alias("rendering")).select(
        *metadata_cols, "rendering.*"
    )
