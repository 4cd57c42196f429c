"""Format conversations for training with any chat template, and compute their loss spans.

The template is treated as a black box. It is applied to the first turn, then the first two, and so
on, and a turn's span is the text its rendering appends to the previous one. A template *rewrites
history* if a rendering does not start with the previous one, for example because it drops earlier
reasoning. This is flagged, since the model would see different contexts in training and in serving.
"""

from bisect import bisect_left
from collections.abc import Collection, Iterator, Sequence
from itertools import chain, groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from raincheck.llm.batches import MAX_BATCH_LENGTH, rows_of
from raincheck.llm.chat_templates import Template, Turn, tagged_template
from raincheck.llm.columns import text_or_empty

_SPANS_TYPE = "array<struct<start: int, end: int>>"
_OUTPUT_SCHEMA = f"""conv_id long, section long, piece int, is_whole boolean, n_turns int,
    text string, turn_spans {_SPANS_TYPE}, loss_spans {_SPANS_TYPE}, rewrites_history boolean"""


class RenderedConversation(NamedTuple):
    """A formatted conversation. ``turn_spans`` is None if the template rewrites history."""

    text: str
    turn_spans: list[tuple[int, int]] | None
    loss_spans: list[tuple[int, int]]
    rewrites_history: bool


def format_conversations(
    turns: DataFrame,
    template: Template = tagged_template,
    trained_roles: Collection[str] = ("assistant",),
    max_turns: int = 128,
    max_chars: int = 2**18,
) -> DataFrame:
    """Render ``conv_id``, ``turn``, ``role`` and ``text`` as training samples. Other columns are ignored.

    Returns ``conv_id``, ``section``, ``piece``, ``is_whole``, ``n_turns`` and the fields of
    ``RenderedConversation``. Turns are numbered from 0, and each range of ``max_turns`` turn numbers
    forms a section that is rendered independently. This distributes long conversations across tasks
    and keeps the runtime linear in their length. A section starts a new chunk (``piece``) after
    ``max_chars`` of text, or if duplicate turn numbers give it more than ``max_turns`` turns. Turns are
    never truncated or dropped. ``is_whole`` is true if section 0 holds the entire conversation in a
    single chunk.

    Rows are not deduplicated. Ties on turn number are broken by role and then text, and turns with a
    null number come last, in the null section. A null role or text is treated as empty, and rows with
    a null ``conv_id`` form one conversation.
    """
    if max_turns < 1 or max_chars < 0:
        raise ValueError("a section needs room for one turn at least")
    output_schema = StructType.fromDDL(_OUTPUT_SCHEMA)
    arrow_schema = to_arrow_schema(output_schema)

    def render_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        samples, buffered_chars = [], 0
        for (conv_id, section), rows in groupby(rows_of(batches), itemgetter(0, 1)):
            first_row = next(rows)
            is_only_section = section == 0 and first_row[-1] is not None
            section_turns = (
                Turn(role, text)
                for *_, role, text in chain([first_row], rows)
                if text is not None
            )
            for chunk_index, (chunk, is_last) in enumerate(
                _chunk_turns(section_turns, max_turns, max_chars)
            ):
                rendered = render_conversation(chunk, template, trained_roles)
                is_whole = is_only_section and is_last and chunk_index == 0
                samples.append(
                    (conv_id, section, chunk_index, is_whole, len(chunk), *rendered)
                )
                if (
                    buffered_chars := buffered_chars + len(rendered.text) + 1
                ) >= MAX_BATCH_LENGTH:
                    yield pa.record_batch(list(zip(*samples)), schema=arrow_schema)
                    samples, buffered_chars = [], 0
        if samples:
            yield pa.record_batch(list(zip(*samples)), schema=arrow_schema)

    turn_number = F.col("turn").cast("long")
    sections = turns.select(
        F.col("conv_id").cast("long"),
        F.floor(turn_number / max_turns).alias("section"),
        turn_number.alias("turn"),
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    # A sentinel row with null text sorts first in section 0 and signals that the conversation has more sections.
    sentinel_rows = (
        sections.where(~F.col("section").eqNullSafe(0))
        .select("conv_id", F.lit(0).alias("section"))
        .distinct()
    )
    partitioned_turns = sections.unionByName(
        sentinel_rows, allowMissingColumns=True
    ).repartition("conv_id", "section")
    return partitioned_turns.sortWithinPartitions(*sections.columns).mapInArrow(
        render_partition, output_schema
    )


def render_conversation(
    turns: Sequence[Turn], template: Template, trained_roles: Collection[str]
) -> RenderedConversation:
    """Render one conversation incrementally. Loss spans cover the text of ``trained_roles``, excluding markup."""
    previous_text, offsets, loss_spans = "", [0], []
    for index, turn in enumerate(turns):
        current_text = template(turns[: index + 1])
        if not current_text.startswith(previous_text):
            return _render_rewritten(turns, template, trained_roles)
        if turn.role in trained_roles:
            loss_spans += _find_text_span(
                turns[: index + 1], index, template, current_text
            )
        previous_text = current_text
        offsets.append(len(current_text))
    return RenderedConversation(
        previous_text, list(pairwise(offsets)), loss_spans, False
    )


def _chunk_turns(
    turns: Iterator[Turn], max_turns: int, max_chars: int
) -> Iterator[tuple[list[Turn], bool]]:
    """Split turns into chunks, yielding ``(chunk, is_last)`` pairs."""
    chunk, n_chars = [], 0
    for turn in turns:
        if len(chunk) >= max_turns or n_chars > max_chars:
            yield chunk, False
            chunk, n_chars = [], 0
        chunk.append(turn)
        n_chars += len(turn.text)
    if chunk:
        yield chunk, True


def _render_rewritten(
    turns: Sequence[Turn], template: Template, trained_roles: Collection[str]
) -> RenderedConversation:
    """Render a conversation whose template rewrites history.

    Offsets from earlier renderings are invalid, so each loss span is located in the final text.
    """
    text = template(turns)
    trained_indices = (
        index for index, turn in enumerate(turns) if turn.role in trained_roles
    )
    return RenderedConversation(
        text,
        None,
        [
            span
            for index in trained_indices
            for span in _find_text_span(turns, index, template, text)
        ],
        True,
    )


def _find_text_span(
    turns: Sequence[Turn], index: int, template: Template, rendered_text: str
) -> list[tuple[int, int]]:
    """Locate a turn's text by substituting two placeholders and finding the common prefix and suffix.

    Returns no span if the template omits the text or wraps it differently from the placeholders.
    """
    probe_a, probe_b = (
        template(
            [*turns[:index], Turn(turns[index].role, placeholder), *turns[index + 1 :]]
        )
        for placeholder in "ab"
    )
    prefix_len = _common_prefix_length(probe_a, probe_b)
    suffix_len = _common_prefix_length(probe_a[::-1], probe_b[::-1])
    context_matches = rendered_text.startswith(
        probe_a[:prefix_len]
    ) and rendered_text.endswith(probe_a[len(probe_a) - suffix_len :], prefix_len)
    return (
        [(prefix_len, len(rendered_text) - suffix_len)]
        if context_matches and probe_a != probe_b
        else []
    )


def _common_prefix_length(left: str, right: str) -> int:
    return bisect_left(
        range(len(left)), True, key=lambda i: not right.startswith(left[: i + 1])
    )
