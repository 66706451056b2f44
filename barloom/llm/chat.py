"""Chat formatting by columnar byte assembly, with loss masks and reversible escaping.

No per-turn strings are built. Offsets are computed from the lengths of all segments in a batch, and each segment
type is then scattered into one preallocated Arrow buffer, which directly backs the output column.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, octet_length, sort_array
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barloom.llm.batches import (
    byte_view,
    chunk_slices,
    lengths_to_offsets,
    expand_ranges,
    iter_groups,
    whole_text,
)
from barloom.operators.ordered import numbered
from barloom.operators.slices import Ordering
from barloom.sources.scratch import materialize

ESCAPE = "\N{SYMBOL FOR ESCAPE}"
TURNS_PER_PART = 1024
# Turns with the same number and role are ordered by a text prefix of this length, and then by a hash.
_TIEBREAK_CHARS = 64
_PART_FIELDS = "conv_id bigint, part bigint, text string, loss_spans array<struct<start: bigint, end: bigint>>"
_AUDIT_FIELDS = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
_AUDITS_PER_BATCH = 4096


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``turn_start``, role, ``role_end``, text and ``turn_end``.

    The whitespace-stripped markers and the ``reserved`` strings are control strings. Inside roles and texts,
    ``ESCAPE`` is inserted after their first character and ``ESCAPE`` itself is doubled, so a message cannot inject
    a turn. The loss is computed on the texts of ``trained_role``.
    """

    turn_start: str = "<|"
    role_end: str = "|>\n"
    turn_end: str = "</s>\n"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]")
    trained_role: str = "assistant"

    def __post_init__(self) -> None:
        for control in self.controls:
            overlaps_itself = any(
                control.endswith(control[:size]) for size in range(1, len(control))
            )
            if len(control) < 2 or overlaps_itself or ESCAPE in control:
                raise ValueError(f"The control string {control!r} cannot be escaped")

    @property
    def controls(self) -> list[str]:
        """The control strings, which only the template may emit unescaped."""
        return [
            marker.strip()
            for marker in (
                self.turn_start,
                self.role_end,
                self.turn_end,
                *self.reserved,
            )
        ]

    def escape(self, texts: pa.Array) -> pa.Array:
        """Escape every control string in ``texts``."""
        texts = pc.replace_substring(texts, ESCAPE, ESCAPE * 2)
        for control in self.controls:
            texts = pc.replace_substring(
                texts, control, control[0] + ESCAPE + control[1:]
            )
        return texts

    @staticmethod
    def unescape(text: str) -> str:
        """Undo ``escape``."""
        return (
            re.sub(f"{ESCAPE}(.)", r"\1", text, flags=re.DOTALL)
            if ESCAPE in text
            else text
        )

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Parse formatted text back into its original ``(role, text)`` pairs."""
        pattern = "(.*?)".join(
            map(re.escape, (self.turn_start, self.role_end, self.turn_end))
        )
        return [
            (self.unescape(role), self.unescape(text))
            for role, text in re.findall(pattern, formatted, re.DOTALL)
        ]


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Format ``conv_id, turn, role, text`` rows into ``conv_id, part, text, loss_spans``.

    A part holds at most ``turns_per_part`` turns. A typical conversation fits in part 0 and is shuffled once. A
    longer one is numbered and formatted across many tasks, and concatenating its parts in order gives the full text.
    ``loss_spans`` are the half-open code point ranges of the trained role's messages.

    Rows are ordered by ``turn``, nulls last, with ties broken by role and text prefix. Duplicate rows are kept as
    repeated turns. A null role or text is treated as empty, and rows with a null ``conv_id`` form one conversation.
    Other columns are ignored, and empty input returns no rows.
    """
    short, long = _split_by_turn_count(turns, turns_per_part)
    return _format_messages(short if long is None else short.union(long), template)


def audit_formatting(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Format conversations and parse the output back, as a round-trip check that nothing was lost or injected.

    Returns, per conversation: ``n_turns``; ``turns_sha256`` over role, newline, text, newline of every turn;
    ``loss_chars`` and ``loss_sha256`` of the unescaped text under the loss mask; and ``formatted_chars``. Nulls, ties
    and duplicates are handled as in ``format_conversations``. Hashing is sequential, so the parts of a long
    conversation are streamed through one task; only those parts are shuffled a second time.
    """
    short, long = _split_by_turn_count(turns, turns_per_part)
    schema = to_arrow_schema(StructType.fromDDL(_AUDIT_FIELDS))

    def audit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        audits = (
            {"conv_id": conv_id} | _audit_conversation(parts, template)
            for conv_id, parts in iter_groups(batches, "conv_id")
        )
        while rows := list(islice(audits, _AUDITS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(rows, schema)

    short_audits = _format_messages(short, template).mapInArrow(
        audit_batches, _AUDIT_FIELDS
    )
    if long is None:
        return short_audits
    sorted_parts = (
        _format_messages(long, template)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return short_audits.union(sorted_parts.mapInArrow(audit_batches, _AUDIT_FIELDS))


def _split_by_turn_count(
    turns: DataFrame, turns_per_part: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return ``conv_id, part, message`` rows for single-part conversations, and for multi-part ones if any exist."""
    normalized = turns.select(
        col("conv_id").cast("long"), "turn", whole_text("role"), whole_text()
    )
    keyed = normalized.toDF("conv_id", "turn", "role", "text").selectExpr(
        "*",
        "struct(conv_id) AS key",
        f"struct(turn IS NULL, turn, role, left(text, {_TIEBREAK_CHARS}), xxhash64(text)) AS position",
    )

    def assign_parts(df: DataFrame, part_expr: str) -> DataFrame:
        return df.selectExpr(
            "conv_id", f"{part_expr} AS part", "struct(position, role, text) AS message"
        )

    oversized = materialize(
        keyed.groupBy("key").count().where(col("count") > turns_per_part)
    )
    if oversized.isEmpty():
        return assign_parts(keyed, "0L"), None
    ranked = numbered(
        materialize(keyed.join(oversized, "key", "left_semi")),
        Ordering(("key",), ("position",)),
    )
    single_part = keyed.join(oversized, "key", "left_anti")
    return assign_parts(single_part, "0L"), assign_parts(
        ranked, f"(seq - 1) div {turns_per_part}"
    )


def _format_messages(messages: DataFrame, template: ChatTemplate) -> DataFrame:
    parts = messages.groupBy("conv_id", "part").agg(
        sort_array(collect_list("message")).alias("messages"),
        F.sum(octet_length("message.text") + octet_length("message.role")).alias(
            "n_bytes"
        ),
    )

    def assemble_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in chunk_slices(batch["n_bytes"].to_numpy()):
                yield _assemble_parts(batch[rows], template)

    return parts.mapInArrow(assemble_batches, _PART_FIELDS)


def _assemble_parts(parts: pa.RecordBatch, template: ChatTemplate) -> pa.RecordBatch:
    messages = parts["messages"].flatten()
    turn_offsets = lengths_to_offsets(parts["messages"].value_lengths().to_numpy())
    roles = messages.field("role")
    n_turns = len(messages)
    segments = [
        pa.repeat(template.turn_start, n_turns),
        template.escape(roles),
        pa.repeat(template.role_end, n_turns),
        template.escape(messages.field("text")),
        pa.repeat(template.turn_end, n_turns),
    ]
    stride = len(segments)
    byte_offsets, char_offsets = (
        lengths_to_offsets(
            np.column_stack(
                [length_fn(segment).to_numpy() for segment in segments]
            ).ravel()
        )
        for length_fn in (pc.binary_length, pc.utf8_length)
    )

    buffer = pa.allocate_buffer(int(byte_offsets[-1]))
    target = np.frombuffer(buffer, np.uint8)
    for index, segment in enumerate(segments):
        content, offsets = byte_view(segment)
        target[expand_ranges(byte_offsets[index:-1:stride], np.diff(offsets))] = content
    texts = pa.LargeStringArray.from_buffers(
        len(parts), pa.py_buffer(byte_offsets[turn_offsets * stride]), buffer
    )

    is_trained = pc.equal(roles, template.trained_role).to_numpy(zero_copy_only=False)
    part_starts = np.repeat(
        char_offsets[turn_offsets[:-1] * stride], np.diff(turn_offsets)
    )
    *_, starts, ends = (
        char_offsets[:-1].reshape(n_turns, stride) - part_starts[:, None]
    )[is_trained].T
    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    loss_spans = pa.ListArray.from_arrays(
        lengths_to_offsets(is_trained)[turn_offsets].astype(np.int32), spans
    )
    columns = [parts["conv_id"], parts["part"], texts.cast(pa.string()), loss_spans]
    return pa.record_batch(columns, ["conv_id", "part", "text", "loss_spans"])


def _audit_conversation(
    parts: Iterable[pa.RecordBatch], template: ChatTemplate
) -> dict:
    turns_digest = hashlib.sha256()
    loss_digest = hashlib.sha256()
    counts = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for part in (part for batch in parts for part in batch.to_pylist()):
        counts["formatted_chars"] += len(part["text"])
        for role, text in template.parse(part["text"]):
            counts["n_turns"] += 1
            turns_digest.update(f"{role}\n{text}\n".encode())
        for span in part["loss_spans"]:
            loss_text = template.unescape(part["text"][span["start"] : span["end"]])
            counts["loss_chars"] += len(loss_text)
            loss_digest.update(loss_text.encode())
    return counts | {
        "turns_sha256": turns_digest.hexdigest(),
        "loss_sha256": loss_digest.hexdigest(),
    }
