"""Formatting conversations for training, as columns of bytes.

A batch of conversations becomes one buffer: segment lengths give offsets,
offsets give an index for every byte, and one gather copies marks, roles and
texts to their places.  Control strings inside roles and texts get a guard
sign after their first character, which reading back removes again.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bytes formatted at once in a task, unless one conversation is longer.
CHUNK_BYTES = 8 << 20

FORMATTED = "conv_id long, n_turns long, formatted string, loss_starts array<long>, loss_ends array<long>"


@dataclass(frozen=True)
class ChatTemplate:
    """Marks around each turn: opening, role, separator, text, end.

    ``reserved`` names further control strings that no text may contain.  Every
    control string starts with ``<`` or ``[`` and has neither later, so that
    two of them never overlap.
    """

    opening: str = "<|turn|>"
    separator: str = "<|says|>"
    end: str = "<|done|>"
    learned_role: str = "assistant"
    reserved: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
    guard: str = "~"

    def __post_init__(self):
        for control in (self.opening, self.separator, self.end, *self.reserved):
            if not re.fullmatch(r"[<\[][^<\[~][^<\[]*", control):
                raise ValueError(f"not a usable control string: {control!r}")

    def _pattern(self, guards: str) -> str:
        tails = dict.fromkeys(c[1:] for c in (self.opening, self.separator, self.end, *self.reserved))
        return rf"([<\[])({guards})({'|'.join(map(re.escape, tails))})"

    def escape(self, texts: pa.Array) -> pa.Array:
        return pc.replace_substring_regex(texts, self._pattern("~*"), r"\1~\2\3")

    def unescape(self, text: str) -> str:
        return re.sub(self._pattern("~+"), lambda m: m[1] + m[2][1:] + m[3], text)

    def turns(self, formatted: str) -> list[tuple[str, str]]:
        """The roles and texts that were formatted."""
        found = re.findall(f"{re.escape(self.opening)}(.*?){re.escape(self.separator)}(.*?){re.escape(self.end)}",
                           formatted, re.DOTALL)
        return [(self.unescape(role), self.unescape(text)) for role, text in found]


def _bytes_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The values of a string column as one byte array, and their bounds."""
    column = column.cast(pa.large_string())
    _, offsets, values = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    return (np.frombuffer(values, np.uint8) if values else np.zeros(0, np.uint8)), bounds


def assemble(roles: pa.Array, texts: pa.Array, turn_bounds: np.ndarray, template: ChatTemplate):
    """Formats conversations whose turns lie between consecutive bounds.

    Returns the formatted strings and, for each, the code-point spans of the
    learned role's texts.
    """
    marks = [m.encode() for m in (template.opening, template.separator, template.end)]
    learned = pc.equal(roles, template.learned_role).to_numpy(zero_copy_only=False)
    role_bytes, role_at = _bytes_of(template.escape(roles))
    text_bytes, text_at = _bytes_of(template.escape(texts))
    source = np.concatenate([np.frombuffer(b"".join(marks), np.uint8), role_bytes, text_bytes])
    mark_at = np.cumsum([0, *map(len, marks)])
    n = len(roles)
    begin, length = np.empty((n, 5), np.int64), np.empty((n, 5), np.int64)
    for column, mark in ((0, 0), (2, 1), (4, 2)):
        begin[:, column], length[:, column] = mark_at[mark], len(marks[mark])
    begin[:, 1], length[:, 1] = mark_at[3] + role_at[:-1], np.diff(role_at)
    begin[:, 3], length[:, 3] = mark_at[3] + len(role_bytes) + text_at[:-1], np.diff(text_at)
    target = np.concatenate([[0], np.cumsum(length.ravel())])
    gather = np.repeat(begin.ravel() - target[:-1], length.ravel()) + np.arange(target[-1])
    out = source[gather]

    points = np.concatenate([[0], np.cumsum((out & 0xC0) != 0x80)])
    edges = target[5 * turn_bounds]
    formatted = pa.LargeStringArray.from_buffers(
        len(turn_bounds) - 1, pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(out))
    base = np.repeat(points[edges[:-1]], np.diff(turn_bounds))[learned]
    starts, ends = points[target[3:-1:5]][learned] - base, points[target[4::5]][learned] - base
    spans = np.concatenate([[0], np.cumsum(learned)])[turn_bounds].astype(np.int32)
    return (formatted.cast(pa.string()), pa.ListArray.from_arrays(pa.array(spans), pa.array(starts)),
            pa.ListArray.from_arrays(pa.array(spans), pa.array(ends)))


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One formatted string for each conversation.

    ``turns`` has conv_id, turn, role and text; other columns are not read.
    Turns stand in the order of turn, then role, then text, nulls first, and
    repeated rows are repeated turns.  Null roles and texts are empty.  Rows
    without conv_id form one conversation.  loss_starts and loss_ends are the
    code-point spans of the texts to learn from.  An empty table gives no rows.

    A conversation is one training example and must fit a single string, so it
    is gathered whole; different conversations spread over all tasks.
    """
    gathered = (turns.select(F.col("conv_id").cast("long"), F.struct(
        F.col("turn"), F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).alias("_turn"))
        .groupBy("conv_id").agg(F.sort_array(F.collect_list("_turn")).alias("_turns"))
        .select("conv_id", F.col("_turns.role").alias("roles"), F.col("_turns.text").alias("texts")))

    def chunks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        texts = batch.column(2)
        size = np.concatenate([[0], np.cumsum(pc.binary_length(texts.values).to_numpy())])[texts.offsets.to_numpy()]
        low = 0
        while low < len(batch):
            high = max(low + 1, int(np.searchsorted(size, size[low] + CHUNK_BYTES, "right")) - 1)
            yield batch.slice(low, high - low)
            low = high

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                roles, texts = part.column(1), part.column(2)
                bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(texts).to_numpy())])
                formatted, starts, ends = assemble(roles.flatten(), texts.flatten(), bounds, template)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(np.diff(bounds)), formatted, starts, ends],
                    ["conv_id", "n_turns", "formatted", "loss_starts", "loss_ends"])

    return gathered.mapInArrow(build, FORMATTED)


def read_back(formatted: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Digests of what formatted conversations say, taken from the output alone.

    turns_sha256 covers role, line feed, text, line feed of each turn;
    loss_sha256 and loss_chars cover the text under the loss spans.  Compare
    them with digests of the source to prove that nothing was lost.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conv_id, text, starts, ends in zip(*(batch.column(c).to_pylist() for c in range(4))):
                turns = template.turns(text)
                said = "".join(f"{role}\n{words}\n" for role, words in turns)
                loss = "".join(template.unescape(text[a:b]) for a, b in zip(starts, ends))
                rows.append((conv_id, len(turns), hashlib.sha256(said.encode()).hexdigest(), len(loss),
                             hashlib.sha256(loss.encode()).hexdigest(), len(text)))
            names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in rows], schema=pa.schema(
                [(n, pa.string() if n.endswith("sha256") else pa.int64()) for n in names]))

    return formatted.select("conv_id", "formatted", "loss_starts", "loss_ends").mapInArrow(
        digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                "formatted_chars long")
