"""Render conversations with a chat template, and read them back."""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from lamina.llm.chat_template import compile_template, undo_one_line, unescape

START, END = "<|im_start|>", "<|im_end|>"

CHAT_TEMPLATE = (
    "{% for message in messages %}"
    "{{ '<|im_start|>' + (message.role | line) + '\\n' }}"
    "{% if message.role == 'assistant' %}{% generation %}{{ message.text }}{% endgeneration %}"
    "{% else %}{{ message.text }}{% endif %}"
    "{{ '<|im_end|>' + '\\n' }}"
    "{% endfor %}"
)

FORMATTED = "conv_id long, part long, piece string, learned boolean"
DIGEST = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
          "formatted_chars long")
BATCH = 4096


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def _batches(rows: Iterator[tuple], names: list[str], types: list[pa.DataType]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(list(zip(names, types)))
    for some in itertools.batched(rows, BATCH):
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*some), types)], schema=schema)


def format_conversations(turns: DataFrame, template: str = CHAT_TEMPLATE) -> DataFrame:
    """Render each conversation; its output is the concatenation of ``piece`` by ``part``.

    ``learned`` marks the pieces inside the template's generation blocks, which
    are the loss mask. Needs conv_id, turn, role and text; a conversation's rows
    are ordered by turn (NULL first), equal turns by role and text, and repeated
    rows are kept. NULL role or text is an empty string; rows without conv_id
    form one conversation. An empty table gives no rows. Rows stream through
    the template in order, so a conversation may be longer than memory. The
    result comes sorted by conv_id and part within its partitions.
    """
    ordered = (turns.select("conv_id", "turn", "role", "text").repartition("conv_id")
               .sortWithinPartitions("conv_id", "turn", "role", "text"))

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = compile_template(template)

        def rows() -> Iterator[tuple]:
            for conv_id, own in itertools.groupby(_rows(batches), key=lambda r: r["conv_id"]):
                messages = ({"role": r["role"] or "", "text": r["text"] or ""} for r in own)
                for part, (piece, learned) in enumerate(pieces(messages)):
                    yield conv_id, part, piece, learned
        return _batches(rows(), ["conv_id", "part", "piece", "learned"],
                        [pa.int64(), pa.int64(), pa.string(), pa.bool_()])

    return ordered.mapInArrow(render, FORMATTED)


def digest_formatted(formatted: DataFrame) -> DataFrame:
    """Read conversations back from the output of ``format_conversations``.

    Per conversation: number of turns, a SHA-256 over role, newline, text and
    newline of each turn, the length and SHA-256 of all text under the loss
    mask, and the length of the formatted output. Turns are found by their
    control strings and unescaped. Expects the default template's marks, and
    the rows in the order in which that function gives them.
    """
    def read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for conv_id, own in itertools.groupby(_rows(batches), key=lambda r: r["conv_id"]):
                turns, loss = hashlib.sha256(), hashlib.sha256()
                n = learned = total = 0
                waiting = ""
                for r in own:
                    total += len(r["piece"])
                    waiting += r["piece"]
                    if r["learned"]:
                        text = unescape(r["piece"])
                        learned += len(text)
                        loss.update(text.encode())
                    while (end := waiting.find(END)) >= 0:
                        role, _, text = waiting[waiting.index(START) + len(START):end].partition("\n")
                        turns.update(f"{unescape(undo_one_line(role))}\n{unescape(text)}\n".encode())
                        n += 1
                        waiting = waiting[end + len(END):]
                yield conv_id, n, turns.hexdigest(), learned, loss.hexdigest(), total
        return _batches(rows(), [c.split()[0] for c in DIGEST.split(", ")],
                        [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()])

    return formatted.mapInArrow(read_back, DIGEST)
