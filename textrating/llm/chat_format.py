"""Formats conversations for training, with a mask over what the assistant says.

Turns are written as ``<|start|>role<|text|>text<|end|>``. Control strings inside roles
and texts are escaped by a backslash after their first character, so they can't be taken
for markers and are restored exactly. Whole batches are assembled by column: numpy works
out how long each segment is, where it starts in the output and where each byte goes, and
roles and texts are copied into one buffer that Arrow then uses as it is.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, TEXT, END = b"<|start|>", b"<|text|>", b"<|end|>"

#: Markers of this template and those that common chat tokenizers read as control tokens.
CONTROL = ("<|", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
_CONTROL = "|".join(re.escape(x[0]) + r"\\*" + re.escape(x[1:]) for x in CONTROL)
#: The last backslash put into a control string: each first character with the rest that belongs to it.
_ESCAPED = re.compile("|".join(rf"(?<={re.escape(x[0])})\\(?=\\*{re.escape(x[1:])})" for x in CONTROL))

FORMATTED = "conv_id long, n_turns long, formatted string, loss array<struct<start:long,end:long>>"


def escape(texts: pa.Array) -> pa.Array:
    """Texts with a backslash more in every control string; nulls become empty."""
    texts = pc.fill_null(texts, "")
    if not pc.any(pc.match_substring_regex(texts, _CONTROL)).as_py():
        return texts
    for control in CONTROL:
        first, rest = re.escape(control[0]), re.escape(control[1:])
        texts = pc.replace_substring_regex(texts, f"({first})(\\\\*{rest})", r"\1\\\2")
    return texts


def unescape(text: str) -> str:
    return _ESCAPED.sub("", text) if "\\" in text else text


def _bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and the length of each."""
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    return data[offsets[0]:offsets[-1]], np.diff(offsets)


def assemble(roles: pa.Array, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All turns in one buffer, with the end of each turn and the start of each text."""
    n = len(roles)
    (role_bytes, role_len), (text_bytes, text_len) = _bytes(escape(roles)), _bytes(escape(texts))
    lengths = np.empty((n, 5), np.int64)
    lengths[:, 0], lengths[:, 2], lengths[:, 4] = len(START), len(TEXT), len(END)
    lengths[:, 1], lengths[:, 3] = role_len, text_len
    ends = np.cumsum(lengths.ravel()).reshape(n, 5)
    starts = ends - lengths
    out = np.empty(int(ends[-1, -1]) if n else 0, np.uint8)
    for column, marker in ((0, START), (2, TEXT), (4, END)):
        out[starts[:, column, None] + np.arange(len(marker))] = np.frombuffer(marker, np.uint8)
    for column, data, length in ((1, role_bytes, role_len), (3, text_bytes, text_len)):
        before = np.cumsum(length) - length
        out[np.repeat(starts[:, column] - before, length) + np.arange(len(data))] = data
    return out, ends[:, 4], starts[:, 3]


def _conversations(rows: pa.Table) -> pa.RecordBatch:
    """One row for each conversation of the table, which holds whole ones in order."""
    rows = rows.combine_chunks()
    ids = rows["conv_id"]
    ids = ids.combine_chunks() if isinstance(ids, pa.ChunkedArray) else ids
    key, known = pc.fill_null(ids, 0).to_numpy(), ids.is_valid().to_numpy(zero_copy_only=False)
    role, text = (rows[c].combine_chunks() if rows[c].num_chunks != 1 else rows[c].chunk(0) for c in ("role", "text"))
    out, ends, text_starts = assemble(role, text)
    first = np.flatnonzero(np.append(True, (key[1:] != key[:-1]) | (known[1:] != known[:-1])))
    last = np.append(first[1:], len(key))
    offsets = np.append(0, ends[last - 1])
    formatted = pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(out)).cast(pa.string())
    spoken = np.flatnonzero(pc.fill_null(pc.equal(role, "assistant"), False).to_numpy(zero_copy_only=False))
    owner = np.searchsorted(first, spoken, "right") - 1
    spans = pa.StructArray.from_arrays(
        [pa.array(text_starts[spoken] - offsets[owner]), pa.array(ends[spoken] - len(END) - offsets[owner])], ["start", "end"])
    loss = pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(len(first) + 1)).astype(np.int32)), spans)
    return pa.RecordBatch.from_arrays([ids.take(pa.array(first)), pa.array((last - first).astype(np.int64)), formatted, loss],
                                      ["conv_id", "n_turns", "formatted", "loss"])


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Holds back the last conversation of each batch until it is complete."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        ids = batch.column(0)
        last = ids[len(ids) - 1].as_py()
        other = pc.invert(pc.is_null(ids) if last is None else pc.fill_null(pc.equal(ids, last), False))
        cut = int(np.flatnonzero(np.append(True, other.to_numpy(zero_copy_only=False)))[-1])
        if held and (cut or held[-1].column(0)[0].as_py() != last):
            yield _conversations(pa.Table.from_batches([*held, batch.slice(0, cut)]))
            held = []
        elif cut:
            yield _conversations(pa.Table.from_batches([batch.slice(0, cut)]))
        held.append(batch.slice(cut))
    if held:
        yield _conversations(pa.Table.from_batches(held))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row for each conversation: conv_id, n_turns, formatted, loss.

    ``loss`` lists the byte ranges of ``formatted`` that the assistant says. Rows go by
    turn, then role and text, so reruns agree; repeated rows are turns of their own. Null
    roles and texts count as empty, and rows without conv_id form one conversation. Other
    columns are ignored.
    """
    columns = [F.col("conv_id").cast("long").alias("conv_id"), F.col("turn"), F.col("role").cast("string"), F.col("text").cast("string")]
    ordered = turns.select(*columns).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select("conv_id", "role", "text").mapInArrow(_format, FORMATTED)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) pairs of a formatted conversation."""
    turns = formatted.split(START.decode())[1:]
    parts = (turn.removesuffix(END.decode()).split(TEXT.decode()) for turn in turns)
    return [(unescape(role), unescape(text)) for role, text in parts]


def conversations_report(turns: DataFrame) -> DataFrame:
    """Per conversation, what reading its formatted text back gives, as counts and digests."""
    import hashlib

    import pandas as pd

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for conv, text, loss in zip(batch["conv_id"], batch["formatted"], batch["loss"], strict=True):
                said, data = hashlib.sha256(), text.encode()
                turns = read_turns(text)
                for role, content in turns:
                    said.update(f"{role}\n{content}\n".encode())
                masked = "".join(unescape(data[x["start"]:x["end"]].decode()) for x in loss)
                rows.append((conv, len(turns), said.hexdigest(), len(masked), hashlib.sha256(masked.encode()).hexdigest(), len(text)))
            yield pd.DataFrame(rows, columns=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]).astype({"conv_id": "Int64"})

    return format_conversations(turns).mapInPandas(
        read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
