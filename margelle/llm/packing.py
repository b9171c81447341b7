"""Packing documents into training sequences of several lengths.

Documents go to the shortest context size (tier) that holds them. Each tier is
packed in turn, longest first; what room a window has left is filled with whole
documents of the same or shorter tiers, and at last by cutting one. Windows of
the shorter tiers are exactly full, and sequences of one tier are numbered into
steps of equal token counts.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from margelle.llm.encoding import text_encoder

# Context sizes in tokens: powers of two, ascending.
TIERS = (128, 256, 512, 1024)
# Room in a longest window that is padded rather than filled by cutting a document.
LEAST_CUT = 8
# Tokens packed together; a task holds no more than this and one document.
BLOCK_TOKENS = 4_000_000
STEP_TOKENS = 65_536

SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
    "sequence_id long, offset long, tier int, step_id long"
)

Piece = tuple[int, int, int]  # length, document, start


def pack(lengths: list[int], tiers: tuple[int, ...] = TIERS, least_cut: int = LEAST_CUT) -> list[tuple[int, list[Piece]]]:
    """Windows (size, pieces) that hold every token of documents of the given lengths once."""
    top, windows, rest = tiers[-1], [], []
    for doc, n in enumerate(lengths):
        whole = n - n % top
        windows += [(top, [(top, doc, start)]) for start in range(0, whole, top)]
        if n > whole:
            rest.append((n - whole, doc, whole))
    rest.sort()
    while rest:
        size = tiers[bisect_left(tiers, rest[-1][0])]
        window = [rest.pop()]
        room = size - window[0][0]
        while room and rest:
            at = bisect_right(rest, (room, len(lengths), 0)) - 1
            if at >= 0:
                piece = rest.pop(at)
            elif size == top and room < least_cut:
                break
            else:
                n, doc, start = rest.pop()
                piece = (room, doc, start)
                insort(rest, (n - room, doc, start + room))
            window.append(piece)
            room -= piece[0]
        if room and (size < top or room >= least_cut):
            windows += _halved(window, size - room)
        else:
            windows.append((size, window))
    return windows


def _halved(window: list[Piece], held: int) -> Iterator[tuple[int, list[Piece]]]:
    """The last, partly filled window as full ones of ever smaller powers of two."""
    pieces = window[::-1]
    while held:
        size = room = 1 << (held.bit_length() - 1)
        full = []
        while room:
            n, doc, start = pieces.pop()
            if n > room:
                pieces.append((n - room, doc, start + room))
                n = room
            full.append((n, doc, start))
            room -= n
        yield size, full
        held -= size


def _packed(tokenizer: str, end_id: int, tiers: tuple[int, ...], least_cut: int):
    def rows(docs: list, ids: list[np.ndarray], first: int, steps: Counter) -> tuple[pa.RecordBatch, int]:
        out = []
        windows = pack([len(x) for x in ids], tiers, least_cut)
        for number, (size, pieces) in enumerate(windows):
            step = first - first % (1 << 33) + (size.bit_length() << 28) + steps[size] * size // STEP_TOKENS
            steps[size] += 1
            offset = 0
            for n, doc, start in pieces:
                crc = zlib.crc32(ids[doc][start : start + n])
                out.append((docs[doc], start, n, crc, len(ids[doc]), first + number, offset, size, step))
                offset += n
        kinds = [pa.int64()] * 7 + [pa.int32(), pa.int64()]
        columns = [pa.array(c, kind) for c, kind in zip(zip(*out), kinds)]
        return pa.RecordBatch.from_arrays(columns, names=[c.split()[0] for c in SCHEMA.split(", ")]), len(windows)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = text_encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        first, steps = TaskContext.get().partitionId() << 33, Counter()
        docs, ids, held = [], [], 0
        for batch in batches:
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                docs.append(doc)
                ids.append(np.frombuffer(encoder.encode(text.as_py()) + end, "<u4"))
                held += len(ids[-1])
                if held >= BLOCK_TOKENS:
                    batch_out, n = rows(docs, ids, first, steps)
                    yield batch_out
                    first, docs, ids, held = first + n, [], [], 0
        if docs:
            yield rows(docs, ids, first, steps)[0]

    return packed


def pack_documents(
    docs: DataFrame, tokenizer: str, end_id: int, tiers: tuple[int, ...] = TIERS, least_cut: int = LEAST_CUT
) -> DataFrame:
    """Pack all documents into sequences; one row per piece of a document.

    `start` and `length` say which of the document's `doc_tokens` ids the piece
    holds, `sequence_id` and `offset` where it lies; `tier` is the length of the
    sequence, `step_id` its group of equally long sequences. Documents are packed
    with others of the same input partition, so nothing is shuffled and a lost
    task makes the same sequences again. A null or empty text is its end id
    alone. Repeated rows are packed like any others; other columns are not read.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(_packed(tokenizer, end_id, tuple(tiers), least_cut), SCHEMA)
