"""Token counts of the fields and lines of a document, from one encoding of it.

The fields of a document are encoded together, as a model reads them. Each
token covers a span of the joined text; spans are matched with those of the
sections, and a rule says which section counts a token that crosses a border.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from margelle.llm.encoding import text_encoder

SCHEMA = "doc_id long, field string, line int, start long, end long, n_tokens double"
RULES = ("first", "most", "shared")
_LINE = re.compile(r"[^\n]*\n|[^\n]+")


@lru_cache(maxsize=2)
def _token_bytes(tokenizer: str) -> np.ndarray:
    """How many bytes of text each id stands for."""
    tokenizer = text_encoder(tokenizer).tokenizer
    sizes = np.zeros(tokenizer.get_vocab_size(with_added_tokens=True), np.int64)
    for token, number in tokenizer.get_vocab(with_added_tokens=False).items():
        sizes[number] = len(token)  # one character stands for one byte
    for number, token in tokenizer.get_added_tokens_decoder().items():
        sizes[number] = len(token.content.encode())
    return sizes


def allocate(token_ends: np.ndarray, section_ends: np.ndarray, rule: str) -> np.ndarray:
    """Tokens counted for each section, from the byte offsets where both end.

    `first` counts a crossing token where it starts, `most` where most of its
    bytes are (the earlier section if equal), `shared` by its bytes in each.
    """
    counts = np.zeros(len(section_ends))
    token_starts = np.concatenate([[0], token_ends[:-1]])
    first = np.searchsorted(section_ends, token_starts, "right")
    last = np.searchsorted(section_ends, token_ends, "left")
    whole = (first == last) if rule != "first" else np.ones(len(first), bool)
    counts += np.bincount(first[whole], minlength=len(counts))
    for k in np.flatnonzero(~whole):
        borders = np.clip(np.concatenate([[0], section_ends])[first[k] : last[k] + 2], token_starts[k], token_ends[k])
        shares = np.diff(borders) / (token_ends[k] - token_starts[k])
        if rule == "most":
            shares = (np.arange(len(shares)) == shares.argmax()).astype(float)
        counts[first[k] : last[k] + 1] += shares
    return counts


def _counted(tokenizer: str, fields: tuple[str, ...], separator: str, rule: str):
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, sizes = text_encoder(tokenizer), _token_bytes(tokenizer)
        for batch in batches:
            out = []
            columns = [batch[f"f{k}"] for k in range(len(fields))]
            for row, doc in enumerate(batch["doc_id"].to_pylist()):
                names, parts = [], []
                for k, column in enumerate(columns):
                    text = (column[row].as_py() or "") + separator * (k < len(columns) - 1)
                    lines = _LINE.findall(text) or [""]
                    names += [(fields[k], n) for n in range(len(lines))]
                    parts += lines
                ids = np.frombuffer(encoder.encode("".join(parts)), "<u4")
                byte_ends = np.cumsum([len(x.encode()) for x in parts])
                counts = allocate(np.cumsum(sizes[ids]), byte_ends, rule)
                end = 0
                for (field, line), part, n in zip(names, parts, counts.tolist()):
                    out.append((doc, field, line, end, end + len(part), n))
                    end += len(part)
            if out:
                kinds = [pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.float64()]
                names = ["doc_id", "field", "line", "start", "end", "n_tokens"]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names=names)

    return counted


def count_section_tokens(
    docs: DataFrame, tokenizer: str, fields: tuple[str, ...] = ("text",), separator: str = "\n", rule: str = "first"
) -> DataFrame:
    """Tokens of every line of every field; one row each.

    A document is its `fields` joined by `separator`, which belongs to the field
    before it, as a line break does to its line. `start` and `end` are code
    points in the joined text. `rule` (see `allocate`) settles tokens that cross
    a border; a document's counts always add up to its tokens. A null or empty
    field has one empty line; other columns are not read.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    columns = [F.col(name).cast("string").alias(f"f{k}") for k, name in enumerate(fields)]
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), *columns)
    return rows.mapInArrow(_counted(tokenizer, tuple(fields), separator, rule), SCHEMA)
