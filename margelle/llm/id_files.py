"""Token ids as ORC files: one row per document, in document order.

ORC keeps the ids of a stripe run-length and bit-packed, with row indexes and a
Bloom filter on `doc_id`, so that readers take stripes in parallel and skip
those without the documents they want.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from margelle.llm.encoding import text_encoder

# Ids held before a batch of rows is handed on.
BATCH_IDS = 2_000_000
ORC_OPTIONS = {
    "compression": "snappy",
    "orc.create.index": "true",
    "orc.row.index.stride": "1000",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}


def _encoded(tokenizer: str, end_id: int):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = text_encoder(tokenizer), TaskContext.get().partitionId()
        end, before = np.array([end_id], "<u4").tobytes(), 0

        def rows(docs: list, ids: list[bytes], before: int) -> pa.RecordBatch:
            offsets = np.cumsum([0] + [len(x) // 4 for x in ids])
            values = np.frombuffer(b"".join(ids), "<u4").astype(np.int32)
            return pa.RecordBatch.from_arrays(
                [
                    pa.array(docs, pa.int64()),
                    pa.array(np.full(len(docs), part, np.int32)),
                    pa.array(offsets[:-1] + before),
                    pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values)),
                ],
                names=["doc_id", "part", "part_start", "ids"],
            )

        for batch in batches:
            docs, ids, held = [], [], 0
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                docs.append(doc)
                ids.append(encoder.encode(text.as_py()) + end)
                held += len(ids[-1]) // 4
                if held >= BATCH_IDS:
                    yield rows(docs, ids, before)
                    docs, ids, before, held = [], [], before + held, 0
            if docs:
                yield rows(docs, ids, before)
                before += held

    return encode


def write_id_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode every text, append `end_id` and write the ids to ORC files at `path`.

    Rows lie in ascending `doc_id` order within and across files (a null id
    first, repeated ids by text); `part` and `part_start` say which file a
    document is in and how many ids of that file come before it. A null or empty
    text is the end id alone. Other columns of `docs` are not read.
    """
    ordered = (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    schema = "doc_id long, part int, part_start long, ids array<int>"
    ordered.mapInArrow(_encoded(tokenizer, end_id), schema).write.options(**ORC_OPTIONS).orc(path)


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch["ids"]
        values, offsets = ids.values.to_numpy(zero_copy_only=False).astype("<u4"), ids.offsets.to_numpy()
        sums = [zlib.crc32(values[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["part"], batch["part_start"], pa.array(np.diff(offsets), pa.int64()), pa.array(sums, pa.int64())],
            names=["doc_id", "part", "part_start", "n_tokens", "ids_crc32"],
        )


def read_id_index(spark: SparkSession, path: str) -> DataFrame:
    """Where each document's ids lie in the files at `path`, read from the files:
    `doc_id, start` (ids of all documents before it), `n_tokens, ids_crc32`."""
    stored = spark.read.schema("doc_id long, part int, part_start long, ids array<int>").orc(path)
    found = stored.mapInArrow(_checksums, "doc_id long, part int, part_start long, n_tokens long, ids_crc32 long")
    sizes = stored.groupBy("part").agg(F.sum(F.size("ids").cast("long")).alias("ids"))  # one row per file
    before = F.coalesce(F.sum("ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return found.join(sizes.select("part", before.alias("before")), "part").select(
        "doc_id", (F.col("before") + F.col("part_start")).alias("start"), "n_tokens", "ids_crc32"
    )
