"""Durable outputs: the price import file, report tables, atomic publishing.

Reports and import files are read by other tools, so their path always holds
one plain version (`replacing`): a new one is written beside it and takes its
place when it is complete.

Tables that jobs merge into keep their versions instead: a run writes a new
folder and publishes it by a commit marker next to the earlier ones. Readers take
the newest marker, so a query that runs meanwhile keeps the version it began with.

A failed run changes neither. Earlier versions stay on disk until an operator
prunes them.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from margelle.constants import PRICE_IMPORT_HEADER

COMMITS = "_commits"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically (write a hidden file, rename it)."""
    jvm = spark.sparkContext._jvm
    fs, final = _fs(spark, path)
    tmp = jvm.org.apache.hadoop.fs.Path(final.getParent(), f".{final.getName()}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if not fs.rename(tmp, final):
        raise OSError(f"could not publish {path}")


def _read_text_file(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


@contextmanager
def replacing(spark: SparkSession, target: str) -> Iterator[str]:
    """A new folder to write to, which becomes `target` when the block ends.

    What was at `target` moves to the hidden folder `.NAME.replaced` beside it, so
    `target` holds exactly the new files. If the block fails, the new folder is
    deleted and `target` stays as it was. Both steps are renames: a reader that
    opens `target` between them finds nothing there and can try again.
    """
    fs, final = _fs(spark, target)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    new = path(final.getParent(), f".{final.getName()}.new-{uuid.uuid4().hex}")
    try:
        yield new.toString()
    except BaseException:
        fs.delete(new, True)
        raise
    old = path(path(final.getParent(), f".{final.getName()}.replaced"), f"{time.time_ns():020d}")
    replaced = fs.exists(final)
    if replaced:
        fs.mkdirs(old.getParent())
        if not fs.rename(final, old):
            raise OSError(f"could not move {target} aside")
    if not fs.rename(new, final):
        if replaced:
            fs.rename(old, final)
        raise OSError(f"could not put the new version at {target}")


def write_report(df: DataFrame, target: str, fmt: str = "parquet", **options) -> None:
    """Write `df` as the only content of `target`; an empty one keeps its columns."""
    with replacing(df.sparkSession, target) as folder:
        df.write.format(fmt).options(**options).save(folder)


def publish(spark: SparkSession, target: str, run_folder: str) -> None:
    """Make `target/run_folder` the current content of `target`."""
    name = f"{time.time_ns():020d}-{uuid.uuid4().hex}"
    _write_text_file(spark, f"{target}/{COMMITS}/{name}", run_folder)


def current_folder(spark: SparkSession, target: str) -> str | None:
    """The folder most recently published in `target`, or None."""
    fs, p = _fs(spark, f"{target}/{COMMITS}")
    if not fs.exists(p):
        return None
    names = sorted(
        s.getPath().getName() for s in fs.listStatus(p) if not s.getPath().getName().startswith(".")
    )
    if not names:
        return None
    folder = _read_text_file(spark, f"{target}/{COMMITS}/{names[-1]}").strip()
    return folder if folder.startswith("/") or "://" in folder else f"{target}/{folder}"


def write_table(df: DataFrame, target: str, fmt: str = "parquet") -> str:
    """Write `df` as a new version of the table at `target` and publish it.

    Returns the folder written. An empty DataFrame is written with its schema.
    """
    spark = df.sparkSession
    run = f"v-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    df.write.format(fmt).mode("errorifexists").save(f"{target}/{run}")
    publish(spark, target, run)
    return f"{target}/{run}"


def read_current(spark: SparkSession, target: str, schema=None, fmt: str = "parquet") -> DataFrame | None:
    """The published version of the table at `target` (None if none yet)."""
    folder = current_folder(spark, target)
    if folder is None:
        return None
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(folder)


def run_together(writes: dict, max_parallel: int = 4) -> dict:
    """Run independent write actions (name -> function of no argument) as
    concurrent Spark jobs and return their results by name. The first failure
    is raised once all have finished, so a caller publishes nothing then."""
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=max_parallel) as pool:
        futures = {name: pool.submit(fn) for name, fn in writes.items()}
    return {name: f.result() for name, f in futures.items()}


def materialize(df: DataFrame, folder: str) -> DataFrame:
    """Write `df` once to `folder` (under the shared folder) and read it back.

    Jobs that read a computed table several times (several outputs, or the
    passes of a model fit) read the written table instead of recomputing it,
    and a lost executor resumes from the table rather than from the sources.
    """
    df.write.mode("errorifexists").parquet(folder)
    return df.sparkSession.read.parquet(folder)


def price_import_frame(rows: DataFrame) -> DataFrame:
    """Price import rows under the header names of the shop's import tool."""
    cols = ["offer_id", "type", "price", "start_at", "end_at", "price_text"]
    return rows.select(*[F.col(c).alias(h) for c, h in zip(cols, PRICE_IMPORT_HEADER)])


def write_price_import_csv(rows: DataFrame, folder: str) -> None:
    """Write import rows as ';'-separated UTF-8 text files with a header line.

    Fields holding ';', a quote or a line break are quoted, inner quotes
    doubled. Each task writes one file, so the write scales with the data.
    """
    (
        price_import_frame(rows)
        .write.mode("errorifexists")
        .option("sep", ";")
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("quote", '"')
        .option("escape", '"')
        .option("quoteAll", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("emptyValue", "")
        .csv(folder)
    )


def read_price_import_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The data lines of written import files, header lines excluded."""
    header = ";".join(PRICE_IMPORT_HEADER)
    return (
        spark.read.option("lineSep", "\n")
        .text(folder)
        .filter(F.col("value") != header)
        .select(F.col("value").alias("line"))
    )


BATCHES = "_batches"


def append_batch(df: DataFrame, target: str, batch_id: int) -> None:
    """Append one micro-batch's rows to the changelog table at `target`.

    The rows land in a new folder that becomes visible through a marker named
    by the batch id; a batch whose marker exists (a batch replayed after a
    restart) is skipped, so every batch is appended exactly once.
    """
    spark = df.sparkSession
    marker = f"{target}/{BATCHES}/{batch_id:020d}"
    fs, p = _fs(spark, marker)
    if fs.exists(p):
        return
    folder = f"b-{batch_id:020d}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(f"{target}/{folder}")
    _write_text_file(spark, marker, folder)


SNAPSHOTS = "_snapshots"


def _markers(spark: SparkSession, folder: str) -> list[str]:
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if not s.getPath().getName().startswith("."))


def _batch_folders(spark: SparkSession, target: str, after: int = -1) -> list[str]:
    return [
        f"{target}/{_read_text_file(spark, f'{target}/{BATCHES}/{n}').strip()}"
        for n in _markers(spark, f"{target}/{BATCHES}")
        if int(n) > after
    ]


def _latest_snapshot(spark: SparkSession, target: str) -> tuple[int, str | None]:
    names = _markers(spark, f"{target}/{SNAPSHOTS}")
    if not names:
        return -1, None
    folder = _read_text_file(spark, f"{target}/{SNAPSHOTS}/{names[-1]}").strip()
    return int(names[-1]), f"{target}/{folder}"


def read_changes(spark: SparkSession, target: str, schema) -> DataFrame:
    """The newest snapshot of the changelog table at `target` (if any) and
    every committed micro-batch after it."""
    upto, snapshot = _latest_snapshot(spark, target)
    folders = ([snapshot] if snapshot else []) + _batch_folders(spark, target, upto)
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*folders)


def read_batches(spark: SparkSession, target: str, schema) -> DataFrame:
    """All committed micro-batches of the changelog table at `target`."""
    folders = _batch_folders(spark, target)
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*folders)


def compact(spark: SparkSession, target: str, schema, reduce) -> int:
    """Write `reduce(changes)` as a snapshot covering every batch committed
    so far, so later reads start from it instead of the whole changelog.

    `reduce` must keep the table's meaning (for a latest-row-per-key table,
    the latest row per key). Returns the last batch id covered (-1 if none).
    """
    names = _markers(spark, f"{target}/{BATCHES}")
    if not names:
        return -1
    upto = int(names[-1])
    prev_upto, snapshot = _latest_snapshot(spark, target)
    folders = ([snapshot] if snapshot else []) + [
        f"{target}/{_read_text_file(spark, f'{target}/{BATCHES}/{n}').strip()}"
        for n in names
        if prev_upto < int(n) <= upto
    ]
    folder = f"s-{upto:020d}-{uuid.uuid4().hex[:8]}"
    reduce(spark.read.schema(schema).parquet(*folders)).write.mode("errorifexists").parquet(f"{target}/{folder}")
    _write_text_file(spark, f"{target}/{SNAPSHOTS}/{upto:020d}", folder)
    return upto
