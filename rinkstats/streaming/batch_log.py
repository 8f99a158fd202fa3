"""What a stream has written so far, in folders whose number stays bounded.

Each micro-batch adds a folder, and every ``every`` batches all earlier ones are
merged into one, so that a reader opens at most ``every`` + 1 of them however long
the stream has run:

    <log>/from=<n>/merged/attempt-<id>/<part>      what batches before n left
    <log>/from=<n>/batch=<id>/attempt-<id>/<part>  batch id, n or later

A folder counts once its ``_SUCCESS`` mark is there. A merge that was broken off
leaves the folders before it in use, and a replayed batch is another attempt, of
which readers take one. Nothing is overwritten or removed; folders before the
newest finished merge are only read by queries that started earlier.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkstats.sources.attempts import committed, finished_folders, folders, mark_finished, new_attempt

MERGE_EVERY = 50


def _number(folder: str) -> int:
    return int(folder.rsplit("=", 1)[1])


def _first_batch(spark: SparkSession, log: str, before: int | None) -> int:
    """Where the newest finished merge that holds only batches earlier than ``before`` ends."""
    starts = sorted((_number(f) for f in folders(spark, f"{log}/from=*")), reverse=True)
    usable = (n for n in starts if before is None or n <= before)
    return next((n for n in usable if committed(spark, f"{log}/from={n}/merged")), 0)


def entries(spark: SparkSession, log: str, before: int | None = None) -> list[str]:
    """The folders that hold the log's state, of batches earlier than ``before`` if given."""
    found = {}
    for attempt in finished_folders(spark, f"{log}/from={_first_batch(spark, log, before)}/*/attempt-*"):
        entry = attempt.rsplit("/", 1)[0]
        if entry.endswith("/merged") or before is None or _number(entry) < before:
            found.setdefault(entry, attempt)
    return list(found.values())


def read_part(spark: SparkSession, found: list[str], part: str, schema: str) -> DataFrame:
    """The rows of one part of ``entries``, with the ``batch`` that wrote them."""
    schema = f"{schema}, batch long"
    if not found:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*(f"{entry}/{part}" for entry in found))


def _write(spark: SparkSession, parts: dict[str, DataFrame], entry: str) -> None:
    attempt = new_attempt(entry)
    for part, rows in parts.items():
        rows.write.parquet(f"{attempt}/{part}")
    mark_finished(spark, attempt)


def add_batch(spark: SparkSession, log: str, batch_id: int, parts: dict[str, DataFrame],
              current: Callable[[list[str]], dict[str, DataFrame]], every: int = MERGE_EVERY) -> None:
    """Add a micro-batch's rows; where a merge is due, write what ``current`` keeps of the entries before it first."""
    first = _first_batch(spark, log, batch_id)
    if batch_id - first >= every:
        _write(spark, current(entries(spark, log, batch_id)), f"{log}/from={batch_id}/merged")
        first = batch_id
    _write(spark, {part: rows.withColumn("batch", F.lit(batch_id).cast("long")) for part, rows in parts.items()},
           f"{log}/from={first}/batch={batch_id}")
