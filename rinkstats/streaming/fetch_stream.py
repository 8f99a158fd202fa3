"""Streaming jobs over fetched pages.

Fetches arrive in ``fetch_id`` order; ``fetched_at`` is the event time, and a
fetch may arrive up to ten days late. Each job is a Structured Streaming query
with its state and progress in a checkpoint folder, and adds every micro-batch's
output to a log of batches under the sink (``batch_log``), which is merged now
and then. A query stopped at any point and restarted from its checkpoint replays
the unfinished batch, and readers take one attempt of each batch, so no fetch is
lost or counted twice. The reader functions turn the sink into the current result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rinkstats.functions.columns import url_host
from rinkstats.operators.career import assert_known_seasons, careers_from_pairs, team_rollup
from rinkstats.schemas import HISTORY_COLUMNS
from rinkstats.session import checkpoint_root
from rinkstats.sources.attempts import committed, write_once
from rinkstats.sources.pages import first_tables, lines_of_tables
from rinkstats.streaming.batch_log import MERGE_EVERY, add_batch, entries, read_part

FETCHES = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("html", T.StringType()),
])

# How late a fetch may arrive, in event time, and still be counted.
LATENESS = "10 days"

# Names that are sent to every task at most, about 10 MB; more are joined by a shuffle.
BROADCAST_NAMES = 200_000


def read_fetch_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Fetches as a stream from a folder of Parquet files, oldest files first."""
    reader = spark.readStream.schema(FETCHES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(source)


def _start(df: DataFrame, checkpoint: str, write: Callable[[DataFrame, int], None],
           until_caught_up: bool) -> StreamingQuery:
    writer = (df.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(write))
    writer = writer.trigger(availableNow=True) if until_caught_up else writer
    return writer.start()


def _latest(rows: DataFrame, *key: str) -> DataFrame:
    """Per key, its row from the latest batch that updated it."""
    row = F.struct(*rows.columns)
    return rows.groupBy(*key).agg(F.max_by(row, "batch").alias("row")).select("row.*")


# Newest successful fetch per page.

def start_newest_fetches(fetches: DataFrame, checkpoint: str, sink: str,
                         until_caught_up: bool = True, merge_every: int = MERGE_EVERY) -> StreamingQuery:
    """Keep, per url, the successful fetch with the latest ``fetched_at`` (ties:
    higher ``fetch_id``); a late fetch never replaces a newer one."""
    spark = fetches.sparkSession
    ok = (fetches.where(F.col("status") == 200).select("url", "fetched_at", "fetch_id")
          .withWatermark("fetched_at", LATENESS))
    newest = ok.groupBy("url").agg(F.max(F.struct("fetched_at", "fetch_id")).alias("best"))

    def write(batch: DataFrame, batch_id: int) -> None:
        add_batch(spark, sink, batch_id, {"urls": batch}, lambda found: {"urls": _newest(spark, found)}, merge_every)

    return _start(newest, checkpoint, write, until_caught_up)


def _newest(spark: SparkSession, found: list[str]) -> DataFrame:
    return _latest(read_part(spark, found, "urls",
                             "url string, best struct<fetched_at: timestamp, fetch_id: bigint>"), "url")


def newest_fetches(spark: SparkSession, sink: str) -> DataFrame:
    """Current newest successful fetch per url from the sink."""
    return _newest(spark, entries(spark, sink)).select("url", "best.fetch_id", "best.fetched_at")


# Fetch counts per host, status and event-time day.

def start_status_windows(fetches: DataFrame, checkpoint: str, sink: str,
                         until_caught_up: bool = True, merge_every: int = MERGE_EVERY) -> StreamingQuery:
    """Count fetches per site host, status and UTC day of ``fetched_at``.

    The watermark keeps each day's count open for ten days of lateness, then
    drops its state.
    """
    spark = fetches.sparkSession
    counted = (fetches.withWatermark("fetched_at", LATENESS)
               .groupBy(F.window("fetched_at", "1 day").alias("w"),
                        url_host(F.col("url")).alias("site_host"), "status")
               .agg(F.count(F.lit(1)).alias("fetches")))
    out = counted.select("site_host", F.col("w.start").alias("window_start"),
                         F.col("status").cast("int"), "fetches")

    def write(batch: DataFrame, batch_id: int) -> None:
        add_batch(spark, sink, batch_id, {"counts": batch}, lambda found: {"counts": _counts(spark, found)},
                  merge_every)

    return _start(out, checkpoint, write, until_caught_up)


def _counts(spark: SparkSession, found: list[str]) -> DataFrame:
    return _latest(read_part(spark, found, "counts",
                             "site_host string, window_start timestamp, status int, fetches long"),
                   "site_host", "window_start", "status")


def status_windows(spark: SparkSession, sink: str) -> DataFrame:
    """Current count per host, day and status: the one from the latest batch that updated it."""
    return _counts(spark, entries(spark, sink)).drop("batch")


# Live lines of the latest season, and careers kept current with them.

def _newest_pages(fetches: DataFrame, cells: DataFrame) -> DataFrame:
    """Per url of ``cells``: the statistics table of its newest successful fetch.

    Pages are cut down to the rows of that table first, so the state holds no
    scripts, other tables or whole pages.
    """
    ok = (fetches.where(F.col("status") == 200).join(cells.select("url"), "url", "left_semi")
          .withWatermark("fetched_at", LATENESS))
    best = F.max(F.struct("fetched_at", "fetch_id", "reason", "labels", "body"))
    return first_tables(ok).groupBy("url").agg(best.alias("best")).select("url", "best.*")


PAGES = "url string, fetch_id long, fetched_at timestamp, reason string"
LINES = ("url string, fetch_id long, row_no int, name string, jersey string, team string, gp long, goals long, "
         "assists long, hat_tricks long, minutes long, pts_per_game double, pts long")
CAREERS = ("name string, gp long, goals long, assists long, hat_tricks long, minutes long, pts long, "
           "most_recent_season int, team string, primary_team_gp long, gone boolean")


def _current_pages(spark: SparkSession, found: list[str]) -> dict[str, DataFrame]:
    """Per page, its latest version and that version's lines."""
    pages = _latest(read_part(spark, found, "pages", PAGES), "url")
    lines = read_part(spark, found, "lines", LINES)
    return {"lines": lines.join(pages.select("url", "batch"), ["url", "batch"], "left_semi"), "pages": pages}


def _add_pages(spark: SparkSession, tables: DataFrame, sink: str, batch_id: int, merge_every: int) -> None:
    parts = {"lines": lines_of_tables(tables, keep=["url", "fetch_id"]),
             "pages": tables.select("url", "fetch_id", "fetched_at", "reason")}
    add_batch(spark, f"{sink}/season", batch_id, parts, lambda found: _current_pages(spark, found), merge_every)


def start_live_season(fetches: DataFrame, cells: DataFrame, checkpoint: str, sink: str,
                      until_caught_up: bool = True, merge_every: int = MERGE_EVERY) -> StreamingQuery:
    """Keep the lines of each season page's newest successful fetch.

    ``cells`` are the grid cells of the season (url, league, season, division).
    Each micro-batch parses only the pages whose newest fetch it updated.
    """
    spark = fetches.sparkSession
    checkpoint_root(spark)

    def write(batch: DataFrame, batch_id: int) -> None:
        # Pinned, so that writing twice doesn't repeat the stateful work.
        _add_pages(spark, batch.checkpoint(), sink, batch_id, merge_every)

    return _start(_newest_pages(fetches, cells), checkpoint, write, until_caught_up)


def live_lines(spark: SparkSession, sink: str, cells: DataFrame,
               before_batch: int | None = None) -> DataFrame:
    """Current lines: per page, those written by the latest batch that updated it,
    tagged with the cell's season, division label and league. With
    ``before_batch``, only earlier batches count (the state a batch started from)."""
    current = _current_pages(spark, entries(spark, f"{sink}/season", before_batch))["lines"]
    tags = cells.select("url", F.col("season_id").cast("int"), "division", F.col("league_id").cast("bigint"))
    return current.join(tags, "url").select(*HISTORY_COLUMNS)


def start_streaming_career(fetches: DataFrame, cells: DataFrame, stored: DataFrame,
                           seasons: DataFrame, checkpoint: str, sink: str,
                           policy: str = "alphabetical", until_caught_up: bool = True,
                           merge_every: int = MERGE_EVERY) -> StreamingQuery:
    """Keep careers current while the season's pages stream in.

    ``stored`` is the history without the streamed season. Its (player, team)
    rollup is written once as the base. Each micro-batch updates the live
    lines of the pages it touched, then re-rolls only the affected players
    (those on the pages' previous or new lines) from the base plus the live
    lines, and writes their rows; a player left with no lines gets a row
    marked ``gone``. A batch with no page of the season changes nothing. Like
    the batch rollup, it refuses to start when a stored or streamed season is
    unknown or has no year.
    """
    spark = fetches.sparkSession
    checkpoint_root(spark)
    # Careers need a year for every season, stored or streamed: fail before starting.
    assert_known_seasons(stored.select("season_id").unionByName(cells.select("season_id")), seasons)
    base_path = f"{sink}/base_pairs"
    write_once(team_rollup(stored, seasons), base_path)

    def write(batch: DataFrame, batch_id: int) -> None:
        # Pinned, so that the steps below don't repeat the stateful work.
        batch = batch.checkpoint()
        if batch.isEmpty():
            return
        touched = batch.select("url")
        # Players on the touched pages' lines before this batch, pinned before
        # the batch writes its own lines.
        old_names = _current_named_lines(spark, sink, cells, touched, batch_id).checkpoint(eager=True)
        _add_pages(spark, batch, sink, batch_id, merge_every)
        new_names = _current_named_lines(spark, sink, cells, touched, batch_id + 1)
        affected = old_names.unionByName(new_names).distinct().checkpoint()
        base = spark.read.parquet(committed(spark, base_path))
        rows = _affected_careers(affected, base, live_lines(spark, sink, cells, batch_id + 1), seasons, policy)
        add_batch(spark, f"{sink}/career", batch_id, {"players": rows},
                  lambda found: {"players": _updates(spark, found)}, merge_every)

    return _start(_newest_pages(fetches, cells), checkpoint, write, until_caught_up)


def _affected_careers(affected: DataFrame, base: DataFrame, live: DataFrame, seasons: DataFrame,
                      policy: str) -> DataFrame:
    """One row for each of the ``affected`` names (distinct, pinned): its career from the stored
    (player, team) rollup ``base`` and the ``live`` lines, or marked ``gone`` if it has no lines."""
    # Spark can't tell how many names a checkpoint holds, and would shuffle all of the base to join them.
    names = F.broadcast(affected) if affected.count() <= BROADCAST_NAMES else affected
    pairs = base.join(names, "name", "left_semi").unionByName(
        team_rollup(live.join(names, "name", "left_semi"), seasons))
    rows = careers_from_pairs(pairs, policy, merge=True).withColumn("gone", F.lit(False))
    return affected.join(rows, "name", "left").withColumn("gone", F.col("gone").isNull())


def _current_named_lines(spark: SparkSession, sink: str, cells: DataFrame,
                         touched: DataFrame, before_batch: int) -> DataFrame:
    lines = live_lines(spark, sink, cells.join(touched, "url", "left_semi"), before_batch)
    return lines.where(F.col("name").isNotNull()).select("name")


def _updates(spark: SparkSession, found: list[str]) -> DataFrame:
    return _latest(read_part(spark, found, "players", CAREERS), "name")


def streaming_careers(spark: SparkSession, sink: str, policy: str = "alphabetical") -> DataFrame:
    """Current careers: the base rollup, overridden by each player's latest update."""
    base = careers_from_pairs(spark.read.parquet(committed(spark, f"{sink}/base_pairs")), policy)
    updates = _updates(spark, entries(spark, f"{sink}/career"))
    untouched = base.join(updates.select("name"), "name", "left_anti")
    return untouched.unionByName(updates.where(~F.col("gone")).drop("gone", "batch"))
