"""Loading a landing feed as a stream of arriving files.

The stream source is a landing folder where each arriving file lands whole, as one
Parquet file of its lines (the landing zone's line-table form: ``line_id, feed,
file_name, line_no, line, arrived_at``).  Structured Streaming lists the folder, takes new
files up to a number of bytes per micro-batch (``maxBytesPerTrigger``) and keeps its
progress in a checkpoint folder, so a restart resumes where the last committed batch
ended.  A batch has fixed costs and looks for load ids in the destination, so the number
of batches follows the size of the feed, not its number of files.

Each file of a micro-batch is one load: its lines are parsed with the destination's
schema less the load-id column (:mod:`loadcheck.sources.csvread`), stamped with its own
load id, checked whole for nulls in required columns, and the accepted files are appended
in one write.

Every file is written exactly once.  Before a batch is written, a ledger table records each
of its files with a load id that no stored row has, and the rows to be stored.  A batch that
is replayed after a stop finds itself in the ledger and counts the rows stored under its
ids: complete files are skipped, missing ones written, and what is left of a write that
stopped half-way is replaced.
"""

from __future__ import annotations

import datetime as _dt
import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.errors import StreamingQueryException

from loadcheck.functions.snapshot import generate_snapshot_id
from loadcheck.functions.text import quote_name
from loadcheck.plans.load import LoadContext
from loadcheck.session import settings
from loadcheck.sources import csvread
from loadcheck.sources.declarations import Declaration, DeclaredColumn, lookup
from loadcheck.sources.options import CsvDialect
from loadcheck.warehouse import required_nulls

LINES_SCHEMA = "line_id BIGINT, feed STRING, file_name STRING, line_no INT, line STRING, arrived_at TIMESTAMP_NTZ"
_TS = "_lc_batch_ms"
_STOP = "loadcheck stream stopped after its batch budget"
BYTES_PER_BATCH = 256 * 1024 * 1024
#: Tasks that list the landing folder, at most. Spark would start one for every landed file.
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

_LEDGER_COLUMNS = {"batch_id": "bigint", "file_name": "string", "snapshot_id": "string", "stamped_ms": "bigint", "n_rows": "bigint", "rejected": "boolean"}


class _Budget:
    def __init__(self, batches: int | None):
        self.left = batches


def run_feed_stream(
    ctx: LoadContext,
    source: str,
    dialect: CsvDialect,
    target: str,
    progress: str,
    column: str = "snapshot_id",
    max_batches: int | None = None,
    files_per_batch: int | None = None,
) -> list[dict]:
    """Run the feed stream until every landed file is processed, or until ``max_batches``
    micro-batches have run in this call (then it stops as if the job were killed after
    writing its last batch but before committing it).

    A micro-batch takes new files of up to 256 MB, or up to ``files_per_batch`` new files
    where that is given.  Each file is its own load:
    files of a batch are ordered by arrival and name, and stamped with ids generated from
    successive milliseconds, from the batch's start time or the first later one that is
    free.  ``progress`` names the stream: runs with the same folder continue one another.
    Returns a log of this call's loads: batch_id, file_name, snapshot_id, status (loaded,
    rejected, or already_written by a stopped run), rows.
    """
    spark, warehouse = ctx.spark, ctx.warehouse
    declaration = lookup(ctx.declarations, target)
    if declaration is None or not warehouse.exists(target):
        raise LookupError(f"destination {target!r} does not exist")
    if files_per_batch is not None and files_per_batch < 1:
        raise ValueError("files_per_batch must be at least 1")
    ledger = f"loadcheck_runs.stream_{hashlib.sha256(progress.encode()).hexdigest()[:16]}"
    if not warehouse.exists(ledger):
        columns = (DeclaredColumn(i, n, t, True, False) for i, (n, t) in enumerate(_LEDGER_COLUMNS.items(), 1))
        warehouse.create(Declaration(ledger, tuple(columns)))
    schema = declaration.schema([column])
    budget = _Budget(max_batches)
    log: list[dict] = []

    def stored_rows(ids: list[str]) -> dict[str, int]:
        """Stored rows under each of some load ids of successive milliseconds."""
        rows = warehouse.read(target).where(F.col(quote_name(column)).between(min(ids), max(ids)))
        wanted = set(ids)
        return {r[0]: r[1] for r in rows.groupBy(quote_name(column)).count().collect() if r[0] in wanted}

    def recorded(batch_id: int) -> list:
        return warehouse.read(ledger).where(F.col("batch_id") == batch_id).orderBy("stamped_ms").collect()

    def planned(batch: DataFrame, batch_id: int, rows: DataFrame) -> None:
        """Record the files of a new batch, their load ids and their rows in the ledger."""
        files = (
            batch.groupBy("file_name")
            .agg(F.min("arrived_at").alias("arrived_at"), F.min(_TS).alias("ts"))
            .orderBy("arrived_at", "file_name")
            .collect()
        )
        if not files:
            return
        flagged = rows.withColumn("_lc_null", required_nulls(rows, [c for c in declaration.required if c != column]))
        counted = flagged.groupBy(csvread.FILE).agg(F.count(F.lit(1)), F.sum("_lc_null")).collect()
        stats = {r[0]: (r[1], r[2] > 0) for r in counted}
        last = warehouse.read(ledger).agg(F.max("stamped_ms")).first()[0]
        started = max(min(f.ts for f in files), (last or 0) + 1)

        def load_ids() -> list[str]:
            times = (_dt.datetime.fromtimestamp((started + i) / 1000.0, tz=_dt.timezone.utc) for i in range(len(files)))
            return [generate_snapshot_id(t) for t in times]

        while stored_rows(load_ids()):
            started += len(files)
        entries = [
            (batch_id, f.file_name, load_id, started + i, *stats.get(f.file_name, (0, False)))
            for i, (f, load_id) in enumerate(zip(files, load_ids(), strict=True))
        ]
        schema = ", ".join(f"{n} {t}" for n, t in _LEDGER_COLUMNS.items())
        # One file, so that a batch is in the ledger as a whole or not at all.
        warehouse.insert(ledger, spark.createDataFrame(entries, schema).coalesce(1))

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = csvread.read_landed(batch.drop(_TS), schema, dialect).kept()
        entries = recorded(batch_id)
        replayed = bool(entries)
        if not replayed:
            planned(batch, batch_id, rows)
            entries = recorded(batch_id)
        stored = stored_rows([e.snapshot_id for e in entries]) if replayed else {}
        todo, partial = {}, []
        for e in entries:
            found = stored.get(e.snapshot_id, 0)
            complete = replayed and (e.rejected or found == e.n_rows)
            if not complete and not e.rejected:
                todo[e.file_name] = e.snapshot_id
                partial += [e.snapshot_id] if found else []
            status = "already_written" if complete else "rejected" if e.rejected else "loaded"
            n = e.n_rows if status == "loaded" else 0
            log.append({"batch_id": batch_id, "file_name": e.file_name, "snapshot_id": e.snapshot_id, "status": status, "rows": n})
        if todo:
            stamps = batch.sparkSession.createDataFrame(list(todo.items()), f"{csvread.FILE} string, {quote_name(column)} string")
            batch_rows = rows.join(F.broadcast(stamps), csvread.FILE)
            batch_rows = batch_rows.select(*[quote_name(c) for c in declaration.column_names])
            if partial:
                others = warehouse.read(target).where(~F.coalesce(F.col(quote_name(column)).isin(partial), F.lit(False)))
                warehouse.exchange(target, others.unionByName(batch_rows))
            else:
                warehouse.insert(target, batch_rows)
        if budget.left is not None:
            budget.left -= 1
            if budget.left <= 0:
                raise RuntimeError(_STOP)

    most = {"maxBytesPerTrigger": BYTES_PER_BATCH} if files_per_batch is None else {"maxFilesPerTrigger": files_per_batch}
    with settings(spark, {LISTING_TASKS: str(2 * spark.sparkContext.defaultParallelism)}):
        stream = (
            spark.readStream.schema(LINES_SCHEMA)
            .options(**most)
            .parquet(source)
            .withColumn(_TS, F.unix_millis(F.current_timestamp()))
        )
        query = (
            stream.writeStream.foreachBatch(process)
            .option("checkpointLocation", progress)
            .trigger(availableNow=True)
            .start()
        )
        try:
            query.awaitTermination()
        except StreamingQueryException as error:
            if _STOP not in str(error):
                raise
    return log
