"""A queue of loads that may stop at any point and start again, and leaves each batch once.

A journal, a small table named after the queue, says how far it came: that the outcomes of all
requests are decided, and which destinations are written.  A destination takes its new content at
once, old rows included, together with a mark that names the queue; so even a stop between the
write and its entry in the journal neither loses nor doubles a batch.  This copies each destination
once per queue; for queues that needn't survive a stop, plain
:func:`loadcheck.plans.load.run_load_requests` only appends.
"""

from __future__ import annotations

import datetime as _dt
import re
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcheck.plans.load import (
    LoadContext,
    RequestedFiles,
    known_requests,
    loaded_rows,
    request_outcomes,
    standing_loads,
)
from loadcheck.warehouse import LOADED, WORKING, Warehouse

#: Columns in which requests may differ and still be one submission.
INCIDENTAL = ("load_id", "requested_at", "expectation_id")
_JOURNAL = "step STRING, detail STRING"


class Journal:
    """Finished steps of one queue, each written as a single row."""

    def __init__(self, warehouse: Warehouse, queue: str):
        if not re.fullmatch(r"\w+", queue):
            raise ValueError(f"a queue's name has only letters, digits and underscores, not {queue!r}")
        self.warehouse, self.name = warehouse, f"{WORKING}queue_{queue}"
        if not warehouse.exists(self.name):
            warehouse.create_from(self.name, warehouse.spark.createDataFrame([], _JOURNAL))

    def details(self, step: str) -> list[str]:
        return [r.detail for r in self.warehouse.read(self.name).where(F.col("step") == step).collect()]

    def add(self, step: str, detail: str) -> None:
        row = self.warehouse.spark.createDataFrame([(step, detail)], _JOURNAL).coalesce(1)
        self.warehouse.insert(self.name, row)


def _first_of_submissions(requests: DataFrame, log: DataFrame) -> DataFrame:
    """The load_id of the first loaded request of each submission."""
    same = F.to_json(F.struct(*[c for c in sorted(requests.columns) if c not in INCIDENTAL]), {"ignoreNullFields": "false"})
    loaded = log.where(F.col("status") == LOADED).select("load_id")
    keyed = requests.join(loaded, "load_id").groupBy(F.sha2(same, 256).alias("same"))
    return keyed.agg(F.min(F.struct("requested_at", "load_id"))["load_id"].alias("load_id")).select("load_id")


def resume_load_requests(ctx: LoadContext, requests: DataFrame, queue: str) -> DataFrame:
    """Run the requests of a queue, or what a stopped run of it left to do.

    Requests that are equal but for ``load_id, requested_at`` and ``expectation_id`` are one
    submission: only the first of them that loads changes its destination.  Returns ``load_id,
    status, rows_written`` (0 for the others).  Running a finished queue again changes nothing.
    """
    warehouse, journal = ctx.warehouse, Journal(ctx.warehouse, queue)
    if not journal.details("decided"):
        start = _dt.datetime.now(_dt.timezone.utc)
        known = known_requests(ctx, requests, start)
        files = RequestedFiles(ctx, known.where("_lc_pre is null"))
        name = f"{WORKING}outcomes_{uuid.uuid4().hex[:12]}"
        warehouse.create_from(name, request_outcomes(known, files))
        files.drop()
        journal.add("decided", f"{name} {start.isoformat()}")
    name, started = journal.details("decided")[0].split()
    log = warehouse.read(name)
    first = _first_of_submissions(requests, log).withColumn("_lc_first", F.lit(True))
    log = log.join(first, "load_id", "left")
    effective = log.where("_lc_first")

    targets = {r.target_table: r.anew for r in effective.groupBy("target_table").agg(F.max(F.col("_lc_mode") == "overwrite").alias("anew")).collect()}
    done = set(journal.details("written"))
    for target in sorted(set(targets) - done):
        if warehouse.mark(target) != queue:
            loads = standing_loads(effective.where(F.col("target_table") == target))
            known = known_requests(ctx, requests, _dt.datetime.fromisoformat(started))
            files = RequestedFiles(ctx, known.join(loads.select("load_id"), "load_id", "left_semi"))
            rows = loaded_rows(files, files.declared[target], loads)
            warehouse.exchange(target, rows if targets[target] else warehouse.read(target).unionByName(rows), mark=queue)
            files.drop()
        journal.add("written", target)
    return log.select("load_id", "status", F.when(F.col("_lc_first"), F.col("rows_written")).otherwise(0).cast("long").alias("rows_written"))
