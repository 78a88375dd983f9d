"""The batched load runner against one-at-a-time runs, and per-file guarded loads."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from loadcheck.plans import writes
from loadcheck.plans.dataset import LEDGER, STORED_ROWS, Dataset
from loadcheck.plans.load import LoadContext
from loadcheck.sources.declarations import lookup_all
from loadcheck.warehouse import Warehouse


def staged(spark, folder, scratch):
    ds = Dataset(spark, folder)
    warehouse = Warehouse(spark, scratch, namespace=f"t{uuid.uuid4().hex[:8]}")
    for d in lookup_all(ds.declarations).values():
        warehouse.create(d)
        if d.name in STORED_ROWS:
            assert warehouse.write(d.name, ds.table(STORED_ROWS[d.name]), "append").status == "loaded"
    return LoadContext(spark, warehouse, ds.declarations, ds.lines), ds


def contents(ctx, names):
    return {n: sorted(map(tuple, ctx.warehouse.read(n).collect()), key=repr) for n in names}


def test_guarded_files_reject_whole_batches(spark, data_dir, scratch_dir):
    folder = os.path.join(data_dir, "sf0.001")
    ctx, ds = staged(spark, folder, scratch_dir)
    feed = ds.busiest_feed("finance/ledger")
    before = ctx.warehouse.read(LEDGER).count()
    report = writes.load_files_guarded(ctx, feed, ds.dialect(feed), LEDGER, writes.file_name()).collect()
    added = ctx.warehouse.read(LEDGER).count() - before
    assert added == sum(r.rows_written for r in report)
    for r in report:
        assert r.accepted == (r.null_required == 0)
        stored = ctx.warehouse.read(LEDGER).where(F.col("snapshot_id") == r.file_name).count()
        assert stored == r.rows_written
