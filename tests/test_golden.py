"""The end-to-end golden load: two CSV rows into a destination, verified by fingerprint."""

import os
import uuid

from loadcheck.plans.load import load_path
from loadcheck.sources.declarations import Declaration, DeclaredColumn
from loadcheck.warehouse import Warehouse

DESTINATION = Declaration(
    "dataset.t_e2e_01",
    (
        DeclaredColumn(1, "id", "STRING", True, False),
        DeclaredColumn(2, "title", "STRING", True, False),
        DeclaredColumn(3, "ref", "STRING", True, False),
        DeclaredColumn(4, "snapshot_id", "STRING", False, False),
    ),
)
COLUMNS = ["id", "title", "ref", "snapshot_id"]


def test_unstamped_load_is_rejected_and_missing_destination_reads_nothing(spark, scratch_dir):
    source = os.path.join(scratch_dir, "rows.csv")
    with open(source, "w", encoding="utf-8") as handle:
        handle.write("123,dick smith,55\n")
    warehouse = Warehouse(spark, os.path.join(scratch_dir, "wh"), namespace=f"g{uuid.uuid4().hex[:8]}")
    warehouse.create(DESTINATION)
    assert load_path(spark, warehouse, DESTINATION.name, source).status == "rejected"
    assert warehouse.read(DESTINATION.name).count() == 0
    missing = load_path(spark, warehouse, "dataset.nothing", os.path.join(scratch_dir, "no_such_path"))
    assert missing.status == "missing_target"
