"""Dataset queries compared with their reference SQL run by DuckDB on the same tables."""

import datetime as dt
import os
from decimal import Decimal

import duckdb
import pytest

from loadcheck.plans import dataset
from loadcheck.plans import dataset_sql as q

CASES = [
    (dataset.table_fingerprint, q.LEDGER_FINGERPRINT_SQL),
    (dataset.fingerprint_column_subset, q.LEDGER_SUBSET_FINGERPRINT_SQL),
    (dataset.fingerprint_tied_keys, q.LEDGER_ACCOUNT_SORTED_FINGERPRINT_SQL),
    (dataset.fingerprint_by_snapshot, q.LEDGER_FINGERPRINT_PER_LOAD_SQL),
    (dataset.duplicate_rows_by_snapshot, q.LEDGER_REPEATS_PER_LOAD_SQL),
    (dataset.table_scan, q.LEDGER_ROWS_SQL),
    (dataset.destination_schema, q.BY_DAY_DECLARED_COLUMNS_SQL),
    (dataset.drop_columns_query, q.LEDGER_WITHOUT_AMOUNT_SQL),
    (dataset.select_columns_query, q.LEDGER_ID_COLUMNS_SQL),
    (dataset.row_concat_query, q.LEDGER_ROW_TEXT_SQL),
    (dataset.sort_rows_query, q.LEDGER_NUMBERED_SQL),
    (dataset.repartition_rows_query, q.LEDGER_SPREAD_SQL),
    (dataset.account_balances, q.ACCOUNT_BALANCES_SQL),
    (dataset.resent_files_query, q.RESENT_FILES_SQL),
]


def normalize(value):
    if isinstance(value, Decimal):
        return str(value)
    if isinstance(value, (dt.datetime, dt.date)):
        return value.isoformat()
    return value


def rows_of(records):
    return sorted((tuple(normalize(v) for v in r) for r in records), key=repr)


@pytest.fixture(scope="module")
def duck(data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    con = duckdb.connect()
    for name in ("ledger_entries", "party_records", "target_columns", "landing_lines"):
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_reference_sql(spark, data_dir, duck, query, sql):
    got = query(spark, os.path.join(data_dir, "sf0.001")).collect()
    want = duck.sql(sql).fetchall()
    assert rows_of(got) == rows_of(want)


def test_approximate_distinct_rows_within_five_percent(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    exact = {r.snapshot_id: (r.n_rows, r.n_distinct) for r in dataset.duplicate_rows_by_snapshot(spark, folder).collect()}
    approx = {r.snapshot_id: (r.n_rows, r.approx_distinct) for r in dataset.approx_distinct_rows_by_snapshot(spark, folder).collect()}
    assert set(exact) == set(approx)
    for key, (n_rows, n_distinct) in exact.items():
        rows, estimate = approx[key]
        assert rows == n_rows
        assert abs(estimate - n_distinct) <= 0.05 * n_distinct
        assert estimate <= 1.05 * n_rows
