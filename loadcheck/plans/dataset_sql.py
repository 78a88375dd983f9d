"""Reference SQL (DuckDB dialect) for the dataset queries whose result SQL states exactly.

Each constant reads the dataset's tables as views of the same names and returns what the
query of the same purpose in :mod:`loadcheck.plans.dataset` (or a write job checked on
its stored result) returns.  The fingerprint SQL builds the whole text in one string and
hashes it character by character, counting a character above U+FFFF as its two UTF-16
code units; it is a slow, single-threaded check for small tables, not a way to compute
fingerprints.
"""

from __future__ import annotations

LEDGER_COLUMNS = (
    "entry_id",
    "account_ref",
    "title",
    "amount",
    "currency",
    "booked_on",
    "booked_at",
    "is_reversal",
    "snapshot_id",
)

_HASH_STEP = (
    "CASE WHEN u > 65535 "
    "THEN (a * 961 + (55296 + ((u - 65536) // 1024)) * 31 + (56320 + ((u - 65536) % 1024))) % 4294967296 "
    "ELSE (a * 31 + u) % 4294967296 END"
)


def _polynomial_hash(text: str) -> str:
    return (
        f"list_reduce(list_transform(string_split({text}, ''), lambda c: unicode(c)::BIGINT), "
        f"lambda a, u: {_HASH_STEP}, 0::BIGINT)"
    )


def _signed(h: str) -> str:
    return f"((({h}) + 2147483648) % 4294967296 - 2147483648)::INTEGER"


def fingerprint_sql(table: str, columns, keys, group: str | None = None) -> str:
    """SQL for the fingerprint of ``table`` over ``columns`` sorted on ``keys``."""
    header = "_".join(columns)
    order = ", ".join(f"{k} NULLS FIRST" for k in keys) + ", t"
    select_group = f"{group}, " if group else ""
    group_by = f" GROUP BY {group}" if group else ""
    text = f"'{header}' || coalesce(string_agg(t, '' ORDER BY {order}), '')"
    body = (
        f"WITH r AS (SELECT *, concat_ws('_', {', '.join(columns)}) AS t FROM {table}), "
        f"s AS (SELECT {select_group}count(*) AS n_rows, {text} AS text FROM r{group_by}) "
    )
    if group:
        return body + f"SELECT {group}, n_rows, {_signed(_polynomial_hash('text'))} AS fingerprint FROM s"
    return body + f"SELECT {_signed(_polynomial_hash('text'))} AS fingerprint FROM s"


LEDGER_FINGERPRINT_SQL = fingerprint_sql("ledger_entries", LEDGER_COLUMNS, LEDGER_COLUMNS)
LEDGER_SUBSET_FINGERPRINT_SQL = fingerprint_sql(
    "ledger_entries", ("entry_id", "amount", "snapshot_id"), ("booked_at", "entry_id")
)
LEDGER_ACCOUNT_SORTED_FINGERPRINT_SQL = fingerprint_sql("ledger_entries", LEDGER_COLUMNS, ("account_ref",))
LEDGER_FINGERPRINT_PER_LOAD_SQL = fingerprint_sql("ledger_entries", LEDGER_COLUMNS, LEDGER_COLUMNS, "snapshot_id")

LEDGER_ROWS_SQL = "SELECT * FROM ledger_entries"
PARTY_ROWS_SQL = "SELECT * FROM party_records"
LEDGER_WITHOUT_AMOUNT_SQL = "SELECT * EXCLUDE (amount) FROM ledger_entries"
LEDGER_ID_COLUMNS_SQL = "SELECT snapshot_id, entry_id, amount FROM ledger_entries"
LEDGER_ROW_TEXT_SQL = f"SELECT concat_ws('_', {', '.join(LEDGER_COLUMNS)}) AS joined_values FROM ledger_entries"
LEDGER_NUMBERED_SQL = (
    "SELECT row_number() OVER (ORDER BY booked_on NULLS FIRST, entry_id NULLS FIRST, "
    f"concat_ws('_', {', '.join(LEDGER_COLUMNS)})) AS position, * FROM ledger_entries"
)
LEDGER_SPREAD_SQL = "SELECT count(*) AS n_rows, 4 AS n_partitions FROM ledger_entries"
LEDGER_REPEATS_PER_LOAD_SQL = (
    f"WITH d AS (SELECT snapshot_id, count(*) AS c FROM ledger_entries GROUP BY {', '.join(LEDGER_COLUMNS)}) "
    "SELECT snapshot_id, sum(c)::BIGINT AS n_rows, count(*)::BIGINT AS n_distinct, "
    "(sum(c) - count(*))::BIGINT AS n_repeated FROM d GROUP BY snapshot_id"
)
BY_DAY_DECLARED_COLUMNS_SQL = (
    "SELECT position, column_name, data_type, nullable FROM target_columns "
    "WHERE target_table = 'finance.ledger_entries_by_day' "
    "AND column_name NOT IN ('snapshot_id', 'TITLE', 'no_such_column')"
)
PARTY_EXISTS_FAILURE_SQL = (
    "SELECT 'registry.party_records' AS target, 'failed' AS outcome, count(*)::BIGINT AS rows_after "
    "FROM party_records"
)

RESENT_FILES_SQL = (
    "WITH f AS (SELECT feed, file_name, min(arrived_at) AS arrived_at, count(*)::BIGINT AS n_lines, "
    "string_agg(line, chr(10) ORDER BY line_no) AS t FROM landing_lines GROUP BY feed, file_name), "
    "r AS (SELECT *, row_number() OVER w AS rk, first_value(file_name) OVER w AS resent_of FROM f "
    "WINDOW w AS (PARTITION BY feed, t ORDER BY arrived_at, file_name)) "
    "SELECT feed, file_name, resent_of, n_lines FROM r WHERE rk > 1"
)

_ENTRY_NULLS = " + ".join(f"({c} IS NULL)::INT" for c in LEDGER_COLUMNS)
_ENTRY_ORDER = ", ".join(f"{c} NULLS FIRST" for c in LEDGER_COLUMNS)
LEDGER_WITHOUT_COPIES_SQL = (
    f"SELECT {', '.join(LEDGER_COLUMNS)} FROM ledger_entries QUALIFY row_number() OVER "
    f"(PARTITION BY snapshot_id, entry_id ORDER BY {_ENTRY_NULLS}, {_ENTRY_ORDER}) = 1"
)
ACCOUNT_BALANCES_SQL = (
    f"WITH e AS ({LEDGER_WITHOUT_COPIES_SQL}), d AS (SELECT account_ref, upper(currency) AS currency, booked_on, "
    "count(*) AS n_entries, sum(coalesce(amount, 0))::DECIMAL(28,2) AS movement FROM e GROUP BY ALL) "
    "SELECT *, (sum(movement) OVER (PARTITION BY account_ref, currency ORDER BY booked_on NULLS FIRST))::DECIMAL(38,2) AS balance FROM d"
)
