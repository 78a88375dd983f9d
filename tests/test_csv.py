import csv
import io
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadcheck.plans.load import load_path
from loadcheck.sources import csvread
from loadcheck.sources.options import CsvDialect, resolve_dialect
from loadcheck.warehouse import CatalogTables

SCHEMA = T.StructType(
    [
        T.StructField("a", T.IntegerType()),
        T.StructField("b", T.StringType()),
        T.StructField("c", T.StringType(), False),
    ]
)

EDGE_LINES = ["c,b,a", "1,x,y", "2,x", "3,x,y,z", "bad,x,y", "", '5,,""', '6," p,q ", r']


def landed(spark, lines, feed="feed/a", name="f.csv"):
    rows = [(feed, name, i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "feed string, file_name string, line_no int, line string")


def test_permissive_edge_cases(spark):
    got = csvread.read_landed(landed(spark, EDGE_LINES), SCHEMA, CsvDialect(header=True)).rows().collect()
    assert sorted(map(tuple, got), key=str) == sorted(
        [(1, "x", "y"), (2, "x", None), (3, "x", "y"), (None, "x", "y"), (5, None, None), (6, " p,q ", " r")],
        key=str,
    )


def test_dropmalformed_keeps_only_exact_records(spark):
    dialect = CsvDialect(header=True, mode="DROPMALFORMED")
    got = csvread.read_landed(landed(spark, EDGE_LINES), SCHEMA, dialect).rows().collect()
    assert sorted(map(tuple, got), key=str) == sorted([(1, "x", "y"), (5, None, None), (6, " p,q ", " r")], key=str)


def test_failfast_raises(spark):
    read = csvread.read_landed(landed(spark, EDGE_LINES), SCHEMA, CsvDialect(header=True, mode="FAILFAST"))
    with pytest.raises(csvread.MalformedCsv):
        read.rows()


def test_crlf_and_header_flag(spark):
    lines = ["id,title,ref\r", "1,a,b\r", "\r", "2,c,d\r"]
    schema = T.StructType([T.StructField(n, T.StringType()) for n in ("id", "title", "ref")])
    with_header = csvread.read_landed(landed(spark, lines), schema, CsvDialect(header=True)).rows().collect()
    assert sorted(map(tuple, with_header)) == [("1", "a", "b"), ("2", "c", "d")]
    without = csvread.read_landed(landed(spark, lines), schema, CsvDialect(header=False)).rows().collect()
    assert ("id", "title", "ref") in map(tuple, without) and len(without) == 3


def test_options_override_header_flag_and_match_case_insensitively():
    assert resolve_dialect(True, [("HEADER", "False")]).header is False
    assert resolve_dialect(None, []).header is False
    assert resolve_dialect(False, {"Sep": "|", "MultiLine": "TRUE", "mode": "dropmalformed"}) == CsvDialect(
        sep="|", header=False, mode="DROPMALFORMED", multiline=True
    )


def test_strict_types(spark):
    ledger = T.StructType(
        [
            T.StructField("entry_id", T.LongType()),
            T.StructField("amount", T.DecimalType(18, 2)),
            T.StructField("booked_on", T.DateType()),
            T.StructField("booked_at", T.TimestampNTZType()),
            T.StructField("is_reversal", T.BooleanType()),
            T.StructField("currency", T.StringType()),
        ]
    )
    # Made-up records: one of each accepted form and one of each rejected form.
    lines = [
        "12,-0.5,2026-03-14,2026-03-14T09:12:33.5,TRUE, USD",
        "E-12,n/a,14/03/2026,yesterday,Y,null",
        "+5,1.234,2026-02-30,2026-03-14 09:12,true,EUR",
        "-7,12,2026-01-01,2026-01-01,False,",
    ]
    rows = csvread.read_landed(landed(spark, lines), ledger, CsvDialect()).frame.orderBy(csvread.LINE_NO).collect()
    import datetime as dt
    from decimal import Decimal

    assert tuple(rows[0])[:6] == (12, Decimal("-0.50"), dt.date(2026, 3, 14), dt.datetime(2026, 3, 14, 9, 12, 33, 500000), True, " USD")
    assert tuple(rows[1])[:6] == (None, None, None, None, None, "null")
    assert tuple(rows[2])[:6] == (None, None, None, None, True, "EUR")
    assert tuple(rows[3])[:6] == (-7, Decimal("12.00"), dt.date(2026, 1, 1), dt.datetime(2026, 1, 1), False, None)
    assert [r[csvread.VALUES_OK] for r in rows] == [True, False, False, True]


def test_multiline_records(spark):
    lines = ["id;title;ref", '1;"first', 'second";x', '2;"plain";y', "", '3;"a;b";z']
    schema = T.StructType([T.StructField(n, T.StringType()) for n in ("id", "title", "ref")])
    multi = csvread.read_landed(landed(spark, lines), schema, CsvDialect(sep=";", header=True, multiline=True))
    assert sorted(map(tuple, multi.rows().collect())) == [("1", "first\nsecond", "x"), ("2", "plain", "y"), ("3", "a;b", "z")]
    single = csvread.read_landed(landed(spark, lines), schema, CsvDialect(sep=";", header=True, mode="DROPMALFORMED"))
    assert sorted(map(tuple, single.rows().collect())) == [("2", "plain", "y"), ("3", "a;b", "z")]


def test_folder_and_file_selection(spark):
    df = landed(spark, ["1,a,b"], feed="r/p", name="x.csv").unionByName(landed(spark, ["2,c,d"], feed="r/p", name="y.CSV"))
    df = df.unionByName(landed(spark, ["3,e,f"], feed="r/q", name="x.csv"))
    assert csvread.select_source(df, "r/p").count() == 2
    assert csvread.select_source(df, "r/p/").count() == 2
    assert csvread.select_source(df, "r/p/x.csv").count() == 1
    with pytest.raises(csvread.SourceNotFound):
        schema = T.StructType([T.StructField("v", T.StringType())])
        csvread.read_landed_source(df, "r/nothing", schema, CsvDialect())


def test_files_on_storage_match_landed_lines(spark, scratch_dir):
    path = os.path.join(scratch_dir, "edge.csv")
    with open(path, "w", encoding="utf-8") as handle:
        handle.write("\n".join(EDGE_LINES) + "\n")
    from_files = csvread.read_csv_files(spark, path, SCHEMA, CsvDialect(header=True)).rows().collect()
    from_lines = csvread.read_landed(landed(spark, EDGE_LINES), SCHEMA, CsvDialect(header=True)).rows().collect()
    assert sorted(map(tuple, from_files), key=str) == sorted(map(tuple, from_lines), key=str)


def brute_force_party_rows(lines, sep, header):
    """Records read with Python's csv module, one line at a time, fields padded or cut."""
    out = []
    for i, line in enumerate(lines):
        text = line[:-1] if line.endswith("\r") else line
        if (header and i == 0) or text == "":
            continue
        fields = next(csv.reader(io.StringIO(text), delimiter=sep, quotechar='"', doublequote=False, escapechar="\\"))
        fields = (fields + [None, None, None])[:3]
        out.append(tuple(None if f == "" else f for f in fields))
    return out


def test_party_files_match_brute_force(spark, data_dir):
    from loadcheck.plans.dataset import PARTY, Dataset

    ds = Dataset(spark, os.path.join(data_dir, "sf0.001"))
    files = ds.lines.where(F.col("feed").startswith("registry/party/")).select("feed", "file_name").distinct().collect()
    assert files
    for f in files[:4]:
        dialect = ds.dialect(f.feed)
        lines = [
            r.line
            for r in ds.lines.where((F.col("feed") == f.feed) & (F.col("file_name") == f.file_name))
            .orderBy("line_no")
            .collect()
        ]
        if any(line.count('"') % 2 for line in lines):
            continue
        got = csvread.read_landed_source(
            ds.lines, f"{f.feed}/{f.file_name}", ds.read_schema(PARTY), dialect
        ).rows().collect()
        assert sorted(map(tuple, got), key=str) == sorted(brute_force_party_rows(lines, dialect.sep, dialect.header), key=str)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_single_line_read_has_no_shuffle_unless_repartitioned(spark, scratch_dir):
    lines = landed(spark, EDGE_LINES)
    path = os.path.join(scratch_dir, "lines.parquet")
    lines.write.parquet(path)
    stored = spark.read.parquet(path)
    read = csvread.read_landed_source(stored, "feed/a/f.csv", SCHEMA, CsvDialect(header=True))
    plan = _plan(read.rows())
    assert "Exchange" not in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "PushedFilters: [" in scan and "file_name" in scan.split("PushedFilters: [")[1]
    spread = csvread.repartition_rows(read.rows(), 3)
    assert "Exchange" in _plan(spread) and spread.rdd.getNumPartitions() == 3
    with pytest.raises(ValueError):
        csvread.repartition_rows(read.rows(), 0)


def test_other_reader_options_reach_the_parser(spark, scratch_dir):
    schema = T.StructType([T.StructField("name", T.StringType()), T.StructField("n", T.IntegerType())])
    # Made-up lines: another quote character and null text, comments, an empty number.
    lines = ["# made up", "'Jos\u00e9;x';1", "NA;NA", "b;"]
    options = {"sep": ";", "quote": "'", "nullValue": "NA", "comment": "#", "encoding": "ISO-8859-1"}
    want = [("Jos\u00e9;x", 1), (None, None), ("b", None)]
    dialect = resolve_dialect(False, options)
    assert list(map(tuple, csvread.read_landed(landed(spark, lines), schema, dialect).rows().collect())) == want
    path = os.path.join(scratch_dir, "latin.csv")
    with open(path, "w", encoding="latin-1") as out:
        out.write("\n".join(lines))
    assert list(map(tuple, csvread.read_csv_files(spark, path, schema, dialect).rows().collect())) == want


def test_load_into_a_table_that_others_created(spark, scratch_dir):
    spark.sql("CREATE TABLE plain_people (name STRING, n INT) USING parquet")
    path = os.path.join(scratch_dir, "people.csv")
    with open(path, "w") as out:
        out.write("a,1\nb,2\n")
    tables = CatalogTables(spark)
    for mode, rows in (("append", 2), ("append", 4), ("overwrite", 2)):
        assert load_path(spark, tables, "plain_people", path, mode=mode).status == "loaded"
        assert tables.read("plain_people").count() == rows
    assert load_path(spark, tables, "no_people", path).status == "missing_target"
    spark.sql("DROP TABLE plain_people")
