"""Quoted line breaks, comments and options of single files, against plain readers."""

import base64
import csv
import datetime as dt
import io
import os
import random
from collections import Counter

import pytest

from loadcheck.plans import writes
from loadcheck.plans.dataset import LEDGER, Dataset
from loadcheck.plans.load import LoadContext
from loadcheck.sources import records
from loadcheck.sources.declarations import lookup
from loadcheck.sources.options import resolve_dialect
from loadcheck.warehouse import Warehouse


def plain_records(lines, sep, quote, escape, comment):
    """Records cut one character after another."""
    found, inside = [], False
    for number, line in enumerate(lines, 1):
        if not inside and comment and line.startswith(comment):
            continue
        if not inside:
            found.append((number, []))
        at, begins = 0, not inside
        while at < len(line):
            here, after = line[at], line[at + 1 : at + 2]
            if here == escape and after and (after == quote or (escape != quote and after == escape)):
                begins, at = False, at + 2
                continue
            if here == quote and inside and after in ("", sep):
                inside = False
            elif here == quote and not inside and begins:
                inside = True
            begins = not inside and here == sep
            at += 1
        found[-1][1].append(line)
    return [(number, "\n".join(part), inside and i == len(found) - 1) for i, (number, part) in enumerate(found)]


@pytest.mark.parametrize("options", [{}, {"escape": '"', "comment": "#"}, {"quote": "'", "sep": "|"}])
def test_records_equal_a_reader_of_single_characters(spark, options, monkeypatch):
    rng = random.Random(11)
    dialect = resolve_dialect(False, {"multiLine": "true", "sep": ";"} | options)
    # Made up for the test: lines of the characters that matter, in any order.
    pieces = ["a", "b", dialect.sep, dialect.sep, dialect.quote, "#", ""]
    if dialect.escape != dialect.quote:
        pieces.append(dialect.escape + dialect.quote)
    files = [["".join(rng.choice(pieces) for _ in range(rng.randint(0, 6))) for _ in range(rng.randint(1, 60))] for _ in range(40)]
    if dialect.escape == dialect.quote:  # a doubled quote where a value begins may be read in two ways
        files = [[line.replace(dialect.quote * 2, dialect.quote) for line in lines] for lines in files]
    rows = [(None if i == 3 else f"f{i}", n, line) for i, lines in enumerate(files) for n, line in enumerate(lines, 1)]
    lines = spark.createDataFrame(rows, "file_name string, line_no int, text string").repartition(4)
    monkeypatch.setattr(records, "BLOCK_LINES", 7)
    got = records.multiline_records(lines, dialect, ["file_name"]).collect()
    want = [
        (None if i == 3 else f"f{i}", *r)
        for i, part in enumerate(files)
        for r in plain_records(part, dialect.sep, dialect.quote, dialect.escape, dialect.comment)
    ]
    assert Counter((r.file_name, r.line_no, r.text, r.open_quote) for r in got) == Counter(want)


def ledger(spark, data_dir, folder):
    ds = Dataset(spark, os.path.join(data_dir, "sf0.001"))
    warehouse = Warehouse(spark, folder, namespace=f"contents{os.path.basename(folder)}")
    warehouse.create(lookup(ds.declarations, LEDGER))
    return LoadContext(spark, warehouse, ds.declarations, ds.lines), ds


FILES = "file_id long, file_name string, content string, csv_options array<struct<key: string, value: string>>, snapshot_id string"
# Made up for the test: one small file for each option, and what its second and third columns hold.
OPTION_FILES = [
    ({"Encoding": "ISO-8859-1"}, "1,a,José,,,,,\n", [("a", "José")]),
    ({"encoding": "UTF-16LE", "header": "TRUE"}, "﻿entry_id,x\n1,a,日本\n", [("a", "日本")]),
    ({"QUOTE": "'"}, "1,'a,b','it\\'s'\n", [("a,b", "it's")]),
    ({"escape": '"'}, '1,"a","9"" wide"\n', [("a", '9" wide')]),
    ({"comment": "#", "header": "true"}, "# made up\n\nid,a,b\n#x\n1,a,#b\n# end\n", [("a", "#b")]),
    ({"nullValue": "-"}, "1,a,-\n2,b,--\n3,c,\n", [("a", None), ("b", "--"), ("c", None)]),
    ({"multiLine": "true", "escape": '"'}, '1,a,"x\n""y"""\n2,b,z\n', [("a", 'x\n"y"'), ("b", "z")]),
    ({"sep": "\t", "mode": "DROPMALFORMED"}, "1\ta\tb\n2\ta\tb\t1.50\tEUR\t\t\ttrue\n", [("a", "b")]),
    ({}, "\n\n1, a , b \n\n1, a , b \n", [(" a ", " b "), (" a ", " b ")]),
    ({}, "1,a,b\nE-2,c,d\n", []),
    ({"mode": "FAILFAST"}, "1,a,b\n", []),
    ({}, "", []),
]


def test_each_file_is_read_with_its_own_options(spark, data_dir, scratch_dir):
    ctx, _ = ledger(spark, data_dir, scratch_dir)
    rows = []
    for i, (options, text, _) in enumerate(OPTION_FILES):
        encoding = {k.lower(): v for k, v in options.items()}.get("encoding", "utf-8")
        rows.append((i, f"sender/{i}.csv", base64.b64encode(text.encode(encoding)).decode(), list(options.items()), f"load {i}"))
    report = writes.load_contents(ctx, spark.createDataFrame(rows, FILES), LEDGER).collect()
    got = Counter((r.snapshot_id, r.account_ref, r.title) for r in ctx.warehouse.read(LEDGER).collect())
    assert got == Counter((f"load {i}", *row) for i, (_, _, wanted) in enumerate(OPTION_FILES) for row in wanted)
    assert {r.file_id for r in report if not r.accepted} == {9, 10} and len(report) == len(OPTION_FILES)
    assert all(r.rows_written == len(OPTION_FILES[r.file_id][2]) for r in report)


def test_dates_in_a_declared_pattern(spark, data_dir, scratch_dir):
    ctx, _ = ledger(spark, data_dir, scratch_dir)
    forms = {"dd.MM.yyyy": "05.03.2026", "yyyyMMdd": "20260305", "d/MMM/yyyy": "5/Mar/2026"}
    rows = []
    for i, (form, text) in enumerate(forms.items()):
        content = "".join(f"1,a,t,,,{value},,\n" for value in (text, "2026-03-05", "31.02.2026", ""))
        rows.append((i, "s/f", base64.b64encode(content.encode()).decode(), [("dateFormat", form)], str(i)))
    writes.load_contents(ctx, spark.createDataFrame(rows, FILES), LEDGER)
    got = Counter((r.snapshot_id, r.booked_on) for r in ctx.warehouse.read(LEDGER).collect())
    assert got == Counter({(str(i), day): n for i in range(3) for day, n in ((dt.date(2026, 3, 5), 1), (None, 3))})


def test_sent_files_equal_a_plain_csv_reader(spark, data_dir, scratch_dir):
    ctx, ds = ledger(spark, data_dir, scratch_dir)
    files = ds.table("partner_files").collect()
    writes.load_contents(ctx, ds.table("partner_files"), LEDGER)
    want = Counter()
    for f in files:
        options = {o.key.lower(): o.value for o in f.csv_options}
        quote, escape = options.get("quote", '"'), options.get("escape", "\\")
        text = base64.b64decode(f.content).decode(options.get("encoding", "utf-8"))
        if comment := options.get("comment"):
            text = "\n".join(line for line in text.split("\n") if not line.startswith(comment))
        style = {"doublequote": escape == quote, "escapechar": None if escape == quote else escape}
        parsed = [r for r in csv.reader(io.StringIO(text, newline=""), delimiter=options.get("sep", ","), quotechar=quote, **style) if r]
        if options.get("header", "").lower() == "true":
            parsed = parsed[1:]
        none = ("", options.get("nullvalue", ""))
        parsed = [[None if v in none else v for v in (r + [""] * 8)[:8]] for r in parsed]
        if all(r[1] and (r[0] or "").lstrip("-").isdigit() for r in parsed):
            want.update((f.snapshot_id, int(r[0]), *r[1:3], r[4]) for r in parsed)
    stored = ctx.warehouse.read(LEDGER).collect()
    assert want and Counter((r.snapshot_id, r.entry_id, r.account_ref, r.title, r.currency) for r in stored) == want
