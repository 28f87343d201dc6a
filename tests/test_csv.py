"""CSV export and header-bound reading, with odd field values."""

from __future__ import annotations

import glob
import os

from verdelake.sources import csv_files
from verdelake.sources.csv_files import NULL_TOKENS, read_csv, write_csv
from verdelake.schema import REQUEST_FIELDS

# Made-up values for the test: separators, quotes, line breaks, padding,
# accents and null-like tokens.
ODD = [
    ("RQ1", "CL1", "FR1", "OP1", "2026-01-01 10:00", "1,50", "60", "completata"),
    ("RQ2", ' "quoted" ', "FR,2", "OP\t2", "2026-01-02T10:00", " 12.50 ", None, "IN RITARDO "),
    ("RQ3", "line\nbreak", "FR3", "OP3", "", "n.d.", "1h30", "città"),
    ("RQ4", "NA", "NULL", "--", "#N/A", "n/a", "None", "annullata"),
    (None, None, None, None, None, None, None, None),
]


def test_round_trip_keeps_values(spark, scratch_dir):
    df = spark.createDataFrame(ODD, ", ".join(f"{c} string" for c in REQUEST_FIELDS))
    path = os.path.join(scratch_dir, "out")
    run = write_csv(df, path, REQUEST_FIELDS, files=2)
    files = glob.glob(os.path.join(run, "files", "**", "*.txt"), recursive=True)
    assert files
    for f in files:
        data = open(f, "rb").read()
        assert data.startswith(",".join(REQUEST_FIELDS).encode() + b"\r\n")
        assert b"\r\n" in data
    # A second export replaces the first for readers.
    write_csv(df.limit(0), path, REQUEST_FIELDS, files=1)
    assert read_csv(spark, path, REQUEST_FIELDS, []).count() == 0
    back = read_csv(spark, run + "/files", REQUEST_FIELDS, [])
    expected = [tuple(None if v in (None, "") else v for v in r) for r in ODD]
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(expected, key=repr)


def test_null_tokens_and_reordered_header(spark, scratch_dir):
    cols = list(reversed(REQUEST_FIELDS))
    path = os.path.join(scratch_dir, "mixed")
    os.makedirs(path)
    with open(os.path.join(path, "a.csv"), "w", encoding="utf-8", newline="") as f:
        f.write(",".join(REQUEST_FIELDS) + "\r\n" + "RQ1,CL1,FR1,OP1,2026-01-01 10:00,NA,,completata\r\n")
    with open(os.path.join(path, "b.csv"), "w", encoding="utf-8", newline="") as f:
        f.write(",".join(cols) + "\r\n" + "annullata,5,0,2026-01-02 10:00,OP2,FR2,CL2,RQ2\r\n,,,,,,,\r\n")
    got = sorted(map(tuple, read_csv(spark, path, REQUEST_FIELDS, NULL_TOKENS).collect()), key=repr)
    assert got == sorted(
        [
            ("RQ1", "CL1", "FR1", "OP1", "2026-01-01 10:00", None, None, "completata"),
            ("RQ2", "CL2", "FR2", "OP2", "2026-01-02 10:00", "0", "5", "annullata"),
            (None,) * 8,
        ],
        key=repr,
    )


def test_many_rows_go_into_several_files(spark, scratch_dir, monkeypatch):
    """A task reads a file with line breaks as a whole, so files stay small however large a partition is."""
    monkeypatch.setattr(csv_files, "ROWS_PER_FILE", 2)
    df = spark.createDataFrame(ODD, ", ".join(f"{c} string" for c in REQUEST_FIELDS)).coalesce(1)
    run = write_csv(df, scratch_dir, REQUEST_FIELDS)
    texts = [open(f, "rb").read() for f in glob.glob(os.path.join(run, "files", "*.txt"))]
    header = ",".join(REQUEST_FIELDS).encode() + b"\r\n"
    assert sorted(t.count(b"\r\n") for t in texts) == [2, 3, 3] and all(t.startswith(header) and t.count(header) == 1 for t in texts)
    assert read_csv(spark, scratch_dir, REQUEST_FIELDS, []).count() == len(ODD)
