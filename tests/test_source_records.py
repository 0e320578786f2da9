"""Uniform records of dropped lines and of files kept as bytes."""

import datetime as dt
from meridian.sources.records import DroppedLines, RawFiles, describe, read_records

LINES = {"a.csv": ["Unit ID;made;made;gone", "E1; 5;x;", "", "E2;N/A;;nan", "E3"], "bad.csv": ["a", "1,2"], "none.csv": ["a,b", ","]}
RAW = [(1, "a.csv", b'Unit ID,note\nE1,"x, ""y"""\n\nE2'), (2, "a.csv", b"b\n1\n"), (3, "bad.csv", b"a\n"), (4, "none.csv", b"a,b\nNA,\n")]


def collect(source):
    return sorted(((r["file_name"], r["file_id"], r["row_index"], r["record"]) for r in read_records(source).collect()), key=repr)


def test_both_kinds_give_the_same_records(spark):
    rows = [(i, name, i, line, dt.datetime(2025, 1, 1)) for name, text in LINES.items() for i, line in enumerate(text)]
    lines = DroppedLines(spark.createDataFrame(rows, "line_id long, file_name string, line_no int, line string, received_at timestamp"))
    assert collect(lines) == [("a.csv", None, 0, {"unit_id": "E1", "made": " 5", "made_1": "x"}),
                              ("a.csv", None, 1, {"unit_id": "E2", "made": None, "made_1": None}), ("a.csv", None, 2, {"unit_id": "E3", "made": None, "made_1": None})]
    raw = RawFiles(spark.createDataFrame(RAW, "file_id long, file_name string, content binary"))
    assert collect(raw) == [("a.csv", 1, 0, {"unit_id": "E1", "note": 'x, "y"'}), ("a.csv", 1, 1, {"unit_id": "E2", "note": None}), ("a.csv", 2, 0, {"b": "1"})]
    told = {(r["file_name"], r["file_id"]): (r["kind"], r["columns"], r["row_count"], r["error"] is None) for s in (lines, raw) for r in describe(s).collect()}
    assert told[("a.csv", None)] == ("dropped lines", ["unit_id", "made", "made_1"], 3, True) and told[("bad.csv", None)][3] is False
    assert told[("a.csv", 1)] == ("raw files", ["unit_id", "note"], 2, True) and told[("bad.csv", 3)] == ("raw files", None, 0, False)
