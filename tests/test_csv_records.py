"""CSV records from bytes, on made-up files with hand-written results and against Python's reader."""

import csv
import io
import random

from meridian.operators.csv_records import csv_records

FILES = "file_id long, file_name string, content binary"


def read(spark, *contents):
    files = spark.createDataFrame([(i, f"f{i}.csv", c) for i, c in enumerate(contents)], FILES)
    out = {i: [] for i in range(len(contents))}
    for r in csv_records(files).orderBy("file_id", "record_no").collect():
        out[r["file_id"]].append(tuple(r[1:]))
    return list(out.values())


def test_quotes_separators_and_encodings(spark):
    got = read(spark, 'a,"b;\n;",c\r\n1,"x ""y"" ,\r\nz",\r\n\r\n   \r\n 2,it"s\r\n'.encode(), "\ufeffä;b\n1;2".encode(), "ä\tb,b\tc\n1\t2".encode("latin-1"),
               b"a,b;c\n1,2;3\n")
    assert got[0] == [(0, "utf-8", ",", ["a", "b;\n;", "c"], None), (1, "utf-8", ",", ["1", 'x "y" ,\r\nz', ""], None),
                      (2, "utf-8", ",", [" 2", 'it"s', None], None)]
    assert got[1] == [(0, "utf-8", ";", ["ä", "b"], None), (1, "utf-8", ";", ["1", "2"], None)]
    assert got[2] == [(0, "latin-1", "\t", ["ä", "b,b", "c"], None), (1, "latin-1", "\t", ["1", "2", None], None)]
    assert got[3][1] == (1, "utf-8", ",", ["1", "2;3"], None)


def test_malformed_files_are_rejected_whole(spark):
    got = read(spark, b"", b"a,b\n", b"a,b\n1,2\n1,2,3\n", b'a,b\n1,"2\n3,4\n', None, b"\n \n", b'"a')
    assert all(len(rows) == 1 and rows[0][:4] == (None,) * 4 and f"f{i}.csv" in rows[0][4] for i, rows in enumerate(got))
    assert ["quote" in rows[0][4] for rows in got] == [False, False, False, True, False, False, True]


def test_random_files_equal_pythons_reader(spark):
    draw, contents, expected = random.Random(4), [], []
    for _ in range(60):
        sign, end, width = draw.choice(",;\t"), draw.choice(["\n", "\r\n"]), draw.randrange(2, 5)
        body = [["".join(draw.choices(['"', "\n", ",", ";", "\t", "x", " ", "é"], k=draw.randrange(5))) for _ in range(draw.randrange(2, width + 1))] for _ in range(6)]
        out = io.StringIO()
        csv.writer(out, delimiter=sign, lineterminator=end).writerows([[f"c{i}" for i in range(width)], *body])
        contents.append(out.getvalue().encode())
        rows = list(csv.reader(io.StringIO(out.getvalue(), newline=""), delimiter=sign))
        expected.append([r + [None] * (width - len(r)) for r in rows])
    assert [[r[3] for r in rows] for rows in read(spark, *contents)] == expected


def test_long_fields_and_many_quotes(spark):
    long = '""' * 200_000 + "\n," * 100_000
    rows = read(spark, f'a,b\n1,"{long}"\n'.encode(), ("a,b\n" + "1,2\n" * 50_000).encode())
    assert rows[0][1][3] == ["1", long.replace('""', '"')] and len(rows[1]) == 50_001
