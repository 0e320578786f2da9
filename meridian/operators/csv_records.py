"""CSV files held as bytes, as records: encoding, separator, quoting and whole rejection.

A file is taken apart by regular expressions whose loops never step back, so the
time grows with the file and long quoted fields are no trouble.  A field is an
optional quoted part, in which separators and line ends are text, and whatever
follows it up to the next separator or line end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEPARATORS = (",", ";", "\t")
OPEN = '"[^"]*+(?:""[^"]*+)*+'


def _field(separators: str) -> str:
    return rf'(?:{OPEN}(?:"|\z))?+[^{separators}\n]*+'


def _header(text: Column) -> Column:
    """The first record that isn't blank, with any of the separators."""
    every = "".join(SEPARATORS)
    return F.regexp_extract(text, rf"\A(?: *\r?\n)*+({_field(every)}(?:[{every}]{_field(every)})*+)", 1)


def separator_of(header: Column) -> Column:
    """The separator that a header has most often outside quotes; on ties the first of comma, semicolon and tab."""
    bare = F.regexp_replace(header, rf'(\A|[{"".join(SEPARATORS)}]){OPEN}"', "$1")
    counts = F.array(*[F.struct(F.length(F.regexp_replace(bare, f"[^{s}]", "")).alias("n"), F.lit(-i).alias("place"), F.lit(s).alias("sign"))
                       for i, s in enumerate(SEPARATORS)])
    return F.array_max(counts)["sign"]


def _by_separator(pattern: str) -> Column:
    """A pattern in which SIGN and FIELD stand for the file's separator and a field."""
    filled = F.lit(None).cast("string")
    for s in SEPARATORS:
        filled = F.when(F.col("separator") == s, pattern.replace("FIELD", _field(s)).replace("SIGN", s)).otherwise(filled)
    return filled


def unquote(field: Column) -> Column:
    """A field's text: without enclosing quotes, and with one quote for two."""
    quoted = F.regexp_extract(field, rf'\A{OPEN}"', 0)
    inner = F.replace(F.substring(quoted, F.lit(2), F.length(quoted) - 2), F.lit('""'), F.lit('"'))
    return F.when(quoted != "", F.concat(inner, F.substring(field, F.length(quoted) + 1, F.length(field)))).otherwise(field)


def csv_records(files: DataFrame) -> DataFrame:
    """Records of files (file_id, file_name, content), the header as number 0, or one row with an ``error``.

    The encoding is UTF-8 where all bytes are valid UTF-8, else Latin-1.  Records
    end at LF or CRLF; those that are empty or all spaces are skipped.  Short
    records are filled up with nulls.  A file without a data record, with a record
    longer than its header or with a quote that never closes is rejected whole.
    """
    valid = F.is_valid_utf8(F.col("content").cast("string"))
    text = F.when(valid, F.regexp_replace(F.decode("content", "UTF-8"), "\\A\ufeff", "")).otherwise(F.decode("content", "ISO-8859-1"))
    files = files.select("file_id", "file_name", F.when(valid, "utf-8").otherwise("latin-1").alias("encoding"), F.coalesce(text, F.lit("")).alias("text"))
    files = files.withColumn("separator", separator_of(_header(F.col("text"))))
    records = F.regexp_extract_all("text", _by_separator(r"FIELD(?:SIGNFIELD)*+(?:\n|\z)"), F.lit(0))
    records = F.filter(F.transform(records, lambda r: F.regexp_replace(r, r"\r?\n\z", "")), lambda r: F.trim(r) != "")
    files = files.withColumn("records", records).drop("text")
    unclosed = F.exists("records", lambda r: F.regexp_like(r, _by_separator(rf"\A(?:FIELDSIGN)*+{OPEN}\z")))
    fields = F.transform("records", lambda r: F.regexp_extract_all(F.concat(r, F.col("separator")), _by_separator("(FIELD)SIGN"), F.lit(1)))
    files = files.withColumn("unclosed", unclosed).withColumn("records", F.when(~F.col("unclosed"), fields))
    width = F.size(F.get("records", F.lit(0)))
    problem = (F.when(F.col("unclosed"), "a quote is never closed").when(F.size("records") < 2, "no data record")
               .when(F.exists("records", lambda r: F.size(r) > width), "a record is longer than the header"))
    files = files.withColumn("width", width).withColumn("error", F.concat("file_name", F.lit(": "), problem))
    rows = files.select("file_id", "encoding", "separator", "width", "error", F.posexplode(
        F.when(F.col("error").isNull(), F.col("records")).otherwise(F.array(F.array().cast("array<string>")))).alias("place", "record"))
    fields = F.transform(F.sequence(F.lit(0), F.col("width") - 1), lambda i: unquote(F.get("record", i)))
    good = F.col("error").isNull()
    return rows.select("file_id", F.when(good, F.col("place").cast("long")).alias("record_no"), F.when(good, F.col("encoding")).alias("encoding"),
                       F.when(good, F.col("separator")).alias("separator"), F.when(good, fields).alias("fields"), "error")
