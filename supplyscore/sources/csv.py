"""CSV options shared by feed reading and exports.

Text survives a round trip exactly: quotes are doubled inside quoted
fields, nothing is trimmed, NULL is an empty field and the empty string is
a quoted empty field. Whole lines are written as text, because Spark's CSV
writer leaves fields with spaces at their edges unquoted. Spark reads both empty forms with one option, so a
quoted empty field is read as a marker and turned back into "".
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Stands for an empty text while a file is read; new in each process, so no data holds it.
EMPTY_MARK = f"empty-{uuid.uuid4().hex}"

CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": EMPTY_MARK,
    "encoding": "UTF-8",
}


def restore_empty(column: str) -> Column:
    """The read value with the empty-string marker turned back into ""."""
    return F.when(F.col(column) == F.lit(EMPTY_MARK), F.lit("")).otherwise(F.col(column)).alias(column)


def restore_empty_all(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select(*[restore_empty(c) for c in columns])


def csv_field(text: Column) -> Column:
    """A text value as a CSV field, quoted where it holds a comma, a quote, a line
    break or white space at an edge; NULL is an empty field."""
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    special = (text == "") | text.rlike(r'(?U)[",\r\n]|\A\s|\s\z')
    return F.when(text.isNull(), F.lit("")).when(special, quoted).otherwise(text)


def csv_line(columns: Sequence[Column]) -> Column:
    """The CSV record of text columns, without its line break."""
    return F.concat_ws(",", *[csv_field(c) for c in columns])


def write_csv_text(df: DataFrame, path: str) -> None:
    """Write text columns as a CSV dataset; every part file starts with the
    header, and a frame without rows still gets one."""
    header = csv_line([F.lit(c) for c in df.columns])
    line = csv_line([F.col(f"`{c}`") for c in df.columns])
    # The lower 33 bits of the id number the rows of one task, which writes one file.
    first = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) == 0
    lines = df.select(F.when(first, F.concat(header, F.lit("\n"), line)).otherwise(line).alias("value"))
    lines.write.mode("errorifexists").option("maxRecordsPerFile", 0).text(path)
    spark = df.sparkSession
    if spark.read.text(path).isEmpty():
        spark.range(1).select(header.alias("value")).write.mode("append").text(path)
    # The text writer has no choice of file name ending.
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    for status in fs.listStatus(folder):
        name = status.getPath().getName()
        target = spark._jvm.org.apache.hadoop.fs.Path(folder, name.replace(".txt", ".csv"))
        if name.startswith("part-") and not fs.rename(status.getPath(), target):
            raise OSError(f"{path}/{name} can't be renamed")
