"""CSV reading and writing with one shared set of options, so text round-trips intact.

Quotes, commas, line breaks, Unicode, empty text versus null and text such as
``NA`` survive a write and a read with these options; timestamps keep microseconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Options shared by every CSV writer and reader in the library.
CSV_OPTIONS = {
    "header": "false",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
    "mode": "PERMISSIVE",
}
#: Writing: a null is an empty unquoted field and empty text is written as "".
WRITE_OPTIONS = {**CSV_OPTIONS, "lineSep": "\n", "nullValue": "", "emptyValue": '""'}
#: Reading: the parser reports an unquoted empty field as this token, which maps to
#: null, while a quoted "" stays empty text.  (With an empty null token the two
#: would be indistinguishable.)  The line separator is the one written, as the reader would
#: otherwise take it from the first line break it meets, which may be part of a quoted text.
#: A damaged file fails the load, to be repaired and loaded again, rather than turn to nulls.
READ_OPTIONS = {**CSV_OPTIONS, "lineSep": "\n", "mode": "FAILFAST", "nullValue": "\u0000<null>\u0000", "emptyValue": ""}


def write_csv(df: DataFrame, path: str, mode: str = "append", header: bool = False) -> None:
    """Write headerless (by default) CSV part files with the shared options."""
    opts = dict(WRITE_OPTIONS, header=str(header).lower())
    df.write.mode(mode).options(**opts).csv(path)


def csv_scan_positional(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headerless CSV, naming and typing the columns by position."""
    return spark.read.options(**READ_OPTIONS).schema(schema).csv(path)


#: What is left of a line without its doubled quotes and whole quoted fields shows that it is no record of
#: its own: a quoted field goes on in the next line.
_QUOTED_FIELD = r'(^|,)"[^"]*+"(?=,|$)'
_OPEN_FIELD = r'(^|,)"'
#: A carriage return inside a line, which may be text, and a line of spaces, which may be a value.
_UNCLEAR = r"\r|^[\x00-\x20]+$"


def one_record_a_line(spark: SparkSession, path: str) -> bool:
    """Whether every line of a CSV file with a header is one record, so that its lines can be dealt to many tasks.

    Not so if a quoted text holds a line break, if line ends are mixed, or if the header comes again as a row.
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    header = lines.first()
    if header is None:
        return False
    line = F.regexp_replace("value", r"\r\z", "")
    left = F.regexp_replace(F.replace(line, F.lit('""'), F.lit("")), _QUOTED_FIELD, "$1")
    windows_end = F.col("value").endswith("\r")
    found = lines.agg(F.bool_or(left.rlike(_OPEN_FIELD) | line.rlike(_UNCLEAR)).alias("broken"),
                      (F.bool_or(windows_end) & ~F.bool_and(windows_end)).alias("mixed"),
                      F.count_if(F.col("value") == header.value).alias("headers")).first()
    return not found.broken and not found.mixed and found.headers == 1


def csv_scan_inferred(spark: SparkSession, path: str, null_tokens: tuple[str, ...] = ("",)) -> DataFrame:
    """Read CSV with a header, inferring each column's type from its values.

    Only ``null_tokens`` mean null (by default only the empty field), so text such
    as ``NA`` or ``null`` stays a value.  Many tasks share a file, unless its records
    are not its lines: Spark then reads it as a whole.
    """
    if len(null_tokens) != 1:
        raise ValueError("Spark's CSV reader takes exactly one null token")
    whole = "false" if one_record_a_line(spark, path) else "true"
    return (spark.read.options(**CSV_OPTIONS).option("header", "true").option("multiLine", whole)
            .option("inferSchema", "true").option("nullValue", null_tokens[0]).csv(path))


def csv_files(spark: SparkSession, folder: str) -> list[str]:
    """Paths of the ``.csv`` files directly inside ``folder`` (subfolders ignored).

    Listed with the binary-file source over a ``*.csv`` glob, which reads no file
    content when only the path is selected; the list has one entry per file.
    """
    listing = spark.read.format("binaryFile").load(f"{folder.rstrip('/')}/*.csv").select("path")
    return sorted(r.path for r in listing.collect())


