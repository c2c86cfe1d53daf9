"""Read CSV feeds with fixed schemas, and write them from tables or archived lines."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    floor,
    from_csv,
    left,
    length,
    lit,
    octet_length,
    regexp_extract,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from starloom.functions.text import has_content
from starloom.sources.feeds import Feed

DIALECT = {
    "sep": ",",
    "quote": '"',
    "escape": "\\",
    "dateFormat": "yyyy-MM-dd",
    "enableDateTimeParsingFallback": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}

# Reads each line as one field: the separator and quote are Unicode noncharacters, which do not occur in normal text.
WHOLE_LINE_DIALECT = DIALECT | {"sep": "\uffff", "quote": "\ufffe", "escape": "\ufffe"}
# Matches a double-quoted field. Possessive quantifiers prevent a stack overflow on long fields.
QUOTED_FIELD_PATTERN = r'"(?:[^"\\]++|\\(?s:.))*+"'
# Spark's CSV parser fails the whole file if a line has more fields than this.
MAX_PARSER_FIELDS = 20_480

LINES_PER_FILE = 2_000_000
# Each exported file is read by a single task anyway, so gzip does not reduce parallelism.
EXPORT_COMPRESSION = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


@dataclass(frozen=True)
class CsvSource:
    """A feed's CSV source: a single file, a directory tree or a glob.

    Each file's header is skipped and fields map to columns by position. Empty, missing and unparsable fields
    become null and extra fields are dropped; the row is always kept. ``line_end`` is the line separator. The
    default accepts both LF and CRLF, and treats any other carriage return as data.

    Set ``multi_line`` only for well-formed files whose quoted fields may contain line breaks. Spark then reads each
    file in a single task, and an unclosed quote can consume the following lines.
    """

    feed: Feed
    path: str
    multi_line: bool = False
    line_end: str = "\n"

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all files as a batch DataFrame."""
        return self._rows(spark.read)

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """Return a streaming DataFrame that reads files as they arrive."""
        return self._rows(spark.readStream)

    def _rows(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        reader = reader.options(
            header=True, recursiveFileLookup=True, lineSep=self.line_end
        )
        if self.multi_line:
            return (
                reader.schema(self.feed.schema)
                .options(**DIALECT, multiLine=True)
                .csv(self.path)
            )
        lines = (
            reader.schema("line string").options(**WHOLE_LINE_DIALECT).csv(self.path)
        )
        line = col("line")
        if self.line_end == "\n":
            line = when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(
                line
            )
        parsed = from_csv(
            truncate_for_parser(line, len(self.feed.columns)),
            self.feed.schema.simpleString(),
            DIALECT,
        )
        return lines.select(parsed.alias("row")).select("row.*")


def truncate_for_parser(line: Column, field_count: int) -> Column:
    """Truncate a line to its first ``field_count`` fields if it is long enough to exceed the parser's field limit."""
    field_pattern = f"(?:{QUOTED_FIELD_PATTERN})?+[^,]*+"
    truncated = regexp_extract(
        line, f"^{field_pattern}(?:,{field_pattern}){{0,{field_count - 1}}}", 0
    )
    return when(octet_length(line) < MAX_PARSER_FIELDS, line).otherwise(truncated)


def export_feed(rows: DataFrame, feed: Feed, folder: str) -> CsvSource:
    """Write a table as a feed's gzipped CSV files. All values round-trip, except that empty strings become null."""
    path = f"{folder}/{feed}"
    writer = rows.select(feed.columns).write.options(
        **DIALECT, **EXPORT_COMPRESSION, maxRecordsPerFile=LINES_PER_FILE
    )
    writer.csv(path, header=True, lineSep="\n")
    return CsvSource(feed, path, multi_line=True)


def restore_files(
    lines: DataFrame,
    feed: Feed,
    folder: str,
    lines_per_file: int = LINES_PER_FILE,
    *,
    compress: bool = False,
) -> CsvSource:
    """Restore a feed's files from an archive with one row per physical line, appending them to a landing folder.

    Large files are split into parts, each with the file's header, so no single task writes the whole file. If
    the first line is blank or missing, the feed's column names are used as the header so no data line is skipped.
    With ``compress``, the parts are gzipped and each is then read by a single task.
    """
    path = f"{folder}/{feed}"
    line_no = col("line_no")
    text = col("line_text")
    feed_lines = lines.filter(col("feed") == feed).select(
        xxhash64("file_name").alias("file"),
        floor(line_no / lines_per_file).alias("part"),
        line_no,
        text,
    )
    header = coalesce(
        F.min(when((line_no == 1) & has_content(text), text)),
        lit(",".join(feed.columns)),
    )
    headers = (
        feed_lines.groupBy("file")
        .agg(collect_set("part").alias("parts"), header.alias("line_text"))
        .select("file", explode("parts").alias("part"), "line_text")
    )
    (
        feed_lines.filter(line_no != 1)
        .unionByName(headers, allowMissingColumns=True)
        .repartition("file", "part")
        .sortWithinPartitions("file", "part", line_no.asc_nulls_first())
        .drop("line_no")
        .write.mode("append")
        .options(**(EXPORT_COMPRESSION if compress else {}))
        .partitionBy("file", "part")
        .text(path, lineSep="\r\n")
    )
    return CsvSource(feed, path, line_end="\r\n")
