"""Readers of the raw scorer feeds (Parquet or CSV) with declared schemas.

A feed is read with its declared schema, never an inferred one, and every
STRING value that is exactly a missing-value token becomes NULL.  Other
values, padded names and lone spaces included, are kept byte for byte.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crease.functions.scalars import null_tokens
from crease.schemas import BALL_FEED, MATCH_FEED, TEAM_RENAMES
from crease.session import scratch_dir

FOOTER_THREADS = 16


class FeedSchemaError(ValueError):
    """The stored feed lacks a declared column or stores it with another type."""


def _check_footers(spark: SparkSession, files: list[str], declared: T.StructType) -> None:
    """Fail if the footer of any Parquet file lacks a declared column.

    Spark would fill such a column with NULLs for the rows of that file.  Only
    footers are read, many at a time.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()

    def missing(file: str) -> list[str]:
        path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file))
        reader = jvm.org.apache.parquet.hadoop.ParquetFileReader.open(
            jvm.org.apache.parquet.hadoop.util.HadoopInputFile.fromPath(path, conf))
        try:
            fields = reader.getFileMetaData().getSchema().getFields()
            stored = {fields.get(i).getName() for i in range(fields.size())}
        finally:
            reader.close()
        return [name for name in declared.names if name not in stored]

    with ThreadPoolExecutor(FOOTER_THREADS) as pool:
        for file, names in zip(files, pool.map(missing, files)):
            if names:
                raise FeedSchemaError(f"{file}: columns {names} are missing")


def _whole_number(value: Column, kind: T.DataType) -> Column:
    """Text such as ``223`` or ``223.0`` as an integer; a fraction or junk fails the job."""
    number = value.cast(T.DecimalType(38, 10))
    return F.when(number == F.floor(number), number.cast(kind)).when(
        number.isNotNull(), F.raise_error(F.concat(value, F.lit(" is not a whole number"))).cast(kind))


def _may_hold_line_breaks(spark: SparkSession, path: str) -> bool:
    """Whether some line of the CSV leaves a quote open or holds a lone carriage return."""
    line = F.col("value")
    quotes = F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))
    lines = spark.read.option("lineSep", "\n").text(path)
    return not lines.where((quotes % 2 == 1) | line.rlike("\r.")).isEmpty()


def _csv_text(spark: SparkSession, path: str, schema: T.StructType, line_breaks_in_fields: bool | None) -> DataFrame:
    """The CSV as text by header name; files of one folder must agree on their header."""
    if line_breaks_in_fields is None:
        line_breaks_in_fields = _may_hold_line_breaks(spark, path)
    text = (spark.read.option("header", True).option("escape", '"').option("enforceSchema", False)
            .option("multiLine", line_breaks_in_fields).option("mode", "FAILFAST")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("inferSchema", False).csv(path))
    missing = [f.name for f in schema.fields if f.name not in text.columns]
    if missing:
        raise FeedSchemaError(f"{path}: columns {missing} are missing")
    return text


def _typed(schema: T.StructType) -> list[Column]:
    """The columns of ``schema``, cast strictly from text; missing-value tokens are NULL in all but text columns."""
    cols = []
    for field in schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, T.IntegralType):
            c = _whole_number(null_tokens(c), field.dataType)
        elif not isinstance(field.dataType, T.StringType):
            c = null_tokens(c).cast(field.dataType)
        cols.append(c.alias(field.name))
    return cols


def read_table(spark: SparkSession, path: str, schema: T.StructType,
               fmt: str = "parquet", line_breaks_in_fields: bool = True) -> DataFrame:
    """Read ``path`` with the declared ``schema``; a missing path fails.

    Parquet files carry their own column names, which are checked against
    the declaration so that a renamed column fails the job instead of
    turning into NULLs; a retyped column fails the scan.  CSV is read as
    text by header name and cast strictly to the declared types, so junk in
    a numeric column fails too.  CSV files can only be split over tasks when no
    field holds a line break (``line_breaks_in_fields=False``).
    """
    if fmt == "parquet":
        table = spark.read.schema(schema).parquet(path)
        _check_footers(spark, table.inputFiles(), schema)
        # A stored column of another type fails the scan itself.
        return table
    if fmt == "csv":
        return _csv_text(spark, path, schema, line_breaks_in_fields).select(*_typed(schema))
    raise ValueError(f"unsupported feed format {fmt!r}")


def null_token_strings(df: DataFrame) -> DataFrame:
    """Turn missing-value tokens into NULL in every STRING column."""
    return df.select(*[
        null_tokens(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.StringType)
        else F.col(f.name)
        for f in df.schema.fields
    ])


def read_match_feed(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The match feed, one row per line, tokens as NULL; repeated ids stay."""
    return null_token_strings(read_table(spark, path, MATCH_FEED, fmt))


def read_ball_feed(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The ball feed, one row per line (verbatim replays stay), tokens as NULL."""
    return null_token_strings(read_table(spark, path, BALL_FEED, fmt))


def read_team_renames(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The franchise rename table: old_name, new_name.  Read as stored."""
    return read_table(spark, path, TEAM_RENAMES, fmt)


# What a delivery of lines adds to them; a scorer's own files do not have these columns.
DELIVERY_COLUMNS = ("line_no", "ingested_at")


def read_raw_file(spark: SparkSession, path: str, schema: T.StructType,
                  line_breaks_in_fields: bool | None = None) -> DataFrame:
    """Read a scorer's CSV, which lacks the delivery columns of ``schema``, and number its lines 1..n.

    Lines are numbered as they stand in the file, or in the files of a folder
    in the order of their names; ``ingested_at`` is NULL.  The text is parsed once,
    into a staged Parquet copy that fixes every line's place: the part of the file
    it came from and its number there.  Only the parts' sizes are added up.

    A file is split over tasks unless a field holds a line break, which a look
    at all its lines tells when ``line_breaks_in_fields`` is None.
    """
    content = T.StructType([f for f in schema.fields if f.name not in DELIVERY_COLUMNS])
    staged = scratch_dir(spark, "raw-file")
    (_csv_text(spark, path, content, line_breaks_in_fields)
     .select(*_typed(content), F.col("_metadata.file_path").alias("_file"),
             F.col("_metadata.file_block_start").alias("_part"), F.monotonically_increasing_id().alias("_row"))
     .write.parquet(staged))
    lines = spark.read.parquet(staged)
    earlier = Window.orderBy("_file", "_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (lines.groupBy("_file", "_part").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_lines"))
             .select("_file", "_part", (F.coalesce(F.sum("_lines").over(earlier), F.lit(0)) - F.col("_first") + 1)
                     .alias("_shift")))
    # There is one row per part, so the lines themselves need not move.
    numbered = lines.join(F.broadcast(parts), ["_file", "_part"]).withColumns(
        {"line_no": F.col("_row") + F.col("_shift"), "ingested_at": F.lit(None).cast("timestamp")})
    return null_token_strings(numbered.select(*schema.names))
