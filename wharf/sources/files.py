"""File sources and sinks: staged folders read in place, loaded, listed and exported.

These wrap Spark's readers and writers with the options warehouse loads need:
positional CSV with several NULL tokens, per-line lineage, file selection by
name or pattern, content hashes, dates derived from paths, and exports that
read back to the same rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class CsvFormat:
    """Parsing options for delimited files."""
    sep: str = ","
    line_sep: str | None = None
    header: bool = False
    quote: str = '"'
    escape: str = '"'
    trim: bool = False
    null_tokens: tuple[str, ...] = ()
    empty_as_null: bool = True
    date_format: str | None = None
    timestamp_format: str | None = None

    def reader_options(self) -> dict[str, str]:
        opts = {"sep": self.sep, "header": str(self.header).lower(), "quote": self.quote, "escape": self.escape,
                "ignoreLeadingWhiteSpace": str(self.trim).lower(), "ignoreTrailingWhiteSpace": str(self.trim).lower(),
                "mode": "PERMISSIVE"}
        if self.line_sep:
            opts["lineSep"] = self.line_sep
        if not self.empty_as_null:
            # keep a quoted empty field apart from a missing one
            opts["emptyValue"] = ""
            opts["nullValue"] = "\u0000"
        if self.date_format:
            opts["dateFormat"] = self.date_format
        if self.timestamp_format:
            opts["timestampFormat"] = self.timestamp_format
        return opts


def positional_schema(n: int) -> str:
    return ", ".join(f"c{i} string" for i in range(1, n + 1))


def csv_scan(spark: SparkSession, path: str, fmt: CsvFormat, columns: int | Sequence[str]) -> DataFrame:
    """Query delimited files in place: all-text positional columns plus the source file name.

    Gzip files are read by extension; they cannot be split, so many files beat one big one.
    """
    names = [f"c{i}" for i in range(1, columns + 1)] if isinstance(columns, int) else list(columns)
    df = (spark.read.options(**fmt.reader_options()).schema(", ".join(f"`{c}` string" for c in names)).csv(path)
          .withColumn("file_name", F.col("_metadata.file_name")))
    if fmt.null_tokens:
        df = df.withColumns({c: F.when(F.col(c).isin(*fmt.null_tokens), F.lit(None).cast("string")).otherwise(F.col(c))
                             for c in names})
    return df


def read_lines(spark: SparkSession, path: str, pattern: str | None = None) -> DataFrame:
    """Lines of text files with their file and 1-based line number (file lineage).

    Large files are read in several pieces. The lines of each piece are counted, and a line's number is its place in
    its piece after the lines of the pieces before, so no task sees a whole file.
    """
    df = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"), F.monotonically_increasing_id().alias("_pos"),
        F.col("value").alias("line"), F.col("_metadata.file_modification_time").alias("last_modified"))
    if pattern:
        df = df.where(F.col("file_path").rlike(anchored(pattern)))
    earlier = Window.partitionBy("_file").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    pieces = df.groupBy(F.col("file_path").alias("_file"), F.col("_block").alias("_start")).agg(F.min("_pos").alias("_first"), F.count("*").alias("_lines"))
    pieces = pieces.select("_file", "_start", "_first", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)).alias("_before"))
    numbered = df.join(pieces, (F.col("file_path") == F.col("_file")) & (F.col("_block") == F.col("_start")))
    line_no = F.col("_before") + F.col("_pos") - F.col("_first") + 1
    return numbered.select("file_path", "file_name", "line", "last_modified", line_no.alias("line_no"))


def anchored(pattern: str) -> str:
    """A regular expression that must match the whole string, as a file pattern does."""
    p = pattern
    if not p.startswith("^"):
        p = "^(?:" + p + ")"
    if not p.endswith("$"):
        p = p + "$"
    return p


def select_files(df: DataFrame, names: Sequence[str] | None = None, pattern: str | None = None,
                 prefix: str | None = None, col: str = "file_name") -> DataFrame:
    """Rows of the listed files, of files whose whole name matches a pattern, or under a prefix."""
    cond = F.lit(True)
    if names:
        cond = cond & F.col(col).isin(*names)
    if pattern:
        cond = cond & F.col(col).rlike(anchored(pattern))
    if prefix:
        cond = cond & F.col(col).startswith(prefix)
    return df.where(cond)


def binary_manifest(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """Name, size, MD5 and modification time of every file under a folder (``binaryFile`` source)."""
    reader = spark.read.format("binaryFile")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.option("recursiveFileLookup", "true").load(path).select(
        F.col("path"), F.col("length").alias("size_bytes"), F.md5("content").alias("md5"),
        F.col("modificationTime").alias("last_modified"))


def external_refresh(old: DataFrame, new: DataFrame, key: str = "path") -> DataFrame:
    """Register added, changed and removed files by comparing two manifests on name and hash."""
    o, n = old.alias("o"), new.alias("n")
    j = o.join(n, F.col(f"o.{key}") == F.col(f"n.{key}"), "full")
    status = (F.when(F.col(f"o.{key}").isNull(), "ADDED").when(F.col(f"n.{key}").isNull(), "REMOVED")
              .when(F.col("o.md5") != F.col("n.md5"), "CHANGED").otherwise("UNCHANGED"))
    return j.select(F.coalesce(F.col(f"o.{key}"), F.col(f"n.{key}")).alias(key), status.alias("status"),
                    F.col("n.md5").alias("md5"))


def path_date(path: Column, pattern: str, fmt: str = "yyyyMMdd", group: int = 1) -> Column:
    """A date taken from a file path by a regular expression and a date format."""
    text = F.regexp_extract(path, pattern, group)
    return F.when(text != "", F.try_to_date(text, fmt))


def json_scan(spark: SparkSession, path: str, outer_array: bool = False, column: str = "doc") -> DataFrame:
    """One VARIANT per JSON document; with ``outer_array`` each element of a top-level array is a document."""
    reader = spark.read.option("singleVariantColumn", column)
    if outer_array:
        reader = reader.option("multiLine", "true")
    df = reader.json(path).withColumn("file_name", F.col("_metadata.file_name"))
    if outer_array:
        arr = F.try_variant_get(F.col(column), "$", "array<variant>")
        df = df.select(F.explode(F.coalesce(arr, F.array(F.col(column)))).alias(column), "file_name")
    return df


def parquet_scan(spark: SparkSession, path: str, columns: Sequence[str] | None = None) -> DataFrame:
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df


def orc_scan(spark: SparkSession, path: str, columns: Sequence[str] | None = None) -> DataFrame:
    df = spark.read.orc(path)
    return df.select(*columns) if columns else df


def xml_scan(spark: SparkSession, path: str, row_tag: str, schema: str | None = None) -> DataFrame:
    """XML documents as rows, one per ``row_tag`` element."""
    reader = spark.read.format("xml").option("rowTag", row_tag)
    if schema:
        reader = reader.schema(schema)
    return reader.load(path)


def infer_schema(spark: SparkSession, path: str, fmt: str, options: Mapping[str, str] | None = None) -> DataFrame:
    """Column names and types the reader infers, as a small table (one row per column)."""
    schema = spark.read.format(fmt).options(**{"inferSchema": "true", **(options or {})}).load(path).schema
    return spark.createDataFrame([(f.name, f.dataType.simpleString(), f.nullable) for f in schema.fields],
                                 "column_name string, data_type string, nullable boolean")


def external_table(spark: SparkSession, path: str, fmt: CsvFormat, columns: int,
                   computed: Mapping[str, Column] | None = None, partition: Mapping[str, Column] | None = None) -> DataFrame:
    """Files seen as a table: VALUE (an object with keys c1..cn), computed columns and path partitions."""
    raw = csv_scan(spark, path, fmt, columns)
    names = [f"c{i}" for i in range(1, columns + 1)]
    out = raw.select(F.to_variant_object(F.struct(*names)).alias("value"), *names,
                     F.col("_metadata.file_path").alias("metadata_filename"))
    for name, expr in {**(partition or {}), **(computed or {})}.items():
        out = out.withColumn(name, expr)
    return out.drop(*names)


def unload_csv(df: DataFrame, path: str, header: bool = True, single_file: bool = False,
               max_records_per_file: int | None = None, compression: str = "gzip") -> None:
    """Export as CSV, replacing what is there; NULL as empty, empty strings quoted, no trimming."""
    out = df.coalesce(1) if single_file else df
    w = (out.write.mode("overwrite").option("header", str(header).lower()).option("compression", compression)
         .option("nullValue", "")
         .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false"))
    if max_records_per_file:
        w = w.option("maxRecordsPerFile", max_records_per_file)
    w.csv(path)


def unload_json(df: DataFrame, path: str, keep_nulls: bool = False) -> None:
    """One JSON object per row; NULL fields are omitted unless ``keep_nulls``."""
    df.write.mode("overwrite").option("ignoreNullFields", str(not keep_nulls).lower()).json(path)


def unload_parquet(df: DataFrame, path: str, partition_by: Sequence[str] | None = None) -> None:
    w = df.write.mode("overwrite").option("compression", "snappy")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
