"""Read delivered CSV files into a single DataFrame of raw, undecoded lines.

A delivery is a numbered set of files. Lines from all files are processed together and joined to a
small table of per-file metadata, so large files are read in parallel and large numbers of small
files need no driver-side loop.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from saldo.functions import csv_text
from saldo.functions.parsing import empty_to_null, literal
from saldo.operators.schema import union_all
from saldo.operators.skew import SALT, deterministic_salt
from saldo.sources.files import depth, is_file
from saldo.sources.folder import TableFolder
from saldo.sources.scratch import Staged, materialize
from saldo.tables import CSV_LINES

FILE_KEY = ["delivery_id", "file_name"]

# Broadcast threshold for file metadata. Size is estimated as text length plus a fixed overhead per entry.
BROADCAST_BYTES = 64 * 2**20
_BYTES_PER_FACT = 128

# Small row groups let a scan for one table skip other tables' records and spread its own across many tasks.
# The fields are never filtered on and have high cardinality, so statistics and dictionary encoding only add overhead.
_RECORD_LAYOUT = {
    "parquet.block.row.count.limit": 10_000,
    "parquet.enable.dictionary#fields.list.element": False,
    "parquet.column.statistics.enabled#fields.list.element": False,
}


def read_lines(
    spark: SparkSession, location: str, wanted: Collection[str] = ()
) -> DataFrame:
    """Read the lines of all deliveries at ``location`` using the ``CSV_LINES`` schema.

    The location contains either a ``csv_lines.parquet`` table, which may be empty, or CSV files. Top-level files
    belong to delivery 0, and all others must be in folders named by delivery number. Raises an error if neither
    is found, or if no CSV file has one of the ``wanted`` names. Zero-byte files are treated as missing.
    """
    folder = TableFolder(spark, location)
    if folder.exists(CSV_LINES):
        return folder.read(CSV_LINES)
    raw_df = _scan_raw_lines(
        spark, folder.root, recursiveFileLookup=True, pathGlobFilter="*.csv"
    )
    staged = Staged(
        raw_df,
        "lines",
        found=F.count_if(F.col("file_name").isin(*wanted)) if wanted else F.count("*"),
    )
    if not staged.metrics["found"]:
        raise FileNotFoundError(
            f"{folder.root} holds no {' or '.join(wanted) or 'CSV file'}"
        )

    path_parts = F.slice(
        F.split(F.parse_url("path", F.lit("PATH")), "/"),
        depth(spark, folder.root) + 2,
        3,
    )
    delivery_id = F.coalesce(
        F.when(F.size(path_parts) == 1, 0).when(
            F.size(path_parts) == 2, path_parts[0].try_cast("bigint")
        ),
        F.raise_error(F.concat(F.lit("not in a numbered delivery folder: "), "path")),
    )
    return _assign_line_numbers(staged.rows, ["path"], delivery_id)


def read_named_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read lines like ``read_lines``, but from explicit paths. Each path is one delivery, numbered from 0.

    A path is a file of any name or a folder of CSV files, such as an export. Raises an error if a path has no lines.
    """
    if not paths:
        raise ValueError("name at least one file")
    raw_dfs = []
    for index, path in enumerate(map(str, paths)):
        read_options = {} if is_file(spark, path) else {"pathGlobFilter": "*.csv"}
        raw_dfs.append(
            _scan_raw_lines(spark, path, **read_options).withColumn(
                "number", F.lit(index)
            )
        )
    staged = Staged(union_all(raw_dfs), "lines", found=F.collect_set("number"))
    if missing_indices := set(range(len(paths))).difference(staged.metrics["found"]):
        raise FileNotFoundError(f"{paths[min(missing_indices)]} holds no CSV line")
    return _assign_line_numbers(
        staged.rows, ["number", "path"], F.col("number").cast("bigint")
    )


def _scan_raw_lines(spark: SparkSession, location: str, **options: object) -> DataFrame:
    """Read raw lines with their file ``path``, name, ``split`` offset and a ``row_id`` that increases per split."""
    file_name = F.col("_metadata.file_name")
    decoded_name = F.url_decode(F.replace(file_name, F.lit("+"), F.lit("%2B")))
    return spark.read.text(location, lineSep="\n", **options).select(
        F.col("_metadata.file_path").alias("path"),
        F.when(file_name.contains("%"), decoded_name)
        .otherwise(file_name)
        .alias("file_name"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("row_id"),
        F.col("value").cast("binary").alias("line_bytes"),
    )


def _assign_line_numbers(
    raw_df: DataFrame, file_key: list[str], delivery_id: Column
) -> DataFrame:
    """Convert materialized ``_scan_raw_lines`` output to ``CSV_LINES``, numbering each file's lines across splits."""
    splits_df = raw_df.groupBy(*file_key, "split").agg(
        F.max("row_id").alias("last_id"), F.count("*").alias("lines")
    )
    last_line = F.sum("lines").over(Window.partitionBy(*file_key).orderBy("split"))
    offsets = Staged(
        splits_df.select(
            *file_key,
            "split",
            delivery_id.alias("delivery_id"),
            (last_line - F.col("last_id")).alias("offset"),
        ),
        "splits",
        size=F.sum(F.octet_length("path") + _BYTES_PER_FACT),
    )
    joined_df = _join_file_metadata(
        raw_df, offsets.rows, [*file_key, "split"], "row_id", offsets.metrics["size"]
    )
    return joined_df.withColumn("line_no", F.col("row_id") + F.col("offset")).select(
        CSV_LINES.columns
    )


def _join_file_metadata(
    lines_df: DataFrame,
    metadata_df: DataFrame,
    key: list[str],
    position_col: str,
    size: int | None,
) -> DataFrame:
    """Join file metadata to lines, broadcasting it if ``size`` allows and using a salted sort-merge join otherwise."""
    if (size or 0) <= BROADCAST_BYTES:
        return lines_df.join(F.broadcast(metadata_df), key)
    salted_df = lines_df.withColumn(SALT, deterministic_salt(lines_df, position_col))
    salted_metadata_df = (
        salted_df.select(*key, SALT).distinct().join(metadata_df.hint("merge"), key)
    )
    return salted_df.join(salted_metadata_df.hint("merge"), [*key, SALT]).drop(SALT)


@dataclass(frozen=True)
class FileSet:
    """Parsed CSV records (``fields``) and one row of metadata for each file to read (``files``).

    ``files`` contains the file key, ``encoding``, ``delimiter``, ``header_line``, lowercased header
    ``columns`` and ``record_count``. ``size`` is an upper bound on the size of ``files`` in bytes.
    """

    fields: DataFrame
    files: DataFrame
    size: int

    @classmethod
    def of(
        cls,
        lines_df: DataFrame,
        delimiter: str | None = None,
        encoding: str | None = None,
    ) -> FileSet:
        """Parse lines, detecting each file's dialect. A ``delimiter`` name or ``encoding`` overrides detection."""
        size = F.expr(
            f"sum(octet_length(array_join(columns, '')) + (size(columns) + 4) * {_BYTES_PER_FACT})"
        )
        staged_files = Staged(
            describe_files(lines_df, delimiter, encoding), "files", size=size
        )
        delimiter_expr = f"{csv_text.delimiter_char('delimiter')} AS mark"
        dialects_df = staged_files.rows.selectExpr(
            *FILE_KEY, "encoding", "header_line", delimiter_expr
        )
        fields_df = (
            _join_file_metadata(
                lines_df, dialects_df, FILE_KEY, "line_no", staged_files.metrics["size"]
            )
            .where(f"line_no > header_line AND NOT {csv_text.is_blank('line_bytes')}")
            .selectExpr(
                "*", f"{csv_text.strip_carriage_return('line_bytes')} AS content"
            )
            .selectExpr("*", f"{csv_text.decode('content', 'encoding')} AS text")
            .selectExpr(
                *FILE_KEY,
                "line_no",
                f"{csv_text.split_fields('text', 'mark')} AS fields",
            )
        )
        return cls(fields_df, staged_files.rows, staged_files.metrics["size"] or 0)

    def split_once(self) -> FileSet:
        """Materialize the parsed records so that jobs with multiple passes decode and split each line only once."""
        return replace(self, fields=materialize(self.fields, "records", _RECORD_LAYOUT))

    def with_files(self, files: DataFrame) -> FileSet:
        """Return a copy with new file metadata, which may be a subset of the files or have a few extra columns."""
        return replace(self, files=files)

    def where(self, condition: str) -> FileSet:
        return self.with_files(self.files.where(condition))

    def named(self, *file_names: str) -> FileSet:
        return replace(
            self,
            fields=named(self.fields, *file_names),
            files=named(self.files, *file_names),
        )

    def records(self, **metadata_exprs: str) -> DataFrame:
        """Return every non-empty line after the header, with its ``line_no`` and ``fields`` array.

        Keyword arguments are SQL expressions over ``files``, evaluated once per file and joined to its records.
        """
        metadata_df = self.files.selectExpr(
            *FILE_KEY, *(f"{expr} AS {name}" for name, expr in metadata_exprs.items())
        )
        return _join_file_metadata(
            self.fields, metadata_df, FILE_KEY, "line_no", self.size
        )

    def cells(self) -> DataFrame:
        """Explode each record into one row per header column: ``column_no``, ``column_name`` and ``cell_value``."""
        return (
            self.records(header="columns")
            .selectExpr(
                *FILE_KEY,
                "line_no",
                "posexplode_outer(arrays_zip(header, fields)) AS (position, cell)",
            )
            .where("cell.header IS NOT NULL")
            .selectExpr(
                *FILE_KEY,
                "line_no",
                "position + 1 AS column_no",
                "cell.header AS column_name",
                f"{empty_to_null('cell.fields')} AS cell_value",
            )
        )


def named(rows: DataFrame, *file_names: str) -> DataFrame:
    """Filter lines or file metadata to the given file names."""
    return rows.where(f"file_name IN ({', '.join(map(literal, file_names))})")


def describe_files(
    lines_df: DataFrame, delimiter: str | None = None, encoding: str | None = None
) -> DataFrame:
    """Build ``FileSet.files``, detecting the encoding from the whole file and the delimiter from its header."""
    if delimiter not in (None, *csv_text.DELIMITERS) or encoding not in (
        None,
        *csv_text.ENCODINGS,
    ):
        raise ValueError(
            f"delimiters are {list(csv_text.DELIMITERS)} and encodings are {list(csv_text.ENCODINGS)}"
        )
    # Aggregating the header itself would force a sort of the lines, so join it back by line number instead.
    stats_df = lines_df.groupBy(*FILE_KEY).agg(
        F.expr(
            f"{literal(encoding) if encoding else csv_text.detect_encoding('line_bytes')} AS encoding"
        ),
        F.expr("min(line_no) AS line_no"),
        F.expr(f"count_if(NOT {csv_text.is_blank('line_bytes')}) AS filled_lines"),
    )
    size = F.sum(F.octet_length("file_name") + _BYTES_PER_FACT)
    staged_stats = Staged(
        stats_df, "file-facts", size=size, last_header=F.max("line_no")
    )
    can_broadcast = (staged_stats.metrics["size"] or 0) <= BROADCAST_BYTES
    candidates_df = lines_df.where(
        F.col("line_no") <= staged_stats.metrics["last_header"]
    )
    headers_df = candidates_df.join(
        staged_stats.rows.hint("broadcast" if can_broadcast else "shuffle_hash"),
        [*FILE_KEY, "line_no"],
    )
    files_df = headers_df.withColumnsRenamed(
        {"line_no": "header_line", "line_bytes": "first_line"}
    )
    fields_expr = csv_text.split_fields("header", csv_text.delimiter_char("delimiter"))
    return (
        files_df.selectExpr("*", f"{csv_text.strip_bom('first_line')} AS unmarked")
        .selectExpr("*", f"{csv_text.strip_carriage_return('unmarked')} AS content")
        .selectExpr("*", f"{csv_text.decode('content', 'encoding')} AS header")
        .selectExpr(
            "*",
            f"{literal(delimiter) if delimiter else csv_text.detect_delimiter('header')} AS delimiter",
        )
        .selectExpr(
            *FILE_KEY,
            "encoding",
            "delimiter",
            "header_line",
            f"transform({fields_expr}, name -> {csv_text.lower_case('name')}) AS columns",
            f"filled_lines - int(NOT {csv_text.is_blank('first_line')}) AS record_count",
        )
    )
