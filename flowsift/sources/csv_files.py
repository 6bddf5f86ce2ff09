"""Read CSV files with differing headers line by line, parsing each file against its own header.

Spark's CSV reader applies one schema by position to all files, which silently misaligns columns that are in a
different order. This module represents a set of files as two DataFrames and joins each line to its file's header.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    get,
    lit,
    ltrim,
    min_by,
    monotonically_increasing_id,
    nullif,
    transform,
    trim,
    url_decode,
)

from flowsift.functions.numeric import string_array, with_non_inlined_column
from flowsift.functions.text import (
    csv_field_count,
    csv_fields,
    deduplicate_names,
    normalize_header_names,
)
from flowsift.operators.bounded import collect_bounded, join_lookup
from flowsift.schema import ExpectedColumn
from flowsift.session import checkpoint_dataframe
from flowsift.sources.files import FileSystem
from flowsift.sources.tables import read_table, create_small_dataframe

_MAX_EXPECTED_COLUMNS = 10_000
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
_GLOB_ESCAPE_TABLE = str.maketrans(
    {character: "\\" + character for character in "\\*?[]{}"}
)


@dataclass(frozen=True)
class CsvFiles:
    """A set of CSV ``files`` (file_id, present, header_line) and their data ``lines`` (line_id, file_id, line_text).

    Multiline fields are not supported. ``lines`` may be a streaming DataFrame when calling ``records``.
    """

    files: DataFrame
    lines: DataFrame

    @classmethod
    def from_tables(cls, spark: SparkSession, data_dir: str) -> Self:
        """Load files from the landing tables ``csv_files`` and ``csv_lines``."""
        return cls(
            read_table(spark, data_dir, "csv_files"),
            read_table(spark, data_dir, "csv_lines", spread=True),
        )

    @classmethod
    def from_paths(cls, spark: SparkSession, paths: Sequence[str]) -> Self:
        """Read files, assigning IDs from 1 in the given order. Missing and empty files are listed without error."""
        exists_by_path = {}
        for path in paths:
            fs = FileSystem(spark, path)
            exists_by_path.setdefault(fs.qualified(path), fs.exists(path))
        files_df = create_small_dataframe(
            spark,
            [
                (file_id, *entry)
                for file_id, entry in enumerate(exists_by_path.items(), 1)
            ],
            "file_id long, file_name string, present boolean",
        )
        patterns = [
            path.translate(_GLOB_ESCAPE_TABLE)
            for path, exists in exists_by_path.items()
            if exists
        ]
        text_df = spark.read.text(patterns).select(
            monotonically_increasing_id().alias("line_id"),
            url_decode(F.replace("_metadata.file_path", lit("+"), lit("%2B"))).alias(
                "file_name"
            ),
            (col("_metadata.file_block_start") == 0).alias("in_first_split"),
            col("value").alias("line_text"),
        )
        # Line IDs depend on how the files are split, so checkpoint to keep them stable across later actions.
        text_df = join_lookup(
            text_df, files_df.select("file_name", "file_id"), ["file_name"], "line_id"
        )
        text_df = checkpoint_dataframe(text_df.drop("file_name"))
        headers_df = checkpoint_dataframe(
            text_df.filter("in_first_split")
            .groupBy("file_id")
            .agg(
                F.min("line_id").alias("header_id"),
                min_by("line_text", "line_id").alias("header_line"),
            )
        )
        header_line = nullif(ltrim("header_line", lit(_BYTE_ORDER_MARK)), lit(""))
        lines_df = join_lookup(
            text_df, headers_df.select("file_id", "header_id"), ["file_id"], "line_id"
        )
        return cls(
            files_df.join(
                headers_df.select("file_id", header_line.alias("header_line")),
                "file_id",
                "left",
            ),
            lines_df.filter("line_id <> header_id").select(
                "line_id", "file_id", "line_text"
            ),
        )

    def in_folder(self, folder: str) -> Self:
        """Filter the files by their ``folder`` column."""
        return replace(self, files=self.files.filter(col("folder") == folder))

    def headers(self) -> DataFrame:
        """Return ``file_id`` and the trimmed, unique column ``names`` of each existing file that has a header."""
        files_df = self.files.filter(col("present") & col("header_line").isNotNull())
        names_df = with_non_inlined_column(
            files_df, "names", normalize_header_names(csv_fields(col("header_line")))
        )
        return with_non_inlined_column(
            names_df, "names", deduplicate_names(col("names"))
        ).select("file_id", "names")

    def line_widths(self) -> DataFrame:
        """Count non-blank ``lines`` by file and ``field_count``."""
        field_count = csv_field_count(col("line_text")).alias("field_count")
        return (
            self._non_blank_lines()
            .groupBy("file_id", field_count)
            .agg(count("*").alias("lines"))
        )

    def readable_headers(self) -> DataFrame:
        """Return the headers of valid files, in which no line has more fields than the header."""
        max_widths = (
            self.line_widths()
            .groupBy("file_id")
            .agg(F.max("field_count").alias("widest"))
        )
        return (
            self.headers()
            .join(max_widths, "file_id", "left")
            .filter("coalesce(widest, 0) <= size(names)")
            .drop("widest")
        )

    def records(self, layouts: DataFrame) -> DataFrame:
        """Inner-join non-blank lines to ``layouts`` on ``file_id`` and parse each line into ``fields``."""
        lines_df = join_lookup(self._non_blank_lines(), layouts, ["file_id"], "line_id")
        return with_non_inlined_column(lines_df, "fields", csv_fields(col("line_text")))

    def _non_blank_lines(self) -> DataFrame:
        return self.lines.filter(trim("line_text") != "")


def load_expected_columns(spark: SparkSession, data_dir: str) -> list[ExpectedColumn]:
    """Load the expected capture columns from the ``flow_columns`` table, in file order."""
    columns_df = read_table(spark, data_dir, "flow_columns")
    rows = collect_bounded(
        columns_df, _MAX_EXPECTED_COLUMNS, "expected columns"
    ).sort_by("ordinal")
    return [
        ExpectedColumn(**row) for row in rows.select(ExpectedColumn._fields).to_pylist()
    ]


def get_header_positions(header_names: Sequence[str]) -> Column:
    """Return the 1-based position of each header name in a file's ``names``, or 0 if it is missing."""
    return transform(
        string_array(header_names),
        lambda name: array_position("names", name).cast("int"),
    )


def field_at(position: Column) -> Column:
    """Return the field at a position from ``get_header_positions``, or null for a missing column or truncated line."""
    return get("fields", position - 1)
