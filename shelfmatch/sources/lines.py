"""Raw text files: catalogs, lists of known matches and stop words.

Parsing is separate from reading, so it works on any batch or stream of ``(file_name, line)`` rows.
A parser never fails. It gives each line a ``status`` of ``data``, ``header`` or ``malformed``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    regexp_replace,
    split,
    translate,
    when,
)

from shelfmatch.functions.text import concat_text_columns

# Regexes for catalog and gold lines. Both are greedy: a comma in the manufacturer can cause the title
# to be captured as part of the id.
CATALOG_LINE_PATTERN = '(.+),"(.+)",(.*),(.*),(.*)'
GOLD_LINE_PATTERN = '(.+),"(.+)'

# Catalog field names, and the first-field values that identify catalog and gold header lines.
CATALOG_FIELDS = ("id", "title", "description", "manufacturer", "price")
CATALOG_HEADER = "id"
GOLD_HEADER = "idLeft"

# A CSV field is either fully quoted, with inner quotes doubled, or contains no quotes or commas.
_CSV_FIELD_PATTERN = r'("(?:[^"\n]++|"")*+"|[^",\n]*+)'
_CSV_LINE_PATTERN = ",".join([_CSV_FIELD_PATTERN] * len(CATALOG_FIELDS))

# Spark reports file names URI-encoded.
_FILE_NAME_SQL = "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file or directory as ``(file_name, line)`` rows.

    A large file may be split into part files under a partition directory named ``file_name=<name>``.
    """
    lines_df = spark.read.text(path)
    if "file_name" not in lines_df.columns:
        return lines_df.selectExpr(_FILE_NAME_SQL, "value AS line")
    partitioned_df = spark.read.schema("value string, file_name string").text(path)
    return partitioned_df.selectExpr(
        "coalesce(file_name, '') AS file_name", "value AS line"
    )


def digest(spark: SparkSession, path: str) -> str:
    """Return a checksum of the lines at ``path``, independent of their order and how they are split across files."""
    hash_sum_sql = "sum(CAST(xxhash64(value) AS decimal(38)))"
    return (
        spark.read.text(path)
        .selectExpr(f"concat_ws(' ', count(*), {hash_sum_sql})")
        .first()[0]
    )


def stream_lines(
    spark: SparkSession, path: str, max_files_per_trigger: int = 1000
) -> DataFrame:
    """Read text files arriving in a directory as a stream of ``(file_name, line)`` rows."""
    lines_df = spark.readStream.option(
        "maxFilesPerTrigger", max_files_per_trigger
    ).text(path)
    return lines_df.selectExpr(_FILE_NAME_SQL, "value AS line")


def parse_products(lines_df: DataFrame, dialect: str = "line") -> DataFrame:
    """Parse catalog lines, adding ``status``, ``id`` and the ``text`` to match on.

    The ``line`` dialect uses ``CATALOG_LINE_PATTERN``. The ``csv`` dialect requires five correctly quoted
    CSV fields and also adds each as a column, with empty values converted to null.
    """
    if dialect == "line":
        return _parse_with_regex(
            lines_df, CATALOG_LINE_PATTERN, CATALOG_HEADER, rest="$2 $3 $4"
        )
    if dialect == "csv":
        return _parse_csv_lines(lines_df)
    raise ValueError(f"dialect must be 'line' or 'csv', got {dialect!r}")


def parse_gold(lines_df: DataFrame, header: str = GOLD_HEADER) -> DataFrame:
    """Add ``status``, ``left_id`` and ``right_id`` to lines of known matches."""
    parsed_df = _parse_with_regex(
        lines_df, GOLD_LINE_PATTERN, header, rest="$2"
    ).withColumnRenamed("id", "left_id")
    return parsed_df.withColumn("right_id", translate("text", '"', "")).drop("text")


def read_products(spark: SparkSession, path: str, dialect: str = "line") -> DataFrame:
    """Read and parse catalog files."""
    return parse_products(read_lines(spark, path), dialect)


def read_gold(spark: SparkSession, path: str, header: str = GOLD_HEADER) -> DataFrame:
    """Read and parse files of known matches."""
    return parse_gold(read_lines(spark, path), header)


def read_stopwords(spark: SparkSession, path: str) -> DataFrame:
    """Read one stop word per line into a ``word`` column, without trimming or lowercasing."""
    return spark.read.text(path).selectExpr("value AS word")


def filter_data_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the data lines, excluding headers and malformed lines."""
    return parsed_df.filter("status = 'data'").drop("status")


def filter_rejected_lines(parsed_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the malformed lines unmodified, with their file name and any ``extra_columns``."""
    return parsed_df.filter("status = 'malformed'").select(
        *extra_columns, "file_name", "line"
    )


def _parse_with_regex(
    lines_df: DataFrame, pattern: str, header: str, rest: str
) -> DataFrame:
    """Add ``status``, the first capture group as ``id``, and the groups referenced in ``rest`` as ``text``."""
    # A dot does not match Unicode line separators. The lookahead rejects lines containing one up front,
    # avoiding expensive backtracking in the greedy groups.
    matched_df = _match(lines_df, rf"(?=.*+\z){pattern}", {"first": "$1", "text": rest})
    return matched_df.select(
        *lines_df.columns,
        _build_status_column(col("first") == f'"{header}"'),
        translate("first", '"', "").alias("id"),
        "text",
    )


def _parse_csv_lines(lines_df: DataFrame) -> DataFrame:
    # Use a regex because Spark's CSV parser silently repairs stray and unclosed quotes.
    group_refs = {
        name: f"${index}" for index, name in enumerate(CATALOG_FIELDS, start=1)
    }
    fields_df = _match(lines_df, _CSV_LINE_PATTERN, group_refs).withColumns(
        {name: _unquote_csv_field(name) for name in CATALOG_FIELDS}
    )
    text_col = concat_text_columns("title", "description", "manufacturer").alias("text")
    return fields_df.select(
        *lines_df.columns,
        _build_status_column(col("id") == CATALOG_HEADER),
        *CATALOG_FIELDS,
        text_col,
    )


def _match(lines_df: DataFrame, pattern: str, columns: dict[str, str]) -> DataFrame:
    """Match each full line once, adding ``is_valid`` and ``columns`` (column name to capture group template)."""
    anchored_pattern = rf"\A(?:{pattern}|(?<rejected>(?s:.*)))\z"
    delimited_col = regexp_replace(
        "line", anchored_pattern, "\n".join([*columns.values(), "${rejected}"])
    )
    # The explode blocks predicate pushdown, which would otherwise re-evaluate the regex in each filter.
    parts_df = lines_df.withColumn(
        "parts", explode(array(split(delimited_col, "\n", len(columns) + 1)))
    )
    column_exprs = (f"parts[{i}] AS {name}" for i, name in enumerate(columns))
    return parts_df.selectExpr(
        *lines_df.columns,
        f"line != '' AND parts[{len(columns)}] = '' AS is_valid",
        *column_exprs,
    )


def _unquote_csv_field(field: str) -> Column:
    unquoted_sql = f"""replace(substring({field}, 2, length({field}) - 2), '""', '"')"""
    return expr(
        f"""nullif(if(startswith({field}, '"'), {unquoted_sql}, {field}), '')"""
    )


def _build_status_column(is_header: Column) -> Column:
    return (
        when(~col("is_valid"), "malformed")
        .when(is_header, "header")
        .otherwise("data")
        .alias("status")
    )
