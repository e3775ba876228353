"""Validate and parse uploaded CSV files of any schema and size.

Spark's CSV reader is unsuitable here: it maps the columns of all files by position, can't distinguish an unclosed quote
from a short record, and reads a file with quoted line breaks in a single task.

A small file is parsed within a single row. A large file is split into blocks at line breaks. A line break may fall
inside a quoted field, so each block's final quote state is computed for both possible initial states, and a running
sum over the results identifies the blocks that start mid-record. The remainder of each such record is moved to the
preceding chunk, and all chunks are then parsed in parallel.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import csv
from tillroll.functions.numbers import to_number
from tillroll.functions.text import column_name
from tillroll.operators.frames import as_lookup, concat_ordered, with_computed
from tillroll.runtime import CSV_BLOCK_BYTES, materialize

FILE_COLUMNS = ("file_id", "object_key", "uploaded_at")
STATUS_OK = "ok"

_STATUS_COLUMNS = (*FILE_COLUMNS, "status", "column_count", "row_count")
_CHUNK_COLUMNS = (*FILE_COLUMNS, "header", "columns", "rows_before", "records")
_REJECTED_COLUMNS = ("file_id", "status", "block_no", "body")


class ParsedFiles(NamedTuple):
    """The result of ``parse_files``.

    Attributes:
        statuses: one row per file. Its ``status`` is the first match among ``empty``, ``unreadable`` (an unclosed
            quote, or a record with more fields than the header), ``duplicate_column``, ``no_date`` and ``ok``. Only
            ``ok`` files have a ``column_count`` and a ``row_count``.
        pieces: one or more chunks per ``ok`` file, each with its ``records`` (null for missing cells) and its row
            offset ``rows_before``. Each also has the file's raw ``header``, its normalized ``columns``, and
            ``word_positions``, the indexes of columns with a non-numeric value anywhere in the file.
        rejected: the unchanged ``body`` of invalid files, split by ``block_no`` if they are large.
    """

    statuses: DataFrame
    pieces: DataFrame
    rejected: DataFrame


def parse_files(files_df: DataFrame, with_records: bool = True) -> ParsedFiles:
    """Parse rows with ``file_id``, ``object_key``, ``uploaded_at`` and CSV text in ``body``, scanning the input once.

    A file may also be pre-split at line breaks into several rows with a zero-based ``block_no``. Set ``with_records``
    to ``False`` to validate files without storing their cells; the chunks then contain no records.
    """
    is_unsplit = F.isnull("block_no")
    tables_df = _with_parsed_table(
        _split_into_blocks(files_df),
        F.when(is_unsplit, csv.strip_bom("body")),
        with_records,
    )
    with_metadata_df = tables_df.selectExpr(
        "*", "_first AS header", "0L AS _before", "_count AS _total"
    )
    parsed_df = materialize(
        _with_records(_with_status(with_metadata_df))
        .withColumn("body", F.when(F.col("status") != STATUS_OK, F.col("body")))
        .select(*dict.fromkeys(_STATUS_COLUMNS + _CHUNK_COLUMNS + _REJECTED_COLUMNS))
    )
    unsplit_df = parsed_df.filter(is_unsplit)
    blocks_df = parsed_df.filter(~is_unsplit).select(*FILE_COLUMNS, "block_no", "body")
    is_ok = F.col("status") == STATUS_OK
    small_files = ParsedFiles(
        unsplit_df.select(*_STATUS_COLUMNS),
        with_computed(
            unsplit_df.filter(is_ok).select(*_CHUNK_COLUMNS),
            "word_positions",
            _find_non_numeric_positions(),
        ),
        unsplit_df.filter(~is_ok).select(*_REJECTED_COLUMNS),
    )
    if not blocks_df.count():
        return small_files
    large_files = _parse_blocks(
        blocks_df.repartition("file_id", "block_no"), with_records
    )
    return ParsedFiles(*map(DataFrame.unionByName, small_files, large_files))


def get_non_missing_cells(position: Column) -> Column:
    """Return a chunk's non-null cells for the column at ``position``."""
    return F.array_compact(F.transform("records", lambda cells: F.get(cells, position)))


def _split_into_blocks(files_df: DataFrame) -> DataFrame:
    """Split each large file body into numbered blocks. ``block_no`` is null for unsplit files."""
    if "block_no" not in files_df.columns:
        files_df = files_df.withColumn("block_no", F.lit(None).cast("int"))
    block_size = CSV_BLOCK_BYTES.of(files_df.sparkSession)
    is_large = f"block_no IS NULL AND octet_length(body) > {block_size}"
    split_sql = f"posexplode(if({is_large}, regexp_extract_all(body, r'(?s).{{1,{block_size}}}+[^\\n]*+\\n?', 0), array(body)))"
    return files_df.selectExpr(
        *FILE_COLUMNS,
        "block_no",
        f"{is_large} AS _is_cut",
        f"{split_sql} AS (_cut_no, _text)",
    ).selectExpr(
        *FILE_COLUMNS, "if(_is_cut, _cut_no, block_no) AS block_no", "_text AS body"
    )


def _with_parsed_table(df: DataFrame, text: Column, with_records: bool) -> DataFrame:
    """Parse ``text`` into ``_table`` and add the metadata ``_count``, ``_first``, ``_widest`` and ``_is_unclosed``."""
    lines_df = with_computed(
        df, "_lines", csv.split_records(F.coalesce(text, F.lit("")))
    )
    return with_computed(
        lines_df, "_table", F.transform("_lines", csv.split_fields)
    ).withColumns(
        {
            "_table": F.col("_table") if with_records else F.slice("_table", 1, 0),
            "_count": F.size("_table").cast("bigint"),
            "_first": F.get("_table", 0),
            "_widest": F.expr("array_max(transform(_table, cells -> size(cells)))"),
            "_is_unclosed": csv.has_unclosed_quote(
                F.expr("try_element_at(_lines, -1)")
            ),
        }
    )


def _with_status(files_df: DataFrame) -> DataFrame:
    status_sql = f"""CASE WHEN _is_unclosed OR _widest > size(header) THEN 'unreadable'
                      WHEN _total = 0 THEN 'empty'
                      WHEN size(array_distinct(columns)) < size(columns) THEN 'duplicate_column'
                      WHEN NOT array_contains(columns, 'date') THEN 'no_date'
                      ELSE '{STATUS_OK}' END AS status"""
    return (
        files_df.withColumn("columns", F.transform("header", column_name))
        .selectExpr("*", status_sql)
        .selectExpr(
            "*",
            f"if(status = '{STATUS_OK}', size(header), NULL) AS column_count",
            f"if(status = '{STATUS_OK}', _total - 1, NULL) AS row_count",
        )
    )


def _with_records(tables_df: DataFrame) -> DataFrame:
    """Add ``records`` and ``rows_before`` from ``_table`` and its offset ``_before``, which counts the header."""
    data_rows = F.expr(
        f"if(status = '{STATUS_OK}', slice(_table, if(_before = 0, 2, 1), size(_table)), NULL)"
    )
    records = F.transform(data_rows, lambda cells: F.transform(cells, csv.or_missing))
    return tables_df.withColumns(
        {"records": records, "rows_before": F.expr("greatest(_before - 1, 0)")}
    )


def _find_non_numeric_positions() -> Column:
    return F.filter(
        F.expr("sequence(0, size(header) - 1)"),
        lambda position: F.exists(
            get_non_missing_cells(position), lambda cell: to_number(cell).isNull()
        ),
    )


def align_blocks_to_records(blocks_df: DataFrame) -> DataFrame:
    """Realign blocks into numbered ``text`` chunks of complete records, each at most one block plus one record long.

    A file that ends with an unclosed quote is reduced to that quote, since its last chunk would be unbounded in size.
    """
    text = F.when(F.col("block_no") == 0, csv.strip_bom("body")).otherwise(
        F.col("body")
    )
    running_window = "OVER (PARTITION BY file_id ORDER BY block_no)"
    # A block whose final quote state is independent of its initial state resets the state. After that, each block that
    # opens a quote when starting outside one also closes a quote when starting inside one, so it toggles the state.
    boundaries_df = (
        blocks_df.select(
            "file_id",
            "block_no",
            csv.has_unclosed_quote(text).cast("int").alias("opens"),
            csv.has_unclosed_quote(F.concat(F.lit('"'), text))
            .cast("int")
            .alias("stays_open"),
            csv.first_record_length(F.concat(F.lit('"'), text)).alias("open_length"),
        )
        .selectExpr("*", f"sum(opens) {running_window} AS opened")
        .selectExpr(
            "*",
            f"(opened - max(if(opens = stays_open, opened - opens, 0)) {running_window}) % 2 AS is_open",
        )
        # `head` is the length of the prefix that continues an earlier record, or null if that record doesn't end here.
        .selectExpr(
            "*",
            f"if(lag(is_open) {running_window} = 1, nullif(open_length, 0) - 1, 0) AS head",
        )
        .selectExpr(
            "file_id",
            "block_no",
            "head",
            f"count(head) {running_window} - 1 AS last_piece",
            "first(is_open) OVER (PARTITION BY file_id ORDER BY block_no DESC) = 1 AS never_closed",
        )
    )
    parts_sql = """inline(if(head > 0,
                         array((last_piece - 1 AS piece_no, left(text, head) AS part),
                               (last_piece AS piece_no, substr(text, head + 1) AS part)),
                         array((last_piece AS piece_no, text AS part))))"""
    return (
        blocks_df.join(boundaries_df.hint("merge"), ["file_id", "block_no"])
        .filter("block_no = 0 OR NOT never_closed")
        .withColumn("text", F.when(F.col("never_closed"), '"').otherwise(text))
        .selectExpr(*FILE_COLUMNS, "block_no", parts_sql)
        .groupBy(*FILE_COLUMNS, "piece_no")
        .agg(concat_ordered(F.col("part"), ["block_no"], "").alias("text"))
    )


def _parse_blocks(blocks_df: DataFrame, with_records: bool) -> ParsedFiles:
    chunk_keys = ["file_id", "piece_no"]
    tables_df = materialize(
        _with_parsed_table(
            align_blocks_to_records(blocks_df), F.col("text"), with_records
        ).drop("text", "_lines")
    )

    preceding_window = (
        Window.partitionBy("file_id")
        .orderBy("piece_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    file_window = preceding_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    metadata_df = tables_df.select(
        *FILE_COLUMNS,
        "piece_no",
        F.first("_first", ignorenulls=True).over(file_window).alias("header"),
        F.coalesce(F.sum("_count").over(preceding_window), F.lit(0)).alias("_before"),
        F.sum("_count").over(file_window).alias("_total"),
        F.max("_widest").over(file_window).alias("_widest"),
        "_is_unclosed",
    )
    metadata_df = materialize(_with_status(metadata_df))
    statuses_df = metadata_df.filter("piece_no = 0").select(*_STATUS_COLUMNS)

    valid_df = metadata_df.filter(F.col("status") == STATUS_OK)
    chunks_df = _with_records(
        tables_df.select(*chunk_keys, "_table").join(valid_df.hint("merge"), chunk_keys)
    )
    non_numeric_positions = F.array_distinct(
        F.flatten(F.collect_set(_find_non_numeric_positions()).over(file_window))
    )
    non_numeric_df = materialize(
        chunks_df.select(*chunk_keys, non_numeric_positions.alias("word_positions"))
    )
    rejection_reasons_df = as_lookup(
        statuses_df.filter(F.col("status") != STATUS_OK).select("file_id", "status")
    )
    return ParsedFiles(
        statuses_df,
        chunks_df.join(non_numeric_df.hint("merge"), chunk_keys).select(
            *_CHUNK_COLUMNS, "word_positions"
        ),
        blocks_df.join(rejection_reasons_df, "file_id").select(*_REJECTED_COLUMNS),
    )
