"""Split CSV files of any size into records, parallelizing each file across tasks.

Spark's text source splits a file into lines. If a first pass shows that every line of a file is a
complete record, the file is not shuffled. Otherwise, e.g. when a field contains a line break, its
lines are grouped into *blocks*. A file stored in a binary column is split into blocks directly.

Whether a block starts inside a quoted field depends on the preceding blocks. Each block is
therefore summarised for both cases, the quote state is propagated through the summaries in order,
and the few records that span a block boundary are assigned to the block in which they start.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brickledger.functions import csv
from brickledger.operators.joins import join_lookup
from brickledger.operators.layout import with_column_evaluated_once, shuffle_partitions
from brickledger.sources import folders
from brickledger.workspace import checkpoint_rows, staged

# Block size: in lines for files on storage, and in bytes for files in a binary column.
BLOCK_LINES = 2_000
BLOCK_BYTES = 1 << 20

# Close to Spark's size limit for a single value. A record this large indicates an unclosed quote.
MAX_RECORD_BYTES = 1 << 30

_FILE_KEY = ["file_id", "file_name"]
_BLOCK_KEY = ["file_id", "block"]


@dataclass(frozen=True)
class SplitFiles:
    """The headers and data records of a set of large files."""

    # Columns: file_id, file_name and header_record (null if the file cannot be decoded).
    headers: DataFrame
    # Columns: file_id and record.
    records: DataFrame


def split_stored_files(
    spark: SparkSession, paths: Sequence[str], encoding: str, skip_padding: bool = False
) -> Iterator[SplitFiles]:
    """Split the files at ``paths`` by line or by block, as needed. All must share one encoding."""
    read_lines = partial(folders.read_raw_lines, spark, line_feed=_line_feed(encoding))
    files = _inspect_files(read_lines(paths), encoding, skip_padding)
    for is_plain, group_paths in (
        files.groupBy("is_plain").agg(F.collect_list("file_name")).collect()
    ):
        if is_plain:
            yield _split_line_by_line(
                read_lines(group_paths), files.filter("is_plain"), encoding
            )
        else:
            yield _split_blocks(
                _gather_blocks(read_lines(group_paths), encoding), skip_padding
            )


def split_file_cells(files: DataFrame, skip_padding: bool = False) -> SplitFiles:
    """Split files stored in a binary column. The reading task only chunks bytes at line endings."""
    content = F.col("file_bytes")
    encoding = F.col("encoding")
    patterns = [
        F.when(encoding == name, _block_pattern(name)) for name in csv.BYTE_ORDER_MARKS
    ]
    raw_text = F.decode(csv.strip_bom(content), csv.BYTE_PRESERVING_ENCODING)
    exploded_blocks = F.posexplode(
        F.regexp_extract_all(raw_text, F.coalesce(*patterns), 0)
    )
    blocks = (
        files.withColumn("encoding", csv.detect_encoding(content))
        .select(*_FILE_KEY, "encoding", exploded_blocks.alias("block", "content"))
        .repartition(shuffle_partitions(files.sparkSession), *_BLOCK_KEY)
        .withColumn("content", F.encode("content", csv.BYTE_PRESERVING_ENCODING))
    )
    return _split_blocks(checkpoint_rows(blocks), skip_padding)


def _inspect_files(lines: DataFrame, encoding: str, skip_padding: bool) -> DataFrame:
    """Return each file's first line (``text``) and whether every line is a record (``is_plain``)."""
    text = F.col("text")
    position = F.struct("split", "line_no")
    is_header = _is_header()
    is_complete_record = F.coalesce(
        ~csv.ends_inside_quotes(text, skip_padding), F.lit(False)
    )
    decoded = with_column_evaluated_once(
        lines, "text", csv.try_decode(F.col("content"), F.lit(encoding))
    )
    first_line = _strip_bom(F.min_by("content", position), encoding)
    # A carriage return at the very end of a file is data, not part of a line ending.
    has_trailing_cr = _lacks_last_line_feed(encoding) & F.max_by(
        text.endswith("\r"), position
    )
    files = staged(
        decoded.groupBy(*_FILE_KEY).agg(
            csv.try_decode(first_line, F.lit(encoding)).alias("text"),
            # Unlike bool_and, collect_set lets Spark find the first line without sorting all lines.
            (~F.array_contains(F.collect_set(is_complete_record), False)).alias(
                "all_whole"
            ),
            F.count_if(is_header).alias("headers"),
            has_trailing_cr.alias("ends_in_return"),
        )
    )
    starts_with_header = is_header & is_complete_record
    is_plain = starts_with_header & F.expr(
        "all_whole AND headers = 1 AND NOT ends_in_return"
    )
    return files.select(
        *_FILE_KEY, text, F.coalesce(is_plain, F.lit(False)).alias("is_plain")
    )


def _is_header() -> Column:
    # Line positions can differ between passes, so detect the header by its content.
    return F.col("text").contains("house_id")


def _split_line_by_line(
    lines: DataFrame, files: DataFrame, encoding: str
) -> SplitFiles:
    text, is_header = F.col("text"), _is_header()
    record = F.when(text.endswith("\r"), _trim_bytes(text, 0, 1)).otherwise(text)
    data_lines = with_column_evaluated_once(
        lines, "text", F.decode("content", encoding)
    ).filter(~is_header)
    records = with_column_evaluated_once(data_lines, "record", record).filter(
        F.ltrim("record", F.lit(" \t")) != ""
    )
    headers = files.select(*_FILE_KEY, record.alias("header_record"))
    return SplitFiles(headers, records.select("file_id", "record"))


def _gather_blocks(lines: DataFrame, encoding: str) -> DataFrame:
    """Concatenate lines into blocks that exactly reproduce each file's bytes after the BOM."""
    line_feed = _line_feed(encoding)
    content, block = F.col("content"), F.col("block")
    keyed_lines = lines.withColumn(
        "block", F.struct("split", F.expr(f"line_no div {BLOCK_LINES:d}"))
    )
    blocks = checkpoint_rows(
        keyed_lines.groupBy(*_FILE_KEY, "file_size", "block").agg(
            _joined_lines("line_no", line_feed)
        )
    )
    # Bytes from two adjacent UTF-16 characters can match a line feed, leaving an odd-length block.
    has_odd_length = F.octet_length(content) % len(line_feed) == 1
    if not blocks.filter(has_odd_length).isEmpty():
        blocks = _merge_split_characters(blocks, has_odd_length, line_feed)

    file_bounds = blocks.groupBy("file_id").agg(
        F.min(block).alias("first"),
        F.when(_lacks_last_line_feed(encoding), F.max(block)).alias("unended"),
    )
    without_bom = F.when(
        block == F.col("first"), _strip_bom(content, encoding)
    ).otherwise(content)
    line_ending = F.when(block == F.col("unended"), F.lit(b"")).otherwise(
        F.lit(line_feed)
    )
    return join_lookup(blocks, file_bounds, ["file_id"]).withColumns(
        {"content": F.concat(without_bom, line_ending), "encoding": F.lit(encoding)}
    )


def _merge_split_characters(
    blocks: DataFrame, has_odd_length: Column, line_feed: bytes
) -> DataFrame:
    """Merge each block that starts mid-character into the preceding block."""
    file_window = Window.partitionBy("file_id").orderBy("block")
    preceding_odd_count = F.count_if("is_odd").over(
        file_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    merge_targets = (
        blocks.select(*_BLOCK_KEY, has_odd_length.alias("is_odd"))
        .withColumn("owner", F.when(preceding_odd_count % 2 == 0, F.col("block")))
        .withColumn("owner", F.last("owner", ignorenulls=True).over(file_window))
    )
    grouped = blocks.join(merge_targets, _BLOCK_KEY).groupBy(
        *_FILE_KEY, "file_size", "owner"
    )
    merged = grouped.agg(_joined_lines("block", line_feed))
    return checkpoint_rows(merged.withColumnRenamed("owner", "block"))


def _split_blocks(blocks: DataFrame, skip_padding: bool) -> SplitFiles:
    """Split checkpointed blocks into records. Each block must end at a line ending or EOF."""
    decoded = with_column_evaluated_once(
        blocks, "text", csv.try_decode(F.col("content"), F.col("encoding"))
    )
    summaries = checkpoint_rows(_summarize_blocks(decoded, skip_padding))
    boundary_adjustments = staged(_resolve_block_boundaries(summaries))

    header_block = F.when(F.isnotnull("opening"), F.col("block"))
    leading_text = F.min_by(F.concat_ws("", "opening", "received"), header_block)
    header = F.when(F.bool_and("decodes"), csv.first_record(leading_text, skip_padding))
    files = staged(
        summaries.join(boundary_adjustments, _BLOCK_KEY, "left")
        .groupBy(*_FILE_KEY)
        .agg(header.alias("header_record"), F.min(header_block).alias("header_block"))
    )

    header_blocks = files.dropna().select("file_id", "header_block")
    valid_blocks = join_lookup(decoded, header_blocks, ["file_id"], "inner")
    trimmed_text = _trim_bytes(F.col("text"), F.zeroifnull("given_bytes"), 0)
    records = csv.split_records(F.concat_ws("", trimmed_text, "received"), skip_padding)
    numbered_records = valid_blocks.join(
        boundary_adjustments, _BLOCK_KEY, "left"
    ).select(
        *_BLOCK_KEY, "header_block", F.posexplode(records).alias("record_no", "record")
    )
    data_records = numbered_records.filter("record_no > 0 OR block <> header_block")
    return SplitFiles(
        files.drop("header_block"), data_records.select("file_id", "record")
    )


def _summarize_blocks(blocks: DataFrame, skip_padding: bool) -> DataFrame:
    """Summarise each block for both initial states: outside and inside a quoted field.

    If it starts outside, ``opening`` is its first record. If it starts inside, ``rest`` is the
    continuation of a record from an earlier block, which may span the entire block.
    """
    text = F.col("text")
    quote_prefixed = F.concat(F.lit('"'), text)
    continuation = F.substr(
        csv.first_record(quote_prefixed, skip_padding, as_written=True), F.lit(2)
    )
    return with_column_evaluated_once(blocks, "rest", continuation).select(
        *_FILE_KEY,
        "block",
        text.isNotNull().alias("decodes"),
        csv.first_record(text, skip_padding, as_written=True).alias("opening"),
        csv.ends_inside_quotes(text, skip_padding).alias("opens"),
        csv.ends_inside_quotes(quote_prefixed, skip_padding).alias("stays_open"),
        "rest",
        (F.col("rest") == text).alias("rest_is_all"),
    )


def _resolve_block_boundaries(summaries: DataFrame) -> DataFrame:
    """For blocks sharing a record, return leading ``given_bytes`` to drop and ``received`` text to append.

    Each block sets, preserves or toggles the quote state. The state after a block is therefore
    the most recently set state, toggled once for each toggling block since.
    """
    file_window = Window.partitionBy("file_id").orderBy("block")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    opens = F.col("opens")
    stays_open = F.col("stays_open")
    flipped = F.col("flipped")
    last_set_state = F.last(
        F.when(opens == stays_open, opens != flipped), ignorenulls=True
    ).over(preceding_window)
    has_record_start = ~(F.col("begins_inside") & F.col("rest_is_all"))
    continuation_bytes = F.octet_length("rest").alias("rest_bytes")
    record_bytes = F.sum("rest_bytes").over(Window.partitionBy("file_id", "owner"))
    is_within_limit = F.zeroifnull(record_bytes) <= MAX_RECORD_BYTES
    error_message = F.format_string(
        "A quote in %s is left open for too long", "file_name"
    )
    continuation_blocks = (
        summaries.select(
            *_FILE_KEY, "block", opens, stays_open, "rest_is_all", continuation_bytes
        )
        .withColumn(
            "flipped", F.count_if(opens & ~stays_open).over(preceding_window) % 2 == 1
        )
        .withColumn(
            "begins_inside", F.coalesce(last_set_state, F.lit(False)) != flipped
        )
        .withColumn(
            "owner",
            F.max(F.when(has_record_start, F.col("block"))).over(preceding_window),
        )
        .filter("begins_inside")
        .withColumn(
            "owner",
            F.when(is_within_limit, F.col("owner")).otherwise(
                F.raise_error(error_message)
            ),
        )
        .join(summaries.select(*_BLOCK_KEY, "rest"), _BLOCK_KEY)
    )
    # Move each block's continuation text to the block where the record starts.
    stack_expr = "stack(2, block, octet_length(rest), NULL, owner, 0, rest) AS (party, given, taken)"
    grouped = continuation_blocks.selectExpr(*_BLOCK_KEY, stack_expr).groupBy(
        "file_id", "party"
    )
    appended_text = F.expr("listagg(taken) WITHIN GROUP (ORDER BY block)")
    return grouped.agg(F.max("given"), appended_text).toDF(
        *_BLOCK_KEY, "given_bytes", "received"
    )


def _line_feed(encoding: str) -> bytes:
    return "\n".encode(encoding)


def _block_pattern(encoding: str) -> str:
    """Build a regex matching about ``BLOCK_BYTES`` bytes, then whole code units up to a line feed."""
    code_unit_bytes = len(_line_feed(encoding))
    line_feed = "".join(rf"\x{byte:02X}" for byte in _line_feed(encoding))
    aligned_length = BLOCK_BYTES - BLOCK_BYTES % code_unit_bytes
    return rf"(?s)\G.{{0,{aligned_length}}}+(?:(?!{line_feed}).{{1,{code_unit_bytes}}}+)*+(?:{line_feed})?"


def _joined_lines(order_by: str, line_feed: bytes) -> Column:
    listagg_expr = (
        f"listagg(content, x'{line_feed.hex()}') WITHIN GROUP (ORDER BY {order_by})"
    )
    return F.expr(listagg_expr).alias("content")


def _lacks_last_line_feed(encoding: str) -> Column:
    """Aggregate lines or blocks to detect a missing final line feed; the text source hides this."""
    unread_bytes = F.max("file_size") - F.sum(
        F.octet_length("content") + len(_line_feed(encoding))
    )
    return ~unread_bytes.isin(0, len(csv.BYTE_ORDER_MARKS[csv.UTF8]))


def _strip_bom(first_line: Column, encoding: str) -> Column:
    # The text source already strips a UTF-8 BOM.
    return first_line if encoding == csv.UTF8 else csv.strip_bom(first_line)


def _trim_bytes(text: Column, start_bytes: Column | int, end_bytes: int) -> Column:
    length = F.octet_length(text) - start_bytes - end_bytes
    return F.substr(text.cast("binary"), F.lit(start_bytes + 1), length).cast("string")
