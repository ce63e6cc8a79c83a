"""Parallel record reader for CSV files of any size, including those with multiline fields.

A task that starts mid-file cannot know whether it is inside a quoted field. Each line is therefore
evaluated for both quote states, and each block of lines computes its end state for either start
state. Chaining those two bits per block gives the actual start state of every block.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tallyshop.functions.csv_text import ends_inside_quotes, is_valid_record
from tallyshop.primitives.frames import alias_columns, union_by_name
from tallyshop.primitives.ordering import SortedPartitions, ordinal_rank
from tallyshop.primitives.portions import sized_shuffle_partitions
from tallyshop.primitives.skew import with_group_aggregates
from tallyshop.workspace import materialize, materialize_partitioned

Classifier = Callable[[DataFrame], DataFrame]

# A quote still unclosed after this many bytes is treated as an error in the line that opened it.
MAX_RECORD_BYTES = 64 << 20

# Input splits are too few and too large to hash-partition evenly, so they are divided into blocks.
BLOCK_LINES = 16_384

# Hash partitioning may give a task twice its share of blocks, which should still fit in one split.
TASKS_PER_SPLIT = 2


def _read_ordered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read all lines, keeping carriage returns. ``split`` and ``number`` define their order."""
    return spark.read.text(path, lineSep="\n").selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_name AS file_name",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS number",
        "value AS text",
    )


def _strip_carriage_return(text: Column) -> Column:
    return F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(text)


def _line_text() -> Column:
    return _strip_carriage_return(F.col("text")).alias("line_text")


def _materialize_classified(
    lines: DataFrame, classify: Classifier | None, *flag_cols: str
) -> DataFrame:
    """Materialize the lines, partitioned by ``flag_cols`` and any columns ``classify`` adds."""
    classified = (
        classify(lines.select("*", _line_text())).drop("line_text")
        if classify
        else lines
    )
    class_cols = [name for name in classified.columns if name not in lines.columns]
    return materialize_partitioned(classified, [*flag_cols, *class_cols])


def _with_quote_state_history(steps: DataFrame, order: WindowSpec) -> DataFrame:
    """Summarize the preceding quote state transitions for ``_starts_inside_quotes``.

    ``from_outside`` and ``from_inside`` indicate whether a step ends inside quotes for each start
    state. A step therefore preserves the state, toggles it, or resets it to a fixed value.
    """
    preceding = order.rowsBetween(Window.unboundedPreceding, -1)
    toggle_count = F.count_if(F.expr("from_outside AND NOT from_inside")).over(
        preceding
    )
    reset_parity = F.expr(
        "IF(from_outside = from_inside, int(from_inside) + swaps, NULL)"
    )
    last_reset_parity = F.last(reset_parity, ignorenulls=True).over(preceding)
    return steps.withColumn("swaps", toggle_count).withColumn(
        "settled", last_reset_parity
    )


def _starts_inside_quotes(initial_state: Column) -> Column:
    return (F.col("swaps") + F.coalesce("settled", initial_state.cast("int"))) % 2 == 1


def _marked(lines: DataFrame, classify: Classifier | None) -> DataFrame:
    """Classify each line as a standalone record and flag whether it ``continues`` a quoted field.

    ``is_plain`` marks lines that start and end outside quotes for either block start state. They
    are partitioned separately, because the other lines alone determine each block's end state.
    """
    text = F.col("text")
    num_tasks = TASKS_PER_SPLIT * lines.rdd.getNumPartitions()
    end_states = {
        "from_outside": ends_inside_quotes(text),
        "from_inside": ~text.contains('"')
        | ends_inside_quotes(F.concat(F.lit('"'), text)),
    }
    block_keys = ["path", "split", "block"]
    lines = lines.withColumns(
        {**end_states, "block": F.expr(f"number div {BLOCK_LINES}")}
    )
    lines = _with_quote_state_history(
        lines, Window.partitionBy(*block_keys).orderBy("number")
    )
    may_continue = _starts_inside_quotes(F.lit(False)) | _starts_inside_quotes(
        F.lit(True)
    )
    lines = lines.withColumn("is_plain", ~may_continue & ~F.col("from_outside"))
    with sized_shuffle_partitions(lines.sparkSession, num_tasks, 1):
        lines = _materialize_classified(lines, classify, "is_plain")

    def get_end_state(initial_state: bool) -> Column:
        line_end_state = F.when(
            _starts_inside_quotes(F.lit(initial_state)), F.col("from_inside")
        )
        return F.max_by(line_end_state.otherwise(F.col("from_outside")), "number")

    blocks = lines.where("NOT is_plain").groupBy(*block_keys)
    blocks = blocks.agg(
        get_end_state(False).alias("from_outside"),
        get_end_state(True).alias("from_inside"),
    )
    blocks = _with_quote_state_history(
        blocks, Window.partitionBy("path").orderBy("split", "block")
    )
    start_states = materialize(
        blocks.select(*block_keys, _starts_inside_quotes(F.lit(False)).alias("start"))
    )
    lines_with_state = lines.join(F.broadcast(start_states), block_keys)
    return lines_with_state.withColumn(
        "continues", _starts_inside_quotes(F.col("start"))
    )


def _merge_multiline_records(
    lines: DataFrame, classify: Classifier | None
) -> DataFrame:
    """Classify the lines and merge those that form a valid multiline record."""
    lines = _marked(lines, classify)
    is_fragment = ~F.col("is_plain") & (F.col("continues") | F.col("from_outside"))
    fragments = SortedPartitions(
        lines.where(is_fragment), ["split", "number"], by=["path"]
    )
    fragments = fragments.running_sums({"record": (~F.col("continues")).cast("int")})
    fragments = with_group_aggregates(
        fragments, ["path", "record"], size=F.sum(F.octet_length("text") + 1)
    )
    # Put each line of an oversized record in its own group.
    oversized_line_key = F.when(F.col("size") > MAX_RECORD_BYTES, F.col("number"))
    sorted_lines = F.sort_array(F.collect_list(F.struct("split", "number", "text")))[
        "text"
    ]
    candidates = fragments.groupBy(
        "path", "file_name", "record", oversized_line_key
    ).agg(sorted_lines.alias("lines"))
    record_text = F.array_join("lines", "\n")
    is_valid = is_valid_record(_strip_carriage_return(record_text))
    records = F.explode(
        F.when(is_valid, F.array(record_text)).otherwise(F.col("lines"))
    )
    reassembled = candidates.select("file_name", records.alias("text"))
    if classify:
        reassembled = _materialize_classified(reassembled, classify)
    return union_by_name([lines.where(~is_fragment), reassembled]).select(
        "*", _line_text()
    )


def read_records(
    spark: SparkSession,
    path: str,
    spanning: bool = True,
    classify: Classifier | None = None,
) -> DataFrame:
    """Read CSV records, including headers, as ``(file_name, line_text)`` rows.

    If ``spanning`` is true, quoted fields may contain line breaks; lines after a quote that is never
    properly closed remain separate records. Otherwise every line is a record.

    ``classify`` may add columns that assign each ``line_text`` to one of a few classes. Multiline
    input is materialized and partitioned by class, so filtering on a class reads only its records.
    """
    lines = _read_ordered_lines(spark, path)
    records = lines.select("file_name", _line_text())
    if classify:
        records = classify(records)
    if spanning and not lines.where(ends_inside_quotes(F.col("text"))).isEmpty():
        return _merge_multiline_records(lines, classify).select(records.columns)
    return records


def inspect_file_headers(spark: SparkSession, path: str, header: str) -> DataFrame:
    """Return each file's ``path`` and whether its first line matches ``header`` (``is_header``).

    Spark scans the whole file to find that line, so the same pass also computes ``spanning``:
    whether any line in the file ends inside quotes.
    """
    text = F.col("text")
    # Aggregate only booleans. Aggregating the line text would make Spark sort all the lines.
    is_header = F.min_by(
        _strip_carriage_return(text).rlike(header),
        F.expr("IF(split = 0, number, NULL)"),
    )
    is_multiline = F.bool_or(ends_inside_quotes(text))
    return (
        _read_ordered_lines(spark, path)
        .groupBy("path")
        .agg(*alias_columns(is_header=is_header, spanning=is_multiline))
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``(line_id, file_name, line_text)`` rows.

    IDs increment from a hash of the file name, so a redelivered file gets the same IDs.
    """
    lines = ordinal_rank(
        _read_ordered_lines(spark, path), "line_no", ["split", "number"], by=["path"]
    )
    line_id = F.shiftrightunsigned(F.xxhash64("file_name"), 2) + F.col("line_no")
    text = _strip_carriage_return(F.col("text"))
    return lines.select(line_id.alias("line_id"), "file_name", text.alias("line_text"))
