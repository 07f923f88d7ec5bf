"""Strict RFC 4180 CSV parsing as column expressions, and record framing for files read in parallel splits.

Spark's CSV reader processes a file with quoted line breaks in a single task, accepts stray quotes, and consumes the
rest of the file after an unclosed quote. Here each line is classified independently of its split, by its effect on a
quoted field. A multiline record then runs from a line that *opens* a field to the next line that *terminates* it.

Lines that are complete records are not shuffled. Only the remaining lines (fragments) are shuffled and reassembled.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketscope.functions.numeric import is_true
from marketscope.sources.files import url_to_escaped_path
from marketscope.sources.scratch import checkpoint

_OPEN_QUOTED_PATTERN = r'"(?:[^"]++|"")*+'
# A single field: either quoted with inner quotes doubled, or free of quotes, commas and line breaks.
_FIELD_PATTERN = rf'(?:{_OPEN_QUOTED_PATTERN}"|[^",\r\n]*+)'
_SPLIT_KEY = ["file", "split"]


def _is_unquoted(record: Column) -> Column:
    """Check for the common fast path: a record without quotes or line breaks, which only needs a plain split."""
    return ~record.rlike(r'["\r\n]')


def _append_delimiter(record: Column, delimiter: Column | str = ",") -> Column:
    """Strip the line ending and append a delimiter, so that every field matches the same pattern."""
    return F.concat(F.regexp_replace(record, r"\r?\n\z", ""), F.lit(delimiter))


def is_well_formed(record: Column) -> Column:
    """Check whether a record consists only of complete, valid fields."""
    return _is_unquoted(record) | _append_delimiter(record).rlike(
        rf"\A(?:{_FIELD_PATTERN},)++\z"
    )


def _swap_delimiter_with_comma(text: Column, delimiter: Column | None) -> Column:
    """Swap the delimiter and the comma, so that the comma-based patterns work for any delimiter."""
    if delimiter is None:
        return text
    comma = F.lit(",")
    swapped = F.call_function(
        "translate", text, F.concat(comma, delimiter), F.concat(delimiter, comma)
    )
    replaced = F.replace(text, delimiter, comma)
    return (
        F.when(delimiter == ",", text)
        .when(text.contains(","), swapped)
        .otherwise(replaced)
    )


def parse_fields(record: Column, delimiter: Column | None = None) -> Column:
    """Parse a record into field values, up to the first malformed field. An empty field is null unless quoted."""

    def unquote_field(field: Column) -> Column:
        unescaped = F.replace(
            field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"'), unescaped).when(field != "", field)

    delimiter = F.lit(",") if delimiter is None else delimiter
    escaped_delimiter = F.concat(F.lit("\\"), delimiter)
    pattern = F.replace(F.lit(rf"\G({_FIELD_PATTERN})[,]"), F.lit(","), delimiter)
    raw_fields = F.regexp_extract_all(_append_delimiter(record, delimiter), pattern, 1)
    return F.transform(
        F.when(_is_unquoted(record), F.split(record, escaped_delimiter)).otherwise(
            raw_fields
        ),
        unquote_field,
    )


def with_fields(
    records_df: DataFrame, field_count: Column, delimiter: Column | None = None
) -> DataFrame:
    """Parse ``csv_text`` into ``fields``, and set ``flaw`` unless it has exactly ``field_count`` well-formed fields."""
    text = F.col("csv_text")
    malformed_error = F.when(
        ~is_well_formed(_swap_delimiter_with_comma(text, delimiter)), "malformed field"
    )
    parse_error = malformed_error.when(
        F.size("fields") != field_count, "wrong field count"
    )
    return records_df.withColumn("fields", parse_fields(text, delimiter)).withColumn(
        "flaw", parse_error
    )


def strip_carriage_return(line: Column | str) -> Column:
    """Strip the trailing carriage return left by a CRLF line ending."""
    return F.regexp_replace(line, r"\r\z", "")


def read_lines(spark: SparkSession, location: str | list[str]) -> DataFrame:
    """Read each ``line`` of a file or directory with its ``file``, ``split`` and ``place``, its sort key in the file.

    ``split`` and ``place`` are only consistent within a single scan.
    """
    text_df = spark.read.text(location, lineSep="\n")
    if not text_df.inputFiles():
        raise FileNotFoundError(f"{location} holds no files")
    lines_df = text_df.selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
        "value AS line",
    )
    return lines_df.withColumn(
        "place", F.struct("split", F.monotonically_increasing_id().alias("number"))
    )


def filter_lines_by_file(lines_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Restrict ``read_lines`` output to the files in the materialized ``files_df``, without opening the others."""
    # Spark's readers need a list of paths. This one is a subset of the listing that ``lines_df`` is planned from.
    paths = [url_to_escaped_path(row.file) for row in files_df.select("file").collect()]
    if len(paths) == len(lines_df.inputFiles()):
        return lines_df
    return read_lines(lines_df.sparkSession, paths) if paths else lines_df.limit(0)


def is_first_in_partition() -> Column:
    """Check whether a line is the first in its partition, and therefore in its split. Each partition counts from 0."""
    return F.col("place.number") % 2**33 == 0


def _ends_in_quotes(text: Column) -> Column:
    return text.rlike(rf"\A(?:{_FIELD_PATTERN},)*+{_OPEN_QUOTED_PATTERN}\z")


def _count_delimiters(text: Column) -> Column:
    return F.regexp_count(text, F.lit(rf"\G{_FIELD_PATTERN},"))


def _as_continuation() -> Column:
    """Prefix the line with a quote, so that it parses as the continuation of an open quoted field."""
    return F.concat(F.lit('"'), strip_carriage_return("line"))


def _is_complete_record() -> Column:
    line = strip_carriage_return("line")
    comma_count = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(",")))
    return (
        F.when(_is_unquoted(line), comma_count)
        .when(is_well_formed(line), _count_delimiters(line))
        .eqNullSafe(F.col("width") - 1)
    )


def _find_fragments(lines_df: DataFrame, is_complete: Column) -> DataFrame:
    """Return the incomplete lines, flagging field terminators (``stops``) and adding the preceding one (``previous``).

    The complete lines of a split are reduced to placeholder rows with a null line at their first and last position.
    Together with the line numbers, these determine ``after_gap``, including across splits.
    """
    fragment_key = F.when(~is_complete, F.struct("place.number", "line"))
    bounds_df = lines_df.groupBy(*_SPLIT_KEY, fragment_key.alias("piece")).agg(
        F.array_distinct(F.array(F.min("place.number"), F.max("place.number"))).alias(
            "ends"
        )
    )
    exploded_df = bounds_df.select(
        *_SPLIT_KEY, "piece.line", F.explode("ends").alias("number")
    )
    line = F.col("line")
    position = F.struct("split", "number").alias("place")
    terminator = F.struct(
        position,
        F.when(_ends_in_quotes(line), _count_delimiters(line)).alias("opened_field"),
    )
    is_terminator = line.contains('"') & ~_ends_in_quotes(_as_continuation())
    flagged_df = checkpoint(
        exploded_df.withColumn("stop", F.when(is_terminator, terminator))
    )

    prior_splits_window = (
        Window.partitionBy("file")
        .orderBy("split")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    split_window = Window.partitionBy(_SPLIT_KEY).orderBy("number")
    splits_df = flagged_df.groupBy(_SPLIT_KEY).agg(F.max("stop").alias("stop"))
    carryover_df = splits_df.select(
        *_SPLIT_KEY, F.max("stop").over(prior_splits_window).alias("carried")
    )
    previous = F.coalesce(
        F.max("stop").over(split_window.rowsBetween(Window.unboundedPreceding, -1)),
        "carried",
    )
    after_gap = line.isNull() | is_true(
        F.col("number") - F.lag("number").over(split_window) > 1
    )
    marker_cols = [
        F.col("stop").isNotNull().alias("stops"),
        previous.alias("previous"),
        after_gap.alias("after_gap"),
    ]
    return checkpoint(
        flagged_df.join(carryover_df, _SPLIT_KEY).select(
            "file", position, "line", *marker_cols
        )
    )


def _find_continuation_fragments(fragments_df: DataFrame) -> DataFrame:
    """Return the fragments that follow a line opening a quoted field, with that line's position as ``first``."""
    return fragments_df.where("previous.opened_field IS NOT NULL").withColumn(
        "first", F.col("previous.place")
    )


def _find_closed_spans(fragments_df: DataFrame) -> DataFrame:
    """Return each span from a line that opens a quoted field to one that closes it, with its field count."""
    spans_df = (
        _find_continuation_fragments(fragments_df)
        .groupBy("file", "first")
        .agg(
            F.max("place").alias("last"),
            F.max(F.col("stops") & is_well_formed(_as_continuation())).alias("closed"),
            (
                F.max("previous.opened_field")
                + F.sum(_count_delimiters(_as_continuation()))
                + 1
            ).alias("fields"),
            F.max("after_gap").alias("has_gap"),
        )
    )
    return spans_df.where("closed")


def _find_multiline_record_lines(
    fragments_df: DataFrame, layouts_df: DataFrame
) -> DataFrame:
    """Return ``file``, ``place`` and the record's start position (``first``) for lines of valid multiline records."""
    # A line such as a lone quote can close one record and also appear to open the next. In a chain of spans that share
    # endpoints, only every other span is a record. Only chained spans go through the window function.
    valid_spans_df = (
        _find_closed_spans(fragments_df)
        .join(layouts_df, "file")
        .where("fields = width")
    )
    spans_df = checkpoint(valid_spans_df.select("file", "first", "last"))
    shared_endpoints_df = spans_df.select("file", "first").intersect(
        spans_df.select("file", "last")
    )
    unchained_df = spans_df.join(shared_endpoints_df, ["file", "first"], "left_anti")
    file_window = Window.partitionBy("file").orderBy("first")
    numbered_df = spans_df.join(
        shared_endpoints_df, ["file", "first"], "left_semi"
    ).withColumns(
        {
            "number": F.row_number().over(file_window),
            "chained": is_true(F.lag("last").over(file_window) == F.col("first")),
        }
    )
    depth = (
        F.col("number")
        - F.max(F.when(~F.col("chained"), F.col("number"))).over(file_window)
        + 1
    )
    chained_df = numbered_df.withColumn("depth", depth).where("depth % 2 = 0")
    starts_df = unchained_df.select("file", "first").union(
        chained_df.select("file", "first")
    )
    continuations_df = (
        _find_continuation_fragments(fragments_df)
        .select("file", "first", "place")
        .join(starts_df, ["file", "first"], "left_semi")
    )
    return starts_df.withColumn("place", F.col("first")).unionByName(continuations_df)


def frame_records(lines_df: DataFrame, layouts_df: DataFrame) -> DataFrame:
    """Assemble ``read_lines`` output into one ``csv_text`` per record, with its file's columns from ``layouts_df``.

    ``layouts_df`` is a materialized table with the ``delimiter`` and field count (``width``) of each ``file``. Lines
    are concatenated only if they form a well-formed record of that width. Otherwise the first line is emitted alone and
    parsing resumes at the next, so a stray quote corrupts only one record. Empty lines between records are skipped.

    A quoted field may contain a line that looks like a complete record. Files where this is possible are reframed from
    all their lines. A file whose ``has_open_quotes`` is false in ``layouts_df`` has one record per line and is scanned
    only once.
    """
    maybe_multiline = (
        F.col("has_open_quotes")
        if "has_open_quotes" in layouts_df.columns
        else F.lit(True)
    )
    multiline_df = filter_lines_by_file(lines_df, layouts_df.where(maybe_multiline))
    layouts_df = F.broadcast(
        layouts_df
    )  # Safe to broadcast: one row per file, like the scan's own file listing.
    normalized_line = _swap_delimiter_with_comma(F.col("line"), F.col("delimiter"))
    normalized_df, multiline_df = (
        df.join(layouts_df, "file").withColumn("line", normalized_line)
        for df in (lines_df, multiline_df)
    )
    fragments_df = _find_fragments(multiline_df, _is_complete_record())
    complete_df = normalized_df.where(~maybe_multiline | _is_complete_record())
    ambiguous_files_df = F.broadcast(
        checkpoint(
            _find_closed_spans(fragments_df).where("has_gap").select("file").distinct()
        )
    )
    if not ambiguous_files_df.isEmpty():
        ambiguous_lines_df = _find_fragments(
            multiline_df.join(ambiguous_files_df, "file", "left_semi"), F.lit(False)
        )
        fragments_df = fragments_df.join(ambiguous_files_df, "file", "left_anti").union(
            ambiguous_lines_df
        )
        complete_df = complete_df.join(ambiguous_files_df, "file", "left_anti")

    assigned_df = fragments_df.dropna(subset="line").join(
        _find_multiline_record_lines(fragments_df, layouts_df),
        ["file", "place"],
        "left",
    )
    merged_lines = F.array_join(
        F.sort_array(F.collect_list(F.struct("place", "line")))["line"], "\n"
    ).alias("line")
    reassembled_df = checkpoint(
        assigned_df.groupBy("file", F.coalesce("first", "place"))
        .agg(merged_lines)
        .select("file", "line")
    )
    records_df = complete_df.select(*layouts_df.columns, "line").unionByName(
        reassembled_df.join(layouts_df, "file")
    )
    csv_text = _swap_delimiter_with_comma(
        strip_carriage_return("line"), F.col("delimiter")
    ).alias("csv_text")
    return records_df.where(~F.col("line").isin("", "\r")).select(
        *layouts_df.columns, csv_text
    )
