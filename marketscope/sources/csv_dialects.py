"""Detect each CSV file's dialect from its content.

The correct delimiter is the one that gives records the same field count as the first line. The number of commas in
titles or tabs in descriptions varies, but the delimiter count is constant across lines. Every line of every file is
counted in a single aggregation that shuffles only the counts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketscope.sources.csv_records import is_first_in_partition

# Supported delimiters, keyed by dialect name. Ties go to the earlier entry.
DELIMITERS = {"comma": ",", "semicolon": ";", "tab": "\t", "pipe": "|"}


def _count_occurrences(column: str, character: str) -> Column:
    return F.octet_length(column) - F.octet_length(F.replace(column, F.lit(character)))


def detect_dialects(lines: DataFrame) -> DataFrame:
    """Return the ``dialect``, ``delimiter`` and ``line_end`` of each ``file`` from ``csv_records.read_lines``.

    Selects the delimiter that separates the most fields across lines with the same field count as the first line. If
    the first line has no delimiter (for example, a title line), the field count shared by a majority of lines is used
    instead. If there is none, the delimiter defaults to a comma.

    The same scan computes ``has_open_quotes`` (whether any line ends with an unclosed quote) and ``first_line``.
    ``first_line`` is null for a small file that is read after another file in the same task.
    """
    delimiter_counts = [
        _count_occurrences("unquoted", delimiter).alias(name)
        for name, delimiter in DELIMITERS.items()
    ]
    # Grouping by the text keeps this a hash aggregate. Aggregating it as a value would force a sort of all lines.
    first_line = F.when(
        (F.col("split") == 0) & is_first_in_partition(), F.col("line")
    ).alias("first_line")
    unquoted_lines = lines.withColumn(
        "unquoted", F.regexp_replace("line", '"[^"]*+"?', "")
    )
    grouped = unquoted_lines.groupBy(
        "file",
        *delimiter_counts,
        F.col("line").endswith("\r").alias("is_crlf"),
        first_line,
    )
    first_line_is_crlf = F.min_by("is_crlf", "first").alias("is_crlf")
    file_aggs = [F.max(name).alias(name) for name in ("first_line", "has_open_quotes")]
    line_stats = grouped.agg(
        F.count("*").alias("lines"),
        F.expr("min(if(split = 0, place.number, NULL)) AS first"),
        F.max(_count_occurrences("line", '"') % 2 == 1).alias("has_open_quotes"),
    )
    delimiter_histogram = (
        line_stats.select(
            "*", F.posexplode(F.array(*DELIMITERS)).alias("candidate", "delimiters")
        )
        .groupBy("file", "candidate", "delimiters")
        .agg(
            F.sum("lines").alias("lines"),
            F.min("first").alias("first"),
            first_line_is_crlf,
            *file_aggs,
        )
    )
    candidate_scores = delimiter_histogram.groupBy("file", "candidate").agg(
        F.expr("min_by(lines * delimiters, first) AS like_first"),
        F.expr(
            "if(2 * max(lines) > sum(lines), max_by(lines * delimiters, lines), 0) AS like_most"
        ),
        first_line_is_crlf,
        *file_aggs,
    )
    best_candidates = candidate_scores.groupBy("file").agg(
        F.expr("max_by(candidate, (like_first, like_most, -candidate)) AS candidate"),
        F.max("is_crlf").alias("is_crlf"),
        *file_aggs,
    )
    return best_candidates.select(
        "file",
        F.lit(list(DELIMITERS))[F.col("candidate")].alias("dialect"),
        F.lit(list(DELIMITERS.values()))[F.col("candidate")].alias("delimiter"),
        F.expr("if(is_crlf, 'CRLF', 'LF') AS line_end"),
        "first_line",
        "has_open_quotes",
    )
