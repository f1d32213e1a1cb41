"""Reading point files and result files from their text lines.

Files arrive as lines (one row per line), either from a table or from ``spark.read.text``. The
rules below turn a line into typed fields with built-in string expressions, so parsing runs in
the JVM, one line at a time, with no per-file grouping: a 20,000-line file parses as fast as
twenty 1,000-line files.

Point files are meant to be headerless ``x,y`` CSV. Result files are headerless
``x,y,cluster_id,is_outlier`` (k-means methods) or ``x,y,is_outlier`` (radius method).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farpoint.functions.values import field, is_int_text, is_number, to_number

BOM = "\ufeff"  # byte-order mark that may open a file
KMEANS_METHODS = ("kmeans_euclidean", "kmeans_mahalanobis")
RADIUS_METHOD = "radius"


def strip_line(line: Column) -> Column:
    """Drops one trailing carriage return and one leading byte-order mark."""
    no_cr = F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - F.lit(1))).otherwise(line)
    return F.when(no_cr.startswith(BOM), no_cr.substr(F.lit(2), F.length(no_cr))).otherwise(no_cr)


def clean_field(f: Column) -> Column:
    """Removes one pair of wrapping double quotes, then surrounding spaces and tabs."""
    quoted = (F.length(f) >= F.lit(2)) & f.startswith('"') & f.endswith('"')
    unq = F.when(quoted, f.substr(F.lit(2), F.length(f) - F.lit(2))).otherwise(f)
    return F.regexp_replace(unq, r"\A[ \t]+|[ \t]+\z", "")


def parse_point_text(lines: DataFrame, text: str = "line") -> DataFrame:
    """Adds ``x``, ``y``, ``is_corrupt`` and ``reason`` to every non-blank line.

    Fields are split on every comma, unquoted and trimmed. ``x`` is field 1 and ``y`` field 2, each
    null when empty or not a number. A line is corrupt when it does not have exactly two fields
    or a non-empty field is not a number. ``reason`` names why a line cannot become a complete
    point (``field_count``, ``not_a_number``, ``missing_value``) and is null for complete points.
    Blank lines (empty after stripping) are dropped.
    """
    body = strip_line(F.col(text))
    parsed = lines.withColumn("_body", body).filter(F.length("_body") > 0)
    parts = F.transform(F.split(F.col("_body"), ",", -1), clean_field)
    parsed = parsed.withColumn("_parts", parts)
    n = F.size("_parts")
    bad_field = F.exists("_parts", lambda f: (f != F.lit("")) & ~is_number(f))
    empty_field = F.exists("_parts", lambda f: f == F.lit(""))
    x = to_number(field(F.col("_parts"), 0))
    y = to_number(field(F.col("_parts"), 1))
    corrupt = (n != F.lit(2)) | bad_field
    reason = (
        F.when(n != F.lit(2), F.lit("field_count"))
        .when(bad_field, F.lit("not_a_number"))
        .when(empty_field, F.lit("missing_value"))
    )
    return parsed.select(
        *[c for c in lines.columns],
        x.alias("x"),
        y.alias("y"),
        corrupt.alias("is_corrupt"),
        reason.alias("reason"),
    )


def parse_result_text(lines: DataFrame, text: str = "line", method: str | Column = "method") -> DataFrame:
    """Adds ``x``, ``y``, ``cluster_id``, ``is_outlier`` and ``reason`` to every result line.

    The expected field count is 4 for the k-means methods and 3 for the radius method. Fields are
    not trimmed. ``reason`` is the first rule a line breaks (``field_count``, ``bad_number``,
    ``bad_cluster``, ``bad_flag``) and null for a well-formed line, whose typed fields are set.
    """
    method = F.col(method) if isinstance(method, str) else method
    parts = F.split(F.col(text), ",", -1)
    n = F.size(parts)
    clustered = method.isin(*KMEANS_METHODS)
    expected = F.when(clustered, F.lit(4)).when(method == F.lit(RADIUS_METHOD), F.lit(3))
    fx, fy = field(parts, 0), field(parts, 1)
    fc = F.when(clustered, field(parts, 2))
    ff = F.when(clustered, field(parts, 3)).otherwise(field(parts, 2))
    flag_text = F.lower(ff)
    reason = (
        F.when(expected.isNull() | (n != expected), F.lit("field_count"))
        .when(~is_number(fx) | ~is_number(fy), F.lit("bad_number"))
        .when(clustered & ~is_int_text(fc), F.lit("bad_cluster"))
        .when(~flag_text.isin("true", "false"), F.lit("bad_flag"))
    )
    ok = reason.isNull()
    return lines.select(
        "*",
        F.when(ok, fx.try_cast("double")).alias("x"),
        F.when(ok, fy.try_cast("double")).alias("y"),
        F.when(ok & clustered, fc.try_cast("int")).alias("cluster_id"),
        F.when(ok, flag_text == F.lit("true")).alias("is_outlier"),
        reason.alias("reason"),
    )
