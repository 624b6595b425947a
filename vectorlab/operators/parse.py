"""Parse raw line tables into typed rows, and quarantine what cannot be used.

Every function here reads distinct line positions (copies count once), applies
the number rules of :mod:`vectorlab.functions.parsing`, and decides each set's
width as the most frequent field count among its parsing lines (tie: larger).

The per-set width table has one row per set, so it is broadcast to join it back to the
lines. Left to itself, Spark would first shuffle the lines by set, and the largest set
would land in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorlab.functions.parsing import (
    binary_label,
    is_blank_line,
    parse_number_list,
    second_field,
    strip_trailing_commas,
)
from vectorlab.functions.vectors import all_finite
from vectorlab.operators.numbering import DEFAULT_BUCKET, number_within_groups
from vectorlab.sources.storage import stored
from vectorlab.sources.tables import distinct_lines, read_lines

HEADER_PREFIX = "#Idx,"
POSITIVE_TOKEN = "m"
PCA_WIDTH = 8


def with_parsed_numbers(df: DataFrame, text_col: str) -> DataFrame:
    """Add ``blank``, ``ok``, ``n_fields`` and ``features`` for the number list in ``text_col``."""
    parsed = parse_number_list(F.col(text_col))
    return (
        df.withColumn("_p", parsed)
        .withColumn("blank", is_blank_line(F.col(text_col)))
        .withColumn("ok", F.col("_p.ok") & ~F.col("blank"))
        .withColumn("n_fields", F.col("_p.n_fields"))
        .withColumn("features", F.when(F.col("ok"), F.col("_p.features")))
        .drop("_p")
    )


def set_widths(parsed: DataFrame, group_cols: tuple[str, ...] = ("set_name",)) -> DataFrame:
    """Most frequent field count among parsing lines per group (tie: the larger)."""
    counts = (
        parsed.where("ok")
        .groupBy(*group_cols, "n_fields")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return counts.groupBy(*group_cols).agg(
        F.max(F.struct("n", "n_fields"))["n_fields"].alias("width")
    )


def _attach_width(parsed: DataFrame) -> DataFrame:
    return parsed.join(F.broadcast(set_widths(parsed)), "set_name", "left")


# --------------------------------------------------------------------------- descriptors


def parsed_desc_lines(lines: DataFrame) -> DataFrame:
    """Distinct descriptor positions with blank, ok, n_fields and features (no width rule)."""
    return with_parsed_numbers(
        distinct_lines(lines).withColumnRenamed("line_no", "row_id"), "line"
    )


def classify_desc_lines(lines: DataFrame) -> DataFrame:
    """Distinct descriptor positions with their parse outcome.

    Columns: set_name, row_id, line, n_fields, width, features, reason
    (reason null for a good row; else 'empty', 'bad_number' or 'width').
    """
    return classify_parsed_desc(parsed_desc_lines(lines))


def classify_parsed_desc(parsed: DataFrame) -> DataFrame:
    """Apply the set-width rule to distinct parsed descriptor rows."""
    withw = _attach_width(parsed)
    reason = (
        F.when(F.col("blank"), F.lit("empty"))
        .when(~F.col("ok"), F.lit("bad_number"))
        .when(F.col("n_fields") != F.col("width"), F.lit("width"))
    )
    return withw.withColumn("reason", reason).select(
        "set_name", "row_id", "line", "n_fields", "width", "features", "reason"
    )


def good_vectors(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNull()).select(
        "set_name", "row_id", F.col("width").cast("int").alias("width"), "features"
    )


def quarantined(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull()).select(
        "set_name", "row_id", "line", "reason"
    )


def parse_desc_vectors(spark: SparkSession, folder: str) -> DataFrame:
    return good_vectors(classify_desc_lines(read_lines(spark, folder, "desc_lines")))


def quarantine_desc_lines(spark: SparkSession, folder: str) -> DataFrame:
    return quarantined(classify_desc_lines(read_lines(spark, folder, "desc_lines")))


def finite_rows(vectors: DataFrame) -> DataFrame:
    """Rows whose features are all finite (no NaN or infinity)."""
    return vectors.where(all_finite(F.col("features")))


def of_usual_width(parsed: DataFrame) -> DataFrame:
    """The good ones among parsed rows: those that have their set's usual ``width``.

    The widths are counted before any row is used, and fits read the rows many times.
    So the parsed rows are written to the shared folder first, and lines are parsed once.
    Bad lines are left out after that: a filter before it would be moved ahead of the
    removal of copies and check every line a second time.
    """
    rows = stored(parsed, "parsed-rows").where("ok")
    kept = _attach_width(rows).where(F.col("n_fields") == F.col("width"))
    return kept.withColumn("width", F.col("width").cast("int"))


def finite_vectors(parsed: DataFrame) -> DataFrame:
    """set_name, row_id, width, features of the usable ones among parsed descriptor rows."""
    rows = of_usual_width(parsed.select("set_name", "row_id", "ok", "n_fields", "features"))
    return finite_rows(rows.select("set_name", "row_id", "width", "features"))


def finite_desc_vectors(spark: SparkSession, folder: str) -> DataFrame:
    return finite_vectors(parsed_desc_lines(read_lines(spark, folder, "desc_lines")))


# --------------------------------------------------------------------------- labelled


def classify_labelled_lines(lines: DataFrame) -> DataFrame:
    """Distinct labelled positions with token, label and parse outcome.

    Columns: set_name, row_id, line, token, label, n_fields, width, features, reason
    (reason null for a good row; else 'no_features', 'bad_number' or 'width').
    """
    return classify_parsed_labelled(parsed_labelled_lines(lines))


def classify_parsed_labelled(parsed: DataFrame) -> DataFrame:
    """Apply the set-width rule to distinct parsed labelled rows."""
    withw = _attach_width(parsed)
    reason = (
        F.when(F.col("no_features"), F.lit("no_features"))
        .when(~F.col("ok"), F.lit("bad_number"))
        .when(F.col("n_fields") != F.col("width"), F.lit("width"))
    )
    return withw.withColumn("reason", reason).select(
        "set_name",
        "row_id",
        "line",
        "token",
        binary_label(F.col("token"), POSITIVE_TOKEN).alias("label"),
        "n_fields",
        F.col("width").cast("int").alias("width"),
        "features",
        "reason",
    )


def parsed_labelled_lines(lines: DataFrame) -> DataFrame:
    """Distinct labelled positions: token (text before the first comma, null
    without a comma), rest, no_features, ok, n_fields, features (no width rule)."""
    base = distinct_lines(lines).withColumnRenamed("line_no", "row_id")
    has_comma = F.instr("line", ",") > 0
    rest = F.expr("substr(line, instr(line, ',') + 1)")
    base = (
        base.withColumn("token", F.when(has_comma, F.substring_index("line", ",", 1)))
        .withColumn("rest", F.when(has_comma, rest))
        .withColumn(
            "no_features",
            ~has_comma
            | is_blank_line(F.col("rest"))
            | (F.regexp_replace(F.col("rest"), r"[,\s]+$", "") == F.lit("null")),
        )
    )
    return with_parsed_numbers(base, "rest").withColumn(
        "ok", F.col("ok") & ~F.col("no_features")
    )


def good_examples(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNull()).select(
        "set_name", "row_id", "token", "label", "width", "features"
    )


def parse_labelled_vectors(spark: SparkSession, folder: str) -> DataFrame:
    return good_examples(
        classify_labelled_lines(read_lines(spark, folder, "labelled_lines"))
    ).drop("width")


def quarantine_labelled_lines(spark: SparkSession, folder: str) -> DataFrame:
    return quarantined(classify_labelled_lines(read_lines(spark, folder, "labelled_lines")))


def finite_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Good labelled rows with all-finite features: set_name, row_id, token, label, width, features."""
    return finite_labelled_rows(read_lines(spark, folder, "labelled_lines"))


def finite_labelled_rows(lines: DataFrame) -> DataFrame:
    """The same for any labelled lines (set_name, line_no, line)."""
    label = binary_label(F.col("token"), POSITIVE_TOKEN).alias("label")
    parsed = parsed_labelled_lines(lines).select("set_name", "row_id", "token", label, "ok", "n_fields", "features")
    rows = of_usual_width(parsed)
    return finite_rows(rows.select("set_name", "row_id", "token", "label", "width", "features"))


# --------------------------------------------------------------------------- metadata


def number_meta_lines(
    lines: DataFrame, bucket_size: int = DEFAULT_BUCKET
) -> DataFrame:
    """Data lines of metadata files numbered by position after dropping headers.

    Header lines start with exactly '#Idx,' and are removed before numbering.
    Columns: set_name, row_id, line_no, line, token, label.
    """
    return number_meta_positions(distinct_lines(lines), bucket_size)


def number_meta_positions(
    distinct: DataFrame, bucket_size: int = DEFAULT_BUCKET
) -> DataFrame:
    """Number distinct metadata lines (set_name, line_no, line) after dropping headers."""
    data = distinct.where(~F.col("line").startswith(HEADER_PREFIX))
    numbered = number_within_groups(data, ["set_name"], "line_no", "row_id", bucket_size)
    token = second_field(F.col("line"))
    return numbered.select(
        "set_name",
        "row_id",
        "line_no",
        "line",
        token.alias("token"),
        binary_label(token, POSITIVE_TOKEN).alias("label"),
    )


def parse_meta_labels(
    spark: SparkSession, folder: str, bucket_size: int = DEFAULT_BUCKET
) -> DataFrame:
    return number_meta_lines(read_lines(spark, folder, "meta_lines"), bucket_size).drop(
        "line"
    )


def quarantine_meta_lines(
    spark: SparkSession, folder: str, bucket_size: int = DEFAULT_BUCKET
) -> DataFrame:
    """Data lines with no comma (no class field); they keep their number."""
    numbered = number_meta_lines(read_lines(spark, folder, "meta_lines"), bucket_size)
    return numbered.where(F.instr("line", ",") == 0).select(
        "set_name", "row_id", "line_no", "line"
    )


# --------------------------------------------------------------------------- projections


def classify_pca_lines(lines: DataFrame) -> DataFrame:
    return with_parsed_numbers(
        distinct_lines(lines).withColumnRenamed("line_no", "row_id"), "line"
    )


def parse_pca_lines(spark: SparkSession, folder: str) -> DataFrame:
    """External projections: rows that parse with exactly 8 fields."""
    return good_projections(read_lines(spark, folder, "pca_lines"))


def good_projections(lines: DataFrame) -> DataFrame:
    parsed = classify_pca_lines(lines)
    return parsed.where(F.col("ok") & (F.col("n_fields") == PCA_WIDTH)).select(
        "set_name", "row_id", "features"
    )


__all__ = [
    "classify_desc_lines",
    "classify_labelled_lines",
    "classify_pca_lines",
    "finite_desc_vectors",
    "finite_examples",
    "finite_labelled_rows",
    "finite_rows",
    "finite_vectors",
    "good_examples",
    "good_vectors",
    "number_meta_lines",
    "parse_desc_vectors",
    "parse_labelled_vectors",
    "parse_meta_labels",
    "parse_pca_lines",
    "quarantine_desc_lines",
    "quarantine_labelled_lines",
    "quarantine_meta_lines",
    "quarantined",
    "set_widths",
    "strip_trailing_commas",
    "with_parsed_numbers",
]
