"""Parsing of comma-separated number lines and class tokens, as Spark column expressions.

Rules (shared by descriptor, labelled and projection files):

* trailing commas are dropped before splitting;
* each field is trimmed of white space (carriage returns included);
* a field must be a decimal or scientific number, or NaN / inf / Infinity with an
  optional sign in any case; anything else makes the whole line bad;
* an empty line is bad.

The check takes one field after another out of the line by a regular expression that
goes on where it stopped, so a line may have any number of fields. A good line leaves
nothing behind.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One number field, white space allowed around it. What a part has matched is never given back
# (``++``), as no other split of a field could match.
_NUMBER = r"[+-]?(?:(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?\d++)?+|(?i:nan|inf|infinity))"
_FIELD = r"\s*+" + _NUMBER + r"\s*+"
NEXT_FIELD = r"\G" + _FIELD + ","


def strip_trailing_commas(line: Column) -> Column:
    return F.regexp_replace(line, r",+\z", "")


def is_blank_line(line: Column) -> Column:
    """True when nothing is left after dropping trailing commas and white space."""
    return ~line.rlike(r"[^,\s]")


def _to_double(field: Column) -> Column:
    """The value of a field that is known to be a number."""
    # Spark's cast skips white space and reads inf/infinity/nan in any case, but not a signed NaN.
    return F.coalesce(field.try_cast("double"), F.lit(float("nan")))


def parse_number_list(text: Column) -> Column:
    """Parse a comma-separated number list.

    Returns ``struct(ok BOOLEAN, n_fields INT, features ARRAY<DOUBLE>)``; ``features``
    is null unless ``ok``. ``n_fields`` counts fields after dropping trailing commas.
    """
    stripped = strip_trailing_commas(text)
    fields = F.split(stripped, ",", -1)
    ok = F.regexp_replace(F.concat(stripped, F.lit(",")), NEXT_FIELD, "") == F.lit("")
    return F.struct(
        ok.alias("ok"),
        F.size(fields).cast("int").alias("n_fields"),
        F.when(ok, F.transform(fields, _to_double)).alias("features"),
    )


def second_field(line: Column) -> Column:
    """The second comma-separated field exactly as written; null for a one-field line."""
    return F.get(F.split(line, ",", -1), 1)


def binary_label(token: Column, positive: str = "m") -> Column:
    """1.0 for exactly the positive token (no trimming or case folding), else 0.0."""
    return F.when(token == F.lit(positive), F.lit(1.0)).otherwise(F.lit(0.0))
