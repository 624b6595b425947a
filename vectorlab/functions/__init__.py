"""Column expressions shared by the operators. All of them stay inside the JVM."""

from vectorlab.functions.hashing import hash_fold, unit_hash
from vectorlab.functions.parsing import (
    binary_label,
    is_blank_line,
    parse_number_list,
    second_field,
)
from vectorlab.functions.vectors import all_finite, dot, pearson, project

__all__ = [
    "all_finite",
    "binary_label",
    "dot",
    "hash_fold",
    "is_blank_line",
    "parse_number_list",
    "pearson",
    "project",
    "second_field",
    "unit_hash",
]
