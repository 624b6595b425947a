"""Reproducible row assignment from a row id.

``h(s)`` is the first 8 hex digits of MD5(s) read as an unsigned integer. A row's
split and fold depend on its id only, never on partitioning or seeds, so they are
the same on 1 or 10,000 partitions and after a task is retried.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_prefix_int(text: Column) -> Column:
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def _tagged(tag: str, seed: int, row_id: Column) -> Column:
    return F.concat(F.lit(f"{tag}:{seed}:"), row_id.cast("string"))


def unit_hash(row_id: Column, tag: str = "split", seed: int = 11) -> Column:
    """u = h(tag:seed:row_id) / 2^32, uniform on [0, 1)."""
    return md5_prefix_int(_tagged(tag, seed, row_id)) / F.lit(float(2**32))


def hash_fold(row_id: Column, n_folds: int = 3, seed: int = 11) -> Column:
    """fold = h('fold:seed:row_id') mod n_folds."""
    return F.pmod(md5_prefix_int(_tagged("fold", seed, row_id)), F.lit(n_folds)).cast(
        "int"
    )
