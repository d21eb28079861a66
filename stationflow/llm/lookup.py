"""Join group-level attributes back to their rows, using salting to handle skewed keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    when,
)

from stationflow.operators.skew import ROWS_PER_SALT
from stationflow.scratch import Materializer, materialize


def salted_lookup(
    df: DataFrame,
    groups: DataFrame,
    key: str,
    n_rows: str,
    deal_by: str,
    how: str = "left",
    materializer: Materializer = materialize,
) -> DataFrame:
    """Join ``df`` to ``groups``, which has one row per ``key`` with its row count in ``n_rows``.

    Rows with a hot key are salted by the hash of ``deal_by``, with the number of salts based on the
    group size, and the group's row is replicated for each salt. Null keys are also salted.
    """
    n_salts = ceil(col(n_rows) / ROWS_PER_SALT).cast("int")
    hot_keys = materializer(
        groups.filter(n_salts > 1).select(key, n_salts.alias("n_salts"))
    )
    row_hash = F.hash(deal_by)
    salt = when(isnull(key), row_hash).otherwise(
        pmod(row_hash, coalesce("n_salts", lit(1)))
    )
    salted = df.join(hot_keys, key, "left").withColumn("salt", salt).drop("n_salts")
    replicated_groups = groups.withColumn(
        "salt", explode(sequence(lit(0), n_salts - 1))
    )
    return salted.join(replicated_groups, [key, "salt"], how).drop("salt")
