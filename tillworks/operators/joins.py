"""Equi-joins that handle skewed join keys.

Skew comes from guest checkouts, resellers, best-selling products, null keys and files loaded many
times. Neither join strategy forces a broadcast of unbounded data: Spark broadcasts a side when
its measured size is small, and shuffles otherwise.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.expressions import key_hash, aliased_columns
from tillworks.operators.frames import Save, unsaved

ROWS_PER_SALT = 100_000


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to a ``lookup_df`` that has few rows per key.

    Join keys must be strings or integers, and ``how`` is ``left``, ``inner``, ``semi`` or ``anti``.

    Adaptive query execution (AQE) splits a skewed join partition across tasks, but only if both
    sides come directly from a shuffle. A table that was just grouped by the key does not, so the
    skewed key silently ends up in one task. Joining on the key's hash as well as the key forces a
    dedicated shuffle that AQE can split.
    """
    keys = [on] if isinstance(on, str) else list(on)
    right_keys = [f"_their_{key}" for key in keys]
    conditions = [f"{key_hash(*keys)} = {key_hash(*right_keys)}"]
    for key, right_key in zip(keys, right_keys):
        conditions.append(f"{key} = {right_key}")
        lookup_df = lookup_df.withColumnRenamed(key, right_key)
    return df.join(lookup_df, F.expr(" AND ".join(conditions)), how).drop(*right_keys)


def lookup_join_for_buckets(df: DataFrame, lookup_df: DataFrame, on: str) -> DataFrame:
    """Left join on a string key, partitioning the result by that key alone to match bucketing.

    As in ``lookup_join``, the join gets a dedicated shuffle, because Spark treats the rewritten
    lookup key as a new expression.
    """
    return df.join(lookup_df.withColumn(on, F.concat(on, F.lit(""))), on, "left")


@dataclass(frozen=True)
class SaltedTable:
    """The salted right side of left joins whose keys may be skewed on either side.

    AQE never splits the right side of a left join, so that side is salted. ``heavy`` holds its
    skewed keys with their salt counts, and ``dealt`` holds its rows with a salt assigned. Left rows
    with a skewed key are replicated once per salt. All other keys use a single salt.
    """

    on: str
    heavy: DataFrame
    dealt: DataFrame

    @classmethod
    def of(
        cls,
        df: DataFrame,
        on: str,
        save: Save = unsaved,
        rows_per_salt: int = ROWS_PER_SALT,
    ) -> "SaltedTable":
        """Salt a file-backed DataFrame. Materializing the skewed keys tells Spark their size.

        Each row's salt is derived from its position in the scan. This distributes exact duplicates
        and adjacent rows, and is deterministic across task retries.
        """
        salt_count = f"int(ceil(count(*) / {rows_per_salt}))"
        skewed_keys = save(
            df.groupBy(on).agg(*aliased_columns(_salts=salt_count)).filter("_salts > 1")
        )
        salted = (
            lookup_join(
                df.withColumn("_position", F.monotonically_increasing_id()),
                skewed_keys,
                on,
            )
            .selectExpr("*", "pmod(xxhash64(_position), coalesce(_salts, 1)) AS _salt")
            .withColumn("_matched", F.lit(True))
            .drop("_salts", "_position")
        )
        return cls(on, skewed_keys, salted)

    def left_join(self, df: DataFrame) -> DataFrame:
        """Left join ``df`` to the salted table. Unmatched rows appear once, with nulls."""
        replicated = lookup_join(df, self.heavy, self.on).selectExpr(
            "*", "explode(sequence(0L, coalesce(_salts, 1) - 1L)) AS _salt"
        )
        joined = lookup_join(replicated, self.dealt, [self.on, "_salt"])
        # A skewed key matches on at least one salt, so an empty salt must not yield a null row.
        return joined.filter("_matched OR _salts IS NULL").drop(
            "_salt", "_salts", "_matched"
        )
