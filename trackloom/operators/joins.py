"""Many-to-one joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackloom.session import materialize_with_metric

BROADCAST_LIMIT_SETTING = "spark.trackloom.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

# Salts are hash-partitioned, so several are needed per task to balance the load.
_SALTS_PER_TASK = 4


def _salt_count(fact_df: DataFrame) -> int:
    return _SALTS_PER_TASK * int(
        fact_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )


class Lookup:
    """The small side of a join, materialized once and sized to choose a join strategy.

    If it fits within ``spark.trackloom.broadcastLimitBytes``, it is broadcast to avoid shuffling the large side.
    Otherwise, the large side is salted across all tasks and each lookup row is replicated for every salt of its key.
    """

    def __init__(self, rows: DataFrame) -> None:
        row_bytes = F.octet_length(
            F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
        )
        self.rows, total_bytes = materialize_with_metric(rows, F.sum(row_bytes))
        limit_bytes = int(
            rows.sparkSession.conf.get(
                BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
            )
        )
        self.fits_broadcast = (total_bytes or 0) <= limit_bytes

    @property
    def side(self) -> DataFrame:
        """The lookup rows with a broadcast hint if they fit, or a merge hint otherwise. For joins without skew."""
        return self.rows.hint("broadcast" if self.fits_broadcast else "merge")

    def join(
        self,
        fact_df: DataFrame,
        join_keys: Sequence[str],
        how: str = "inner",
        *,
        salt_by: str = "message_id",
        condition: Column | None = None,
        read_once: bool = False,
    ) -> DataFrame:
        """Equi-join ``fact_df`` to the lookup on ``join_keys``, with an optional extra ``condition``.

        ``salt_by`` names a column of ``fact_df`` that varies within a join key. Finding the salts in use requires an
        extra scan of ``fact_df``. With ``read_once`` or a streaming input, lookup rows are replicated for all salts
        instead.
        """
        lookup_df, join_keys = self.rows, list(join_keys)
        if not self.fits_broadcast:
            num_salts = _salt_count(fact_df)
            fact_df = fact_df.withColumn(
                "_salt", F.pmod(F.hash(salt_by), F.lit(num_salts))
            )
            if read_once or fact_df.isStreaming:
                lookup_df = lookup_df.withColumn(
                    "_salt", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
                )
            else:
                lookup_df = lookup_df.hint("merge").join(
                    fact_df.select(*join_keys, "_salt").distinct(), join_keys
                )
            join_keys.append("_salt")
        key_aliases = {key: f"_lookup_{key}" for key in join_keys}
        lookup_df = lookup_df.withColumnsRenamed(key_aliases).hint(
            "broadcast" if self.fits_broadcast else "merge"
        )
        key_conditions = [
            F.col(key) == F.col(alias) for key, alias in key_aliases.items()
        ]
        joined_df = fact_df.join(
            lookup_df,
            key_conditions if condition is None else [*key_conditions, condition],
            how,
        )
        return joined_df.drop("_salt", *key_aliases.values())

    def among(self, rows: DataFrame, present: bool = True) -> DataFrame:
        """Semi-join ``rows`` on all lookup columns, or anti-join if ``present`` is false. Keys must not be skewed."""
        return rows.join(
            self.side, self.rows.columns, "left_semi" if present else "left_anti"
        ).select(rows.columns)


def salted_join(
    fact_df: DataFrame,
    dim_df: DataFrame,
    join_key: str,
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join two large tables, where ``fact_df`` may be heavily skewed on ``join_key``.

    Fact rows are salted across all tasks. Dimension rows are replicated only for the salts that occur with their key,
    so rare keys need just one copy. ``fact_df`` is read twice and should be materialized.
    """
    salted_df = fact_df.withColumn(
        "_salt", F.pmod(F.hash(salt_by), F.lit(_salt_count(fact_df)))
    )
    replicated_df = (
        salted_df.select(join_key, "_salt").distinct().join(dim_df, join_key)
    )
    return salted_df.join(replicated_df, [join_key, "_salt"], how).drop("_salt")
