"""Join helpers: checked broadcasts and hot-key spreading."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


MAX_HOT_KEYS = 10_000


def bounded_broadcast(df: DataFrame, max_rows: int, known_rows: int | None = None) -> DataFrame:
    """Mark ``df`` for broadcast only after proving it has at most ``max_rows`` rows.

    ``known_rows`` is an upper bound the caller already holds (for example the
    row count of the source a lookup was derived from); without it the check
    reads at most ``max_rows + 1`` rows. A larger side is returned unmarked,
    so the planner uses a shuffle join (and adaptive execution may still
    broadcast it once real sizes are known).
    """
    rows = known_rows if known_rows is not None else df.limit(max_rows + 1).count()
    if rows <= max_rows:
        return F.broadcast(df)
    return df


def lookup_join(fact: DataFrame, lookup: DataFrame, fact_key: str, lookup_key: str,
                columns: Sequence[tuple[str, str]], flag: str, max_rows: int,
                known_rows: int | None = None) -> DataFrame:
    """Left-join a lookup that is unique on its key, adding renamed columns and a match flag.

    The lookup never changes the row count. The flag is true exactly when a
    lookup row matched, and never NULL.
    """
    side = lookup.select(F.col(lookup_key).alias("_lookup_key"),
                         *[F.col(src).alias(dst) for src, dst in columns],
                         F.lit(True).alias("_matched"))
    joined = fact.join(bounded_broadcast(side, max_rows, known_rows),
                       fact[fact_key] == F.col("_lookup_key"), "left")
    return (joined.withColumn(flag, F.coalesce(F.col("_matched"), F.lit(False)))
                  .drop("_lookup_key", "_matched"))


def spread_left_join(big: DataFrame, small: DataFrame, key: str, spread_by: str,
                     hot_rows: int, buckets: int) -> DataFrame:
    """Left-join ``small`` (unique on ``key``) to ``big`` without one task per hot key.

    A key with more than ``hot_rows`` rows in ``big`` is hot. Its rows are
    spread over ``buckets`` salts by a hash of ``spread_by`` (deterministic, so
    a re-run task gets the same salt), and its ``small`` row is copied once per
    salt. Other keys keep salt 0 and join as usual. ``hot_rows`` is raised with
    the size of ``big`` so that the broadcast list of hot keys never holds more
    than ``MAX_HOT_KEYS``. ``big`` is read several times, so pass a stored table.
    """
    hot_rows = max(hot_rows, big.count() // MAX_HOT_KEYS)
    hot = (big.groupBy(key).count().where(F.col("count") > hot_rows)
              .select(F.col(key).alias("_hot_key"), F.lit(True).alias("_hot")))
    hot = F.broadcast(hot)
    salted_big = (big.join(hot, big[key] == F.col("_hot_key"), "left")
                     .withColumn("_salt", F.when(F.col("_hot"),
                                                 F.pmod(F.xxhash64(spread_by), F.lit(buckets)))
                                           .otherwise(F.lit(0)))
                     .drop("_hot_key", "_hot"))
    salted_small = (small.join(hot, small[key] == F.col("_hot_key"), "left")
                         .withColumn("_salt", F.explode(
                             F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(buckets - 1)))
                              .otherwise(F.array(F.lit(0)))))
                         .drop("_hot_key", "_hot"))
    return salted_big.join(salted_small, [key, "_salt"], "left").drop("_salt")
