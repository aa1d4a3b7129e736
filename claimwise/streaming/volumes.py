"""Claim rows counted per week of service while they arrive, with weeks that close.

Every micro-batch adds its rows to the counts of the weeks that are still open.
A week closes once a row dated more than ``delay_days`` after its last day has
arrived: its count is filed and leaves the running state, which therefore holds
a few weeks however long the stream runs. Rows that come for a closed week are
kept whole in a table of their own, to be looked at or loaded by hand.

A batch writes its files under its own number, the open weeks last, and starts
from the open weeks of the batch before it. One that is repeated after a stop
replaces what it wrote, so no row is lost or counted twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwise.functions.columns import parse_yyyymmdd
from claimwise.plans.upsert import BATCH, write_batch
from claimwise.streaming.claims import BATCH_BYTES, claim_stream

WEEK = ("claim_type", "week_start")
OPEN_SCHEMA = "claim_type string, week_start date, claim_rows bigint, newest date"


def week_of(day: Column) -> Column:
    """The Monday on or before ``day``."""
    return F.date_trunc("week", day).cast("date")


@dataclass(frozen=True)
class WeeklyClaims:
    """Counts per claim type and week under the folder ``root``.

    Rows without a valid ``CLM_FROM_DT`` belong to the week NULL, which never closes.
    """

    spark: SparkSession
    root: str
    delay_days: int = 28

    def _open(self, number: int) -> DataFrame:
        """Counts of the weeks that are open after batch ``number``."""
        if number < 0:
            return self.spark.createDataFrame([], OPEN_SCHEMA)
        return self.spark.read.schema(OPEN_SCHEMA).parquet(f"{self.root}/open/{BATCH}={number}")

    def _is_closed(self, newest) -> Column:
        """Whether a week ended more than the delay before ``newest``; false without a week or a newest row."""
        last_day = F.date_add("week_start", 6)
        return F.coalesce(F.date_add(last_day, self.delay_days) < F.lit(newest).cast("date"), F.lit(False))

    def process(self, batch: DataFrame, number: int) -> None:
        """Take in claim rows with a ``claim_type`` column; batches are numbered from 0 without gaps."""
        before = self._open(number - 1)
        # The week of the newest row is always open, so the open weeks know its date.
        newest = before.agg(F.max("newest")).first()[0]
        day = parse_yyyymmdd("CLM_FROM_DT")
        dated = batch.withColumn("week_start", week_of(day))
        write_batch(dated.where(self._is_closed(newest)), f"{self.root}/late", str(number))

        arrived = dated.where(~self._is_closed(newest)).groupBy(*WEEK).agg(
            F.count(F.lit(1)).alias("claim_rows"), F.max(day).alias("newest"))
        counts = before.unionByName(arrived).groupBy(*WEEK).agg(
            F.sum("claim_rows").alias("claim_rows"), F.max("newest").alias("newest"))
        counts = write_batch(counts, f"{self.root}/counted", str(number))
        newest = counts.agg(F.max("newest")).first()[0]
        write_batch(counts.where(self._is_closed(newest)), f"{self.root}/closed", str(number))
        write_batch(counts.where(~self._is_closed(newest)), f"{self.root}/open", str(number))

    def run(self, sources: dict[str, str], schemas: dict[str, DataFrame], checkpoint: str,
            bytes_per_batch: int = BATCH_BYTES) -> None:
        """Count every file available now, resuming from ``checkpoint`` after a restart."""
        query = (claim_stream(self.spark, sources, schemas, bytes_per_batch).writeStream
                 .foreachBatch(self.process)
                 .option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True)
                 .start())
        query.awaitTermination()

    def late_rows(self) -> DataFrame:
        """Rows that came for a week already closed, with all their columns and the number of their batch."""
        return self.spark.read.parquet(f"{self.root}/late")

    def totals(self) -> DataFrame:
        """Rows per claim type and week, too-late ones included, and how many of them came too late.

        Only batches whose open weeks are written count, so this may be read while the stream runs.
        """
        finished = self.spark.read.parquet(f"{self.root}/open").agg(F.max(BATCH)).first()[0]
        if finished is None:  # no claim so far
            finished = -1
        none = F.lit(0).cast("long").alias("too_late_rows")
        closed = self.spark.read.schema(f"{OPEN_SCHEMA}, {BATCH} int").parquet(f"{self.root}/closed")
        late = self.late_rows().where(F.col(BATCH) <= finished).groupBy(*WEEK).agg(F.count(F.lit(1)).alias("claim_rows"))
        parts = [self._open(finished).select(*WEEK, "claim_rows", none),
                 closed.where(F.col(BATCH) <= finished).select(*WEEK, "claim_rows", none),
                 late.select(*WEEK, "claim_rows", F.col("claim_rows").alias("too_late_rows"))]
        return parts[0].unionByName(parts[1]).unionByName(parts[2]).groupBy(*WEEK).agg(
            F.sum("claim_rows").alias("claim_rows"), F.sum("too_late_rows").alias("too_late_rows"))
