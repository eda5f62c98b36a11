"""Run streaming queries and persist their output.

Each trigger reads all available input, so file modification times never matter. Ordering comes
from the rows' sort columns, which are also used to split a micro-batch into bounded increments.
"""

import json
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from brickyield.errors import DataQualityError
from brickyield.operators.slices import with_slice_number
from brickyield.session import at_most
from brickyield.sources.files import Folder
from brickyield.sources.scratch import materialized, create_scratch_folder
from brickyield.sources.stored import VersionedTable

_MAX_STATE_PARTITIONS = 64

BatchHandler = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class StreamJob:
    """A streaming job's checkpoint location, output location and trigger settings.

    The checkpoint and output must stay consistent, so they share a folder. Rerunning a job on
    the same folder resumes it; a new folder starts it from the beginning.

    Attributes:
        interval: Trigger interval, such as '1 hour'; the job then runs until stopped. By
            default it processes the available input and terminates.
        limit: Maximum rows per increment. Remaining rows go into subsequent increments.
        any_order: Allow an order-dependent job to accept out-of-order rows, as in a backfill.
            Such rows are treated as the most recent.
        deliveries: Replay callbacks that each add input. The job catches up after each one.
    """

    spark: SparkSession
    folder: str
    interval: str | None = None
    limit: int | None = None
    any_order: bool = False
    deliveries: Sequence[Callable[[], object]] = ()

    @classmethod
    def in_scratch(
        cls, spark: SparkSession, deliveries: Sequence[Callable[[], object]] = ()
    ) -> "StreamJob":
        """Create a job in a scratch folder that lasts for the lifetime of the application."""
        return cls(spark, create_scratch_folder(spark, "stream"), deliveries=deliveries)

    def table(
        self,
        name: str,
        schema: StructType,
        key: Sequence[str] = (),
        **layout: Sequence[str],
    ) -> VersionedTable:
        """Return a table under this job's folder, to be versioned by increment ID."""
        return VersionedTable(
            self.spark, f"{self.folder}/{name}", schema, key, **layout
        )

    def for_each_increment(
        self,
        stream: DataFrame,
        handler: BatchHandler,
        order_cols: Sequence[str],
        rising_within: Sequence[str] | None = None,
        on_arrival: BatchHandler | None = None,
    ) -> None:
        """Call `handler` with each increment, materialized for reuse, and its zero-based ID.

        A restart may redeliver the last micro-batch's increments, with the same rows and IDs.

        Args:
            order_cols: Sort columns used to split a micro-batch; the first is a sequence number.
            rising_within: For order-dependent jobs, the partition columns within which the
                sequence number must increase across micro-batches. The job fails otherwise.
            on_arrival: Called first with the whole micro-batch and its first increment ID.
        """
        plan_log = Folder(self.spark, f"{self.folder}/arrivals")

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            batch_df.persist()
            try:
                if batch_id not in (commits := plan_log.commits()):
                    previous_plan = (
                        json.loads(plan_log.note(commits[batch_id - 1]))
                        if batch_id
                        else {}
                    )
                    plan = self._plan(
                        batch_df, previous_plan, order_cols[0], rising_within
                    )
                    commits[batch_id] = plan_log.commit_note(batch_id, json.dumps(plan))
                plan = json.loads(plan_log.note(commits[batch_id]))
                if on_arrival:
                    on_arrival(batch_df, plan["first"])
                _dispatch_increments(batch_df, plan, order_cols, handler)
            finally:
                batch_df.unpersist()

        for _ in self._after_each_delivery():
            _await_termination(
                self._start(stream.writeStream.foreachBatch(process_batch))
            )

    def keep_current(
        self, name: str, aggregate: DataFrame, key: Sequence[str]
    ) -> DataFrame:
        """Upsert a streaming aggregate's changed rows on each micro-batch and return the table.

        Intended for small state, such as one row per hour or commune. Every state partition
        writes files on every micro-batch, so the partition count is capped.
        """
        table = self.table(name, aggregate.schema, key)

        def upsert(updates: DataFrame, batch_id: int) -> None:
            if batch_id in table.versions():
                # Already committed, but the aggregation state only advances if rows are consumed.
                updates.write.format("noop").mode("append").save()
            else:
                table.commit(updates, batch_id)

        writer = aggregate.writeStream.outputMode("update").foreachBatch(upsert)
        n_partitions = min(
            self.spark.sparkContext.defaultParallelism, _MAX_STATE_PARTITIONS
        )
        for _ in self._after_each_delivery():
            with at_most(self.spark, "spark.sql.shuffle.partitions", n_partitions):
                query = self._start(writer)
            _await_termination(query)
        return table.read()

    def append(
        self, name: str, stream: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write every row exactly once through Spark's file sink; read all rows written so far."""
        path = f"{self.folder}/{name}"
        writer = stream.writeStream.format("parquet").option("path", path)
        for _ in self._after_each_delivery():
            _await_termination(self._start(writer.partitionBy(*partition_by)))
        return self.spark.read.schema(stream.schema).parquet(path)

    def _plan(
        self,
        batch_df: DataFrame,
        previous_plan: dict,
        seq_col: str,
        rising_within: Sequence[str] | None,
    ) -> dict:
        """Plan a micro-batch's increment IDs and high-water marks, saved for consistent retries."""
        first_id = previous_plan.get("end", 0)
        high_water_marks = previous_plan.get("marks", {})
        n_increments = -(-batch_df.count() // self.limit) if self.limit else 1
        if rising_within is not None:
            partitions = batch_df.groupBy(concat_ws("/", *rising_within))
            for partition, min_seq, max_seq in partitions.agg(
                F.min(seq_col), F.max(seq_col)
            ).collect():
                if (
                    partition in high_water_marks
                    and min_seq <= high_water_marks[partition]
                    and not self.any_order
                ):
                    raise DataQualityError(
                        f"{seq_col} {min_seq} arrived after {high_water_marks[partition]}"
                    )
                high_water_marks[partition] = max(
                    max_seq, high_water_marks.get(partition, max_seq)
                )
        return {
            "first": first_id,
            "end": first_id + n_increments,
            "limit": self.limit,
            "marks": high_water_marks,
        }

    def _after_each_delivery(self) -> Iterator[None]:
        for deliver in self.deliveries:
            deliver()
            yield
        if not self.deliveries:
            yield

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        trigger_options = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        checkpoint_path = f"{self.folder}/checkpoint"
        return (
            writer.option("checkpointLocation", checkpoint_path)
            .trigger(**trigger_options)
            .start()
        )


def _dispatch_increments(
    batch_df: DataFrame, plan: dict, order_cols: Sequence[str], handler: BatchHandler
) -> None:
    increment_ids = range(plan["first"], plan["end"])
    if len(increment_ids) == 1:
        handler(batch_df, increment_ids[0])
    elif increment_ids:
        with materialized(
            with_slice_number(batch_df, order_cols, plan["limit"])
        ) as sliced:
            for slice_no, increment_id in enumerate(increment_ids):
                handler(
                    sliced.filter(col("slice_no") == slice_no).drop("slice_no"),
                    increment_id,
                )


def _await_termination(query: StreamingQuery) -> None:
    try:
        query.awaitTermination()
    finally:
        query.stop()
