"""Monitoring newly arrived batch files as a Structured Streaming job.

The stream source is a folder of file-arrival records (the ``batch_files``
schema): each new Parquet file in it announces one or more delivered files.
Per micro-batch:

1. the new files' rows are compared with the stored current rows, which tells the
   months they touch: their own, and those that an application leaves because a new file
   re-delivered it (a late or re-delivered file therefore revises its month);
2. those months alone are monitored again;
3. rows, score counts and the seven result tables are published together under the
   batch's number, so a batch counts once however often it is replayed, and readers see
   the history before it or after it;
4. rows of rejected or monthless files are quarantined.

No watermark is needed. Progress lives in the streaming checkpoint, so a restart resumes
after the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from riskmon.plans import history
from riskmon.plans.inputs import MonitorInputs
from riskmon.plans.monitor import monitor
from riskmon.session import checkpointed, new_run_dir
from riskmon.sources.published import PublishedTables
from riskmon.sources.stored import StoredApplications
from riskmon.sources.tables import SCHEMAS, LoanTables, struct_type, typed


def take_in_files(spark: SparkSession, files: DataFrame, data_root: str, history_dir: str, key: str | None = None) -> list[str]:
    """Bring the stored history up to date with newly delivered files; returns the months that changed.

    ``files`` has the ``batch_files`` columns; their rows are in the loan table. With a
    ``key`` that was taken in before, nothing happens.
    """
    tables = PublishedTables(spark, history_dir)
    if key is not None and tables.run_of(key) is not None:
        return []
    store = StoredApplications(tables)
    data = LoanTables(spark, data_root)
    update = store.add_files(data.loans, files, data.scores)
    tables.write(update.quarantined, "quarantine", update.run, by_month=False)
    if update.months:
        inputs = MonitorInputs(spark, data_root, current_rows=update.current, work_dir=new_run_dir(spark, "inputs"))
        results = monitor(inputs, keep=checkpointed, score_counts=update.score_counts)
        history.write_tables(results.tables(), tables, update.run)
    store.publish(update, key)
    return update.months


def start_monitor_stream(
    spark: SparkSession,
    arrivals_dir: str,
    data_root: str,
    history_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream over ``arrivals_dir``; with ``available_now`` it stops once caught up."""
    source = (
        spark.readStream.schema(struct_type("batch_files"))
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(arrivals_dir)
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        take_in_files(spark, typed(batch, SCHEMAS["batch_files"]), data_root, history_dir, f"batch {batch_id}")

    writer = source.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_until_caught_up(spark: SparkSession, arrivals_dir: str, data_root: str, run_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Process every arrival present now, then return the stored alert summary."""
    query = start_monitor_stream(spark, arrivals_dir, data_root, f"{run_dir}/history", f"{run_dir}/checkpoint", files_per_batch)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return history.read_table(spark, f"{run_dir}/history", "alert_summary")
