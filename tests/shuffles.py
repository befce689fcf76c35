"""Helpers for measuring shuffle write records and generating synthetic sales for shuffle tests."""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from deedflow.sources.scratch import store
from tests.made_up import raw_rows, sale


def generate_sales(spark: SparkSession, count: int) -> DataFrame:
    """Generate and materialize sales on one street, using each transaction ID as the house number."""
    template_df = raw_rows(spark, sale(None))
    id_col = col("id").cast("string")
    sales = spark.range(count).crossJoin(broadcast(template_df))
    return store(
        sales.withColumns({"transaction_id": id_col, "paon": id_col}).drop("id")
    )


def measure_shuffled_rows(spark: SparkSession, action: Callable) -> tuple:
    """Run the action and return its result and the total shuffle write records across its jobs."""
    sc, tag = spark.sparkContext, uuid4().hex
    sc.addJobTag(tag)
    try:
        result = action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    job_ids = jvm_sc.statusTracker().getJobIdsForTag(tag)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    # In a long-running session, skipped stages are quickly evicted from the status store.
    attempts = map(
        jvm_sc.statusStore().lastStageAttempt, filter(tracker.getStageInfo, stage_ids)
    )
    return result, sum(attempt.shuffleWriteRecords() for attempt in attempts)
