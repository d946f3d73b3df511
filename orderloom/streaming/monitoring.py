"""Streaming data quality monitoring for incoming deliveries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderloom.functions.dates import utc_date
from orderloom.operators.cleansing import FIELD_RULES, first_failure, parse_records
from orderloom.plans.loads import Batch
from orderloom.sources.schema import ARRIVAL_OUTCOMES
from orderloom.sources.warehouse import Warehouse
from orderloom.streaming.batches import start_batches


def arrival_outcomes(deliveries: DataFrame) -> DataFrame:
    """Count records by UTC arrival date and outcome: the first failed field rule, or 'valid'.

    Records are validated independently, so duplicates are not detected. Accepts both batch and
    streaming DataFrames.
    """
    outcome = F.coalesce(first_failure(FIELD_RULES), F.lit("valid"))
    return (
        parse_records(deliveries)
        .groupBy(
            utc_date(F.col("ingested_at")).alias("arrival_date"),
            outcome.alias("outcome"),
        )
        .agg(F.count("*").alias("records"))
    )


def monitor_deliveries(
    deliveries: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that keeps the ``arrival_outcomes`` table up to date.

    State is at most eight counters per day, so it is never evicted and late records are not dropped.
    """

    def write_counts(counts_df: DataFrame, _: int) -> None:
        warehouse.replace(ARRIVAL_OUTCOMES, counts_df, Batch.new().batch_id)

    return start_batches(
        arrival_outcomes(deliveries), write_counts, checkpoint, interval, "complete"
    )
