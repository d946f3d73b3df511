"""Run a table of submitted SQL statements, isolating failures per statement.

Submissions have ``statement_id`` and ``sql_text`` columns. They are fetched in batches because SQL
can only be submitted from the driver; each statement then runs as a distributed query.
"""

from collections.abc import Callable
from functools import partial
from itertools import islice
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.runtime import run_concurrently, create_literal_df, create_scratch_dir
from orderloom.sources import files
from orderloom.sql.console import (
    SqlConsole,
    StatementBlocked,
    StatementRefused,
    is_query,
)

STATEMENT_BATCH_SIZE = 256

_OUTCOME_SCHEMA = "statement_id long, status string, row_count long, message string"
_RESULT_SCHEMA = "statement_id long, result_row string"


def statement_outcomes(console: SqlConsole, submissions: DataFrame) -> DataFrame:
    """Return each statement's status: 'ok' with a query's row count, or 'refused'/'error' and why."""

    def count_rows(_: int, sql: str, result: DataFrame) -> int | None:
        # A plain count would prune the select list and hide any errors raised by evaluating it.
        row_length = F.length(F.struct("*").cast("string"))
        return (
            result.agg(F.count("*"), F.max(row_length)).first()[0]
            if is_query(sql)
            else None
        )

    return _run_statements(console, submissions, count_rows)


def statement_results(console: SqlConsole, submissions: DataFrame) -> DataFrame:
    """Return each statement's ``status`` and result rows, serialised as JSON to share one schema.

    A statement that is refused, fails or returns no rows yields one row with a null ``result_row``.
    For refusals and failures, ``message`` gives the reason.
    """
    scratch_dir = create_scratch_dir(submissions.sparkSession)

    def write_result(statement_id: int, _: str, result: DataFrame) -> None:
        row_json = F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
        json_df = result.select(F.lit(statement_id).cast("long"), row_json)
        json_df.toDF("statement_id", "result_row").write.parquet(
            files.join(scratch_dir, uuid4().hex)
        )

    outcomes = _run_statements(console, submissions, write_result)
    reader = submissions.sparkSession.read.schema(_RESULT_SCHEMA)
    results = reader.parquet(scratch_dir, recursiveFileLookup=True).withColumn(
        "status", F.lit("ok")
    )
    without_results = outcomes.join(
        results.select("statement_id").distinct(), "statement_id", "left_anti"
    )
    combined = results.unionByName(without_results, allowMissingColumns=True)
    return combined.select("statement_id", "status", "result_row", "message")


def _run_statements(
    console: SqlConsole,
    submissions: DataFrame,
    handle_result: Callable[[int, str, DataFrame], int | None],
) -> DataFrame:
    def run_statement(statement_id: int, sql: str | None) -> tuple:
        try:
            return (
                statement_id,
                "ok",
                handle_result(statement_id, sql, console.run(sql)),
                None,
            )
        except StatementRefused as refusal:
            return statement_id, "refused", None, str(refusal)
        except (StatementBlocked, PySparkException, Py4JJavaError) as error:
            return statement_id, "error", None, _error_summary(error)

    spark = submissions.sparkSession
    scratch_dir = create_scratch_dir(spark)
    statements = submissions.select("statement_id", "sql_text").toLocalIterator()
    while batch := list(islice(statements, STATEMENT_BATCH_SIZE)):
        outcomes = run_concurrently(
            spark, *(partial(run_statement, *row) for row in batch)
        )
        create_literal_df(spark, outcomes, _OUTCOME_SCHEMA).coalesce(1).write.mode(
            "append"
        ).parquet(scratch_dir)
    return spark.read.schema(_OUTCOME_SCHEMA).parquet(scratch_dir)


def _error_summary(error: Exception) -> str:
    cause = error.java_exception if isinstance(error, Py4JJavaError) else error
    return str(cause).strip().partition("\n")[0] or type(error).__name__
