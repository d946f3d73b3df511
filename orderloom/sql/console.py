"""Read-only Spark SQL for analysts.

Spark has no read-only connection, and ``spark.sql`` executes commands eagerly, so each statement
must pass three checks first:

1. The text is a single statement that begins with SELECT, WITH, DESCRIBE or SHOW.
2. Spark's parser accepts it as a query, which rules out ``WITH ... INSERT``. DESCRIBE and SHOW
   only read metadata, and may only reference warehouse tables.
3. The analysed plan reads only warehouse tables and uses only built-in operators.

Statements run in an isolated session with direct file queries disabled and with functions that
access the JVM or file system removed. These checks do not replace read-only storage permissions.
"""

import json
import re
import threading
from collections.abc import Iterator, Sequence
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from orderloom.sources.schema import DAILY_KPI_VIEW, QUERYABLE_TABLES, Table
from orderloom.sources.warehouse import Warehouse

QUERY_KEYWORDS = ("SELECT", "WITH")
CATALOG_KEYWORDS = ("DESCRIBE", "SHOW")

# Built-in functions that call JVM methods or accept a file path as an option.
BLOCKED_FUNCTIONS = (
    "java_method",
    "reflect",
    "try_reflect",
    "from_avro",
    "schema_of_avro",
    "to_avro",
    "from_protobuf",
    "to_protobuf",
    "from_xml",
    "schema_of_xml",
)

_CATALYST_NODE_PREFIX = "org.apache.spark.sql.catalyst."
_FILE_SCAN_NODE = "org.apache.spark.sql.execution.datasources.LogicalRelation"
_BLOCKED_NODES = (
    "ScriptTransformation",
    "CallMethodViaReflection",
    "TryReflect",
    "UDF",
    "UDTF",
)
_BLOCKED_COMMANDS = ("ShowTablesExtended", "DescribeNamespace")
_DYNAMIC_IDENTIFIER_NODE = "PlanWithUnresolvedIdentifier"
_WAREHOUSE_TABLE_NAMES = {DAILY_KPI_VIEW, *(table.name for table in QUERYABLE_TABLES)}


class StatementRefused(ValueError):
    """The text is not a single SELECT, WITH, DESCRIBE or SHOW statement."""


class StatementBlocked(PermissionError):
    """The statement would access resources outside the warehouse."""


def validate_statement(sql: str | None) -> str:
    """Strip surrounding whitespace and trailing semicolons, and check the SQL looks read-only."""
    statement = (sql or "").strip().rstrip(";")
    if ";" in statement:
        raise StatementRefused(
            "Send one statement at a time, with no semicolon inside it."
        )
    if _first_keyword(statement) not in QUERY_KEYWORDS + CATALOG_KEYWORDS:
        raise StatementRefused(
            "A statement has to begin with SELECT, WITH, DESCRIBE or SHOW."
        )
    return statement


def is_query(sql: str | None) -> bool:
    """Return whether a valid statement queries data rather than metadata."""
    return _first_keyword(validate_statement(sql)) in QUERY_KEYWORDS


class SqlConsole:
    """Runs SQL against the latest state of a warehouse, including writes from other sessions."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self._session = _restricted_session(warehouse.spark)
        self._editions: dict[Table, str] = dict.fromkeys(QUERYABLE_TABLES, "")
        self._renewing = threading.Lock()

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> "SqlConsole":
        """Open a console on the warehouse at ``location`` without rebuilding any tables."""
        return cls(Warehouse(spark, location))

    def run(self, sql: str | None, parameters: Sequence[Any] = ()) -> DataFrame:
        """Run one read-only statement, binding ``parameters`` to its ``?`` placeholders.

        Raises ``StatementRefused``, ``StatementBlocked``, or Spark's own error for invalid SQL.
        """
        statement = validate_statement(sql)
        self._renew_names()
        parser = self._session._jsparkSession.sessionState().sqlParser()
        if not is_query(statement):
            return self._describe(statement, parser.parsePlan(statement))
        parser.parseQuery(statement)
        result = self._session.sql(statement, args=list(parameters) or None)
        _check_plan(result)
        return result

    def _renew_names(self) -> None:
        revisions = {
            table: self.warehouse.edition_of(table) for table in QUERYABLE_TABLES
        }
        with self._renewing:
            if changed := [
                table
                for table in revisions
                if revisions[table] != self._editions[table]
            ]:
                Warehouse(self._session, self.warehouse.location).publish(changed)
                self._editions = revisions

    def _describe(self, statement: str, parsed_plan: JavaObject) -> DataFrame:
        """Run DESCRIBE or SHOW without exposing objects stored outside the warehouse."""
        command = parsed_plan.nodeName()
        if command == "DescribeQueryCommand":
            self.run(parsed_plan.queryText())
        leaves = parsed_plan.collectLeaves()
        for leaf in map(leaves.apply, range(leaves.size())):
            if (
                command in _BLOCKED_COMMANDS
                or leaf.nodeName() == _DYNAMIC_IDENTIFIER_NODE
            ):
                raise StatementBlocked(
                    "Only warehouse tables can be described, and by plain name."
                )
            if leaf.nodeName().startswith(("UnresolvedTable", "UnresolvedView")):
                name = leaf.multipartIdentifier().mkString(".")
                if name.lower() not in _WAREHOUSE_TABLE_NAMES:
                    raise StatementBlocked(f"{name} is not a warehouse table.")
                self.run(f"SELECT * FROM {name}")
        result = self._session.sql(statement)
        if command in ("ShowTables", "ShowViews"):
            return result.filter("isTemporary AND namespace = ''")
        return result


def _first_keyword(statement: str) -> str:
    return re.match(r"\w*", statement).group().upper()


def _restricted_session(spark: SparkSession) -> SparkSession:
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if key.startswith("spark.sql.") and session.conf.isModifiable(key):
            session.conf.set(key, value)
    session.conf.set("spark.sql.runSQLOnFiles", False)
    # Variable substitution would expose environment variables through ${env:NAME}.
    session.conf.set("spark.sql.variable.substitute", False)
    state = session._jsparkSession.sessionState()
    for name in BLOCKED_FUNCTIONS:
        state.functionRegistry().dropFunction(
            state.sqlParser().parseFunctionIdentifier(name)
        )
    return session


def _check_plan(df: DataFrame) -> None:
    plan = json.loads(df._jdf.queryExecution().analyzed().toJSON())
    for node in _iter_json_objects(plan):
        # Warehouse tables are published as temporary views, which have no database.
        if "table" in node and "database" in node:
            raise StatementBlocked(
                f"{node['database']}.{node['table']} is not a warehouse table."
            )
        node_class = node.get("class", _CATALYST_NODE_PREFIX)
        is_built_in = (
            node_class.startswith(_CATALYST_NODE_PREFIX)
            or node_class == _FILE_SCAN_NODE
        )
        if not is_built_in or node_class.endswith(_BLOCKED_NODES):
            raise StatementBlocked(
                f"{node_class.rpartition('.')[2]} reaches outside the warehouse."
            )


def _iter_json_objects(document: Any) -> Iterator[dict]:
    """Yield every object in a JSON document, at any depth."""
    stack = [document]
    while stack:
        value = stack.pop()
        if isinstance(value, dict):
            yield value
            stack.extend(value.values())
        elif isinstance(value, list):
            stack.extend(value)
