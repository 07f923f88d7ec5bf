"""Registry of predefined queries and the reference SQL that specifies their expected results.

A query takes a session and a data directory. If its result can be specified exactly, its reference SQL is in the
``sql`` directory next to its module. The SQL is written for DuckDB over the input tables and favors simplicity over
scalability, so that tests can validate the Spark implementation against it.
"""

import inspect
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from marketscope.analysis import queries as analysis_queries
from marketscope.ingest import queries as ingest_queries
from marketscope.plans import queries as job_queries
from marketscope.streaming import queries as stream_queries

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (ingest_queries, analysis_queries, job_queries, stream_queries)

QUERIES: dict[str, Query] = {
    name: function
    for module in _QUERY_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def load_sql_specifications() -> dict[str, str]:
    """Return the reference SQL for each query, keyed by query name.

    A file whose name starts with an underscore defines a shared common table expression (CTE), which is prepended to
    every statement that references it.
    """
    sql_by_name = {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for module in _QUERY_MODULES
        for file in (resources.files(module.__package__) / "sql").iterdir()
    }

    def resolve_ctes(name: str) -> list[str]:
        references = [
            token
            for token in re.findall(r"\b_\w+", sql_by_name[name])
            if token in sql_by_name
        ]
        return list(
            dict.fromkeys(
                cte
                for reference in references
                for cte in (*resolve_ctes(reference), reference)
            )
        )

    def build_statement(name: str) -> str:
        cte_sql = ",\n".join(
            f"{cte} AS (\n{sql_by_name[cte]})" for cte in resolve_ctes(name)
        )
        return (
            f"WITH {cte_sql}\nSELECT * FROM (\n{sql_by_name[name]})"
            if cte_sql
            else sql_by_name[name]
        )

    return {name: build_statement(name) for name in QUERIES if name in sql_by_name}
