"""Registry of all queries in the library, keyed by name.

A query takes a SparkSession and a folder of raw tables and returns a DataFrame. Each package
defines its queries in its own `queries` module.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from zonelake.analytics import queries as analytics
from zonelake.dashboard import queries as dashboard
from zonelake.exploitation import queries as exploitation
from zonelake.landing import queries as landing
from zonelake.models import queries as models
from zonelake.plans import queries as plans
from zonelake.scans import queries as scans
from zonelake.sources import queries as sources
from zonelake.streaming import queries as streaming
from zonelake.trusted import queries as trusted

Query = Callable[[SparkSession, str], DataFrame]

_BATCH_JOBS = (sources, landing, trusted, scans, exploitation, plans)
_CONSUMERS = (streaming, dashboard, analytics, models)

QUERIES: dict[str, Query] = {
    name: function
    for module in (*_BATCH_JOBS, *_CONSUMERS)
    for name, function in vars(module).items()
    if inspect.getmodule(function) is module and not name.startswith("_")
}
