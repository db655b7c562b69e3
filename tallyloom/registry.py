"""Registry of all queries and jobs exported by the domain packages, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyloom import streaming
from tallyloom.plans import (
    catalog,
    churn,
    enrichment,
    funnels,
    learners,
    members,
    savings,
    sites,
    survival,
    votes,
)

DOMAIN_MODULES = (
    churn,
    survival,
    funnels,
    savings,
    votes,
    sites,
    catalog,
    enrichment,
    members,
    learners,
    streaming,
)
JOB_PREFIX = "run_"

_EXPORTS = {
    name: getattr(module, name) for module in DOMAIN_MODULES for name in module.__all__
}

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: query for name, query in _EXPORTS.items() if not name.startswith(JOB_PREFIX)
}
# Each job is registered under the name of its underlying query.
JOBS: dict[str, Callable[..., dict | None]] = {
    name.removeprefix(JOB_PREFIX): job
    for name, job in _EXPORTS.items()
    if name.startswith(JOB_PREFIX)
}
