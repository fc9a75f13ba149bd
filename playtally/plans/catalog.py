"""Job discovery and lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from playtally.plans.dashboards import jobs as dashboards
from playtally.plans.engagement import jobs as engagement
from playtally.plans.experiments import jobs as experiments
from playtally.plans.gameplay import jobs as gameplay
from playtally.plans.loading import jobs as loading
from playtally.plans.outlook import jobs as outlook
from playtally.plans.revenue import jobs as revenue
from playtally.plans.rollups import jobs as rollups
from playtally.plans.traffic import jobs as traffic

TOPIC_MODULES = (
    loading,
    rollups,
    dashboards,
    engagement,
    revenue,
    traffic,
    experiments,
    gameplay,
    outlook,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the topic modules, keyed by name."""
    return {
        name: member
        for module in TOPIC_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
