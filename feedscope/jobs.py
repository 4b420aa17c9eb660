"""Job registry, keyed by CLI command name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from feedscope.plans.alerts import deliveries, history, polls
from feedscope.plans.etl import adhoc, impressions, logs, slices, users
from feedscope.plans.experiments import (
    aa,
    decisions,
    describe,
    diagnostics,
    readouts,
    significance,
)
from feedscope.plans.impact import campaigns
from feedscope.plans.reports import audience, kpis, notifications
from feedscope.streaming import audience as live_audience
from feedscope.streaming import experiments as live_experiments
from feedscope.streaming import intraday as live_intraday
from feedscope.streaming import slices as live_slices

Job = Callable[..., DataFrame]


def _discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Find public functions defined in `modules` whose only positional parameters are `spark` and `data_dir`."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.getfullargspec(member).args == ["spark", "data_dir"]
    }


AREAS = {
    "reports": _discover_jobs(kpis, audience, notifications),
    "loads": _discover_jobs(slices, logs, users, impressions, adhoc),
    "experiments": _discover_jobs(
        readouts, decisions, aa, describe, significance, diagnostics
    ),
    "alerts": _discover_jobs(polls, history, deliveries),
    "campaigns": _discover_jobs(campaigns),
    "streams": _discover_jobs(
        live_intraday, live_slices, live_audience, live_experiments
    ),
}
JOBS = {name: job for jobs in AREAS.values() for name, job in jobs.items()}
