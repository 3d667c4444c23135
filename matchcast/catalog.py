"""Registry of all jobs and reports, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from matchcast.plans import (
    baselines,
    boosted_jobs,
    diagnostics,
    evaluation,
    ingestion,
    leagues,
    neural_jobs,
    quality,
    rankings,
    records,
    serving,
    steps,
    strength,
    team_names,
    tournaments,
    training_tables,
    trends,
    upkeep,
    workflows,
)
from matchcast.streaming import networks as network_streams
from matchcast.streaming import rankings as ranking_streams
from matchcast.streaming import results as result_streams
from matchcast.streaming import tips as tip_streams

Job = Callable[..., DataFrame]

JOB_MODULES = (
    boosted_jobs,
    neural_jobs,
    serving,
    workflows,
    tournaments,
    baselines,
    evaluation,
    ingestion,
    upkeep,
    quality,
    team_names,
    records,
    rankings,
    training_tables,
    diagnostics,
    trends,
    strength,
    leagues,
    result_streams,
    ranking_streams,
    network_streams,
    tip_streams,
    steps,
)


def discover_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in `module` that take `spark` and `source` first."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "source"]
    }


JOBS = {
    name: job for module in JOB_MODULES for name, job in discover_jobs(module).items()
}
