"""Every job by name. A job takes a session and the sources and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from offblock.features import jobs as features
from offblock.incremental import jobs as incremental
from offblock.models import jobs as models
from offblock.plans import jobs as plans
from offblock.prepare import jobs as prepare
from offblock.reports import jobs as reports
from offblock.streaming import jobs as streaming

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (plans, prepare, reports, features, models, incremental, streaming)
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
