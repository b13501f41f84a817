"""Registry of the jobs that can be run by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from martspark.plans.monitoring import reports as monitoring
from martspark.plans.people import (
    activity,
    erasure,
    mart_tests,
    posts,
    privacy,
    profiles,
    users,
)
from martspark.plans.people import extract as people_api
from martspark.plans.retail import (
    access,
    customers,
    exchange,
    normalized,
    operational,
    quality,
    reports,
    stars,
)
from martspark.plans.shop import extract as order_api
from martspark.plans.shop import jobs as shop
from martspark.plans.shop import withdrawals
from martspark.plans.trips import corrections, fares, layers, layout, screening, zones
from martspark.plans.upkeep import tables
from martspark.plans.weather import countries, daily, positions
from martspark.plans.weather import extract as weather_api
from martspark.streaming import jobs as streams

Job = Callable[..., DataFrame]

DOMAINS: dict[str, list[ModuleType]] = {
    "shop": [shop, order_api, withdrawals, streams],
    "retail": [
        stars,
        normalized,
        operational,
        customers,
        reports,
        quality,
        exchange,
        access,
    ],
    "people": [
        users,
        profiles,
        posts,
        activity,
        mart_tests,
        people_api,
        privacy,
        erasure,
    ],
    "weather": [countries, daily, positions, weather_api],
    "trips": [layers, zones, fares, screening, layout, corrections],
    "monitoring": [monitoring],
    "upkeep": [tables],
}

_JOB_SIGNATURES = (["spark", "data_dir"], ["spark", "warehouse_dir"])


def get_domain_jobs(domain: str) -> dict[str, Job]:
    """Return a domain's jobs in definition order: its public functions that take a session and a directory.

    Functions named ``read_*`` share that signature but are excluded, since they only read an input.
    """
    return {
        name: function
        for module in DOMAINS[domain]
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith(("_", "read_"))
        and list(inspect.signature(function).parameters)[:2] in _JOB_SIGNATURES
    }


def get_all_jobs() -> dict[str, Job]:
    return {
        name: job for domain in DOMAINS for name, job in get_domain_jobs(domain).items()
    }
