"""Registry of all plans, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from passerby.plans import (
    audience,
    backfill,
    feed,
    live_figures,
    live_tracking,
    models,
    movement,
    privacy,
    sensors,
    traffic,
    upkeep,
)

_MODULES = (
    live_figures,
    live_tracking,
    backfill,
    feed,
    upkeep,
    privacy,
    traffic,
    audience,
    movement,
    sensors,
    models,
)

PLANS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
