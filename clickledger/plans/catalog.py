"""Job discovery for the command-line interface."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from clickledger import plans


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public ``plans`` functions that take ``spark`` and ``data_dir`` and return a DataFrame, by name."""
    jobs = {
        name: function
        for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
        for name, function in inspect.getmembers(
            import_module(module_info.name), inspect.isfunction
        )
        if function.__module__ == module_info.name
        and not name.startswith("_")
        and _is_job(function)
    }
    return dict(sorted(jobs.items()))


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    return (
        list(signature.parameters)[:2] == ["spark", "data_dir"]
        and signature.return_annotation == "DataFrame"
    )
