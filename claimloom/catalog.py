"""Registry of reports that can be run by name. Each report takes a SparkSession and a table source."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Iterable
from datetime import date
from decimal import Decimal, InvalidOperation

from pyspark.sql import DataFrame

from claimloom.errors import InputError
from claimloom.ml import predictions
from claimloom.quality import checks, dashboards, feeds
from claimloom.reports import (
    clinical,
    estimates,
    members,
    operations,
    payments,
    providers,
    rankings,
    spend,
)

_MODULES = (
    *(spend, payments, rankings, members, providers, clinical, estimates, operations),
    *(checks, dashboards, feeds, predictions),
)


def reports() -> dict[str, Callable[..., DataFrame]]:
    """Return all report functions, keyed by name."""
    return {
        name: func
        for module in _MODULES
        for name, func in inspect.getmembers(module, inspect.isfunction)
        if func.__module__ == module.__name__
        and list(inspect.signature(func).parameters)[:2] == ["spark", "source"]
    }


def summary(report: Callable[..., DataFrame]) -> str:
    """Return the first line of a report's docstring as plain text."""
    return inspect.getdoc(report).splitlines()[0].replace("``", "")


def parse_settings(
    report: Callable[..., DataFrame], settings: Iterable[str]
) -> dict[str, object]:
    """Parse ``name=value`` strings into report keyword arguments, converting each to the type of its default."""
    defaults = {
        name: param.default
        for name, param in list(inspect.signature(report).parameters.items())[2:]
    }
    parsers = {int: int, float: float, Decimal: Decimal, date: date.fromisoformat}
    kwargs = {}
    for setting in settings:
        name, _, raw_value = setting.partition("=")
        try:
            kwargs[name] = parsers.get(type(defaults[name]), str)(raw_value)
        except (KeyError, ValueError, InvalidOperation):
            supported = (
                ", ".join(f"{key}={default}" for key, default in defaults.items())
                or "no settings"
            )
            raise InputError(
                f"Cannot set {setting}: {report.__name__} takes {supported}"
            ) from None
    return kwargs
