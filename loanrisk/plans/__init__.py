"""Built-in jobs and reports that run on an input directory.

Each is a function ``(spark, source, ...) -> DataFrame``, where ``source`` is the directory path or
an ``Inputs`` object. Jobs that write files take ``output_dir``, which defaults to a new directory
under ``spark.checkpoint.dir``.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from loanrisk.plans import (
    economy,
    end_to_end,
    expected_loss,
    feeds,
    model_data,
    portfolio,
    preparation,
    projections,
    records,
    training,
    transitions,
    validation,
)

_MODULES = (
    end_to_end,
    preparation,
    records,
    economy,
    portfolio,
    transitions,
    projections,
    model_data,
    training,
    validation,
    expected_loss,
    feeds,
)


def catalog() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs and reports, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "source"]
    }
