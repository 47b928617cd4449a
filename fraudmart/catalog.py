"""Query registry. Each query takes a SparkSession and dataset directory and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from fraudmart.analytics import queries as analytics
from fraudmart.fraud import queries as fraud
from fraudmart.models import queries as models
from fraudmart.plans import queries as plans
from fraudmart.quality import queries as quality
from fraudmart.sources import queries as sources
from fraudmart.streaming import queries as streaming

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (sources, plans, fraud, quality, analytics, models, streaming)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and "data_dir" in inspect.signature(function).parameters
}
