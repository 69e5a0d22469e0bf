"""barlake: a PySpark data lake for market data bars."""

import sys

from pyspark import cloudpickle

from barlake.lake import Lake
from barlake.operators.features import Feature
from barlake.plans.ingest import add_source, refresh_sources, update_source
from barlake.plans.sync import sync_lake
from barlake.sources.landing import Landing

__all__ = [
    "Feature",
    "Lake",
    "Landing",
    "add_source",
    "refresh_sources",
    "sync_lake",
    "update_source",
]

# Pickle the helpers that run in Python workers by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
