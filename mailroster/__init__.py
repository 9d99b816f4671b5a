"""Build mailing audiences from a web shop's tables and keep a mailing group in sync, using Spark."""

import sys

from pyspark import cloudpickle

from mailroster.config import SyncConfig
from mailroster.session import build_session
from mailroster.sources.tables import Shop, read_shop
from mailroster.sources.versioned import OutputFolder

__all__ = ["OutputFolder", "Shop", "SyncConfig", "build_session", "read_shop"]

# Pickle the few functions that run in tasks by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
