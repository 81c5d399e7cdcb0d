"""Short-term rental warehouse on Spark.

Reads daily listing and review feeds, checks their quality, cleans them,
keeps a star schema with slowly changing dimensions and daily snapshot
facts, and reports on pricing, hosts and markets. Every job is a
composition of DataFrame operations, so Catalyst plans it and the work
spreads over the cluster.
"""

import sys

from pyspark import cloudpickle

from rental_warehouse.config import DEFAULT_CONFIG, WarehouseConfig

# The few functions that run inside Python tasks (CSV splitting, model and
# stream helpers) are shipped with the task, so executors need no install of
# this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["WarehouseConfig", "DEFAULT_CONFIG"]
