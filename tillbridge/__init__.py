"""Spark jobs that synchronize a retailer's back office with its online shop.

``functions`` contains column expressions, ``operators`` contains DataFrame transformations, ``sources`` handles
I/O, ``plans`` and ``streaming`` compose them into batch and streaming jobs, and ``queries`` runs each job or
report over a folder of tables.
"""

from pyspark import cloudpickle

from tillbridge import codes, settings
from tillbridge.operators import components
from tillbridge.sources import database, pages, rest

__version__ = "0.1.0"

# These modules contain all executor-side code. Pickle them by value so executors don't need the package installed.
for _module in (codes, settings, components, database, pages, rest):
    cloudpickle.register_pickle_by_value(_module)
