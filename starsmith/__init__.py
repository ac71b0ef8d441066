"""Load, audit and analyse a star-schema sales warehouse with PySpark.

This package exports load configuration and the source and warehouse entry points. Jobs are in the subpackages.
"""

from starsmith.plans.calendars import Calendar
from starsmith.runtime.steps import Retry
from starsmith.sources.jdbc import Database
from starsmith.sources.locations import open_sources, open_warehouse

__version__ = "0.1.0"

__all__ = [
    "Calendar",
    "Database",
    "Retry",
    "open_sources",
    "open_warehouse",
]
