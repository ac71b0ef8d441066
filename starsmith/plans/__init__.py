"""Jobs that load the sales warehouse.

Each job takes ``(spark, source, warehouse)``, where ``source`` and ``warehouse`` are the locations of the order
system's tables and the warehouse. Most jobs return the table they published. If no warehouse is given, the job
performs a dry run into scratch storage.
"""
