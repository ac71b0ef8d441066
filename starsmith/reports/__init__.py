"""Sales reports. Reports that accept a ``SalesLocation`` can read from a published warehouse or the source tables.

A sale is an order line that qualifies for the fact table, attributed to its order's territory. ``revenue`` is the
exact sum of booked line totals and ``units`` is the sum of quantities. Nulls count as 0 and returns as negative values.
"""
