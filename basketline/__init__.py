"""Inflation indices computed from online retail price quotes with PySpark.

The packages are layered, each building on those listed above it:

* ``functions``: column expressions for dates, prices, labels and index formulas.
* ``sources``: input tables, the CSV landing zone, warehouse tables and shared scratch space.
* ``operators`` and ``models``: DataFrame transformations.
* ``workflows`` and ``streaming``: jobs that keep stored tables up to date.
* ``plans``: predefined queries that take a session and a directory of input tables.
"""
