"""fabkpi: manufacturing KPIs for simulated plant runs, built on Spark DataFrames.

The library reads the nine run tables (five dimensions, four facts), validates
and prepares them, derives order, step and machine views, and answers the
scenario reports: throughput, lead time, on-time delivery, yield, utilization,
downtime, flow efficiency, work in progress and bottlenecks, for one scenario
or side by side across many.
"""

from fabkpi.sources.tables import Warehouse, read_warehouse

__all__ = ["Warehouse", "read_warehouse"]
