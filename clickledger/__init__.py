"""Marketing attribution and campaign reporting on Apache Spark.

The library turns raw site visits (``sessions``), CRM leads (``leads``,
``lead_changes``) and daily ad-platform spend exports (``vk_ads``, ``ya_ads``)
into last-paid-click attribution, a daily campaign performance mart and the
dashboard reports built on it.  Every operator is a function from DataFrames to
a DataFrame built from Spark's own functions, so Catalyst plans, prunes and
pushes down the whole job.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
