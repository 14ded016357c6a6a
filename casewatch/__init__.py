"""casewatch: disease case-report surveillance on Spark.

The library turns raw case, laboratory and contact feeds into cleaned tables,
an analytical dataset with one row per case, and the weekly counts, rates,
contact-tracing measures, outbreak alerts and descriptive statistics that a
surveillance program reports. Every operator is a lazy ``DataFrame -> DataFrame``
function; the jobs in ``casewatch.plans`` read a folder of tables and compose them.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
