"""cantera: Spark jobs for a construction-industry prospecting back end.

The package turns the raw tables of a prospecting store (geography, companies,
research missions, findings, evidence, sales signals, model-call costs and a
device change feed) into the reports, data-quality gates, matching results and
change logs the business runs on. Every operator is a function from DataFrames
to a DataFrame, built from Spark's own operators so that Catalyst plans it and
the work scales with the cluster.

Layout:

* ``sources``   -- reading tables, gazetteer CSV files and backup JSON files.
* ``functions`` -- column expressions: name, domain and place keys, money, time.
* ``operators`` -- table-level jobs (coverage, spend, quality gates, matching ...).
* ``plans``     -- named jobs that read a folder of tables and run an operator.
* ``streaming`` -- the continuous device-change merge.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
