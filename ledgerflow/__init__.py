"""ledgerflow: a PySpark engine for quarterly health-plan expense ledgers.

The package turns raw quarterly accounting ledgers and the registry of plan
operators into typed, validated, partitioned tables, and answers analytical
questions on them. Every step is a plain DataFrame or Column function, so the
pieces compose and Catalyst plans the whole job:

- ``functions``: Column -> Column rules (money text, tax IDs, dates, periods).
- ``operators``: DataFrame -> DataFrame steps (cleaning, dedup, joins,
  aggregates, ranking, constraints, lineage).
- ``sources`` and ``sinks``: the landing tree, delimited text, ZIP archives,
  workbooks, index pages, and table writers.
- ``plans``: the ETL runs and the analyses built from the steps above.
- ``streaming``: Structured Streaming versions of the load and the reports.
"""

__version__ = "0.1.0"
