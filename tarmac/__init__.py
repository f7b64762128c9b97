"""tarmac: keyed change logs on Spark.

DataFrame functions that validate partial-update orders, fold them into the
current state of each record, turn logs into latest-value tables, keep joined
read views (the aircraft turnaround table) up to date, answer lookups on them,
and compact, sample and generate such data.  Batch and Structured Streaming
forms share the same semantics.

Subpackages:

- ``functions``: column expressions (time conversion, deterministic draws,
  change detection).
- ``operators``: generic change-log operators that take column names as
  parameters (validation, keyed scans, patching, latest-value tables, pairing).
- ``sources``: reading, appending, materializing and conforming logs.
- ``plans``: the flight-operations jobs composed from the operators.
- ``streaming``: the Structured Streaming forms of those jobs.
"""

__version__ = "0.1.0"
