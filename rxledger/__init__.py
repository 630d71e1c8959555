"""Prescription-claims analytics on Apache Spark.

- ``functions``: column expressions.
- ``operators``: DataFrame transformations and model fitting.
- ``sources``: reading and writing files, tables and saved models.
- ``plans``: batch jobs, which wire sources to operators.
- ``streaming``: streaming versions of the batch jobs.
- ``queries``: an entry point for each job and report, taking a directory of input tables.
"""

__version__ = "0.1.0"
