"""Consumer-credit underwriting and portfolio analytics on Spark DataFrames.

Subpackages:

* ``sources``   - declared table schemas, typed readers and table stores.
* ``functions`` - column-level helpers: exact rounding, keyed random draws,
  label normalisation, size-checked joins.
* ``operators`` - DataFrame-to-DataFrame operators: underwriting, risk,
  delinquency, fraud, transaction reports, integrity checks, generators and
  learned scores.
* ``plans``     - runnable jobs of ``(spark, root)`` that read the portfolio
  tables under ``root``, run operators and store results.
* ``streaming`` - Structured Streaming jobs over the card transaction feed.
"""

__version__ = "0.1.0"
