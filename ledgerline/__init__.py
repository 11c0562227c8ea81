"""ledgerline: a Spark-native warehouse for company financials.

Landed vendor extracts (daily price bars and income, balance-sheet and
cash-flow statements in long form) are normalised into typed rows,
validated run by run, loaded first-write-wins into stored tables and
reported on with exact decimal arithmetic.

Subpackages:

* ``sources``   - landing tables, raw CSV files, JDBC tables
* ``functions`` - Column-level helpers (dates, amounts, exact ratios, labels)
* ``operators`` - DataFrame -> DataFrame building blocks
* ``plans``     - whole jobs: loading, refresh, marts, reports over a landing folder
* ``streaming`` - incremental, restartable ingest with Structured Streaming
"""

__version__ = "0.1.0"
