"""ledgerlens: cleaning, loading and reporting of personal-finance transactions on Spark.

Subpackages: `functions` (column functions), `operators` (DataFrame steps and
reports), `sources` (CSV, JDBC and the Parquet warehouse), `plans` (jobs over
a folder of raw exports), `streaming` (the fact kept current as files arrive).
"""

__version__ = "0.1.0"
