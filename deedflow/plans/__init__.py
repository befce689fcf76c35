"""Jobs and reports, organized by subject area.

Each subject area has modules of DataFrame transformations, a `queries` module that runs them on
the Parquet tables in a data directory, and a `sql` directory of DuckDB reference queries for the
tests. Queries that materialize tables write to a new directory under `spark.checkpoint.dir` and
never modify the data directory.
"""

from datetime import datetime

# Default run timestamp for queries, fixed so that results are reproducible.
RUN_TIME = datetime(2027, 1, 1)
AS_OF = RUN_TIME.date()
