"""lotline: Spark jobs that turn stored marketplace crawls into analytics tables.

The package is organised the way a Spark job is written:

* ``lotline.functions`` -- Column -> Column expressions (brand, year, digits, names, dates).
* ``lotline.sources``   -- declared-schema readers and the table sinks (Parquet, JDBC).
* ``lotline.operators`` -- reusable DataFrame -> DataFrame steps (HTML extraction,
  latest-state selection, upsert, imputation, clustering, sketches).
* ``lotline.plans``     -- the jobs and reports, each a function of (spark, tables_dir, ...).
* ``lotline.streaming`` -- Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
