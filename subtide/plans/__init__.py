"""End-to-end jobs. Each takes a SparkSession and an input directory, and returns a DataFrame.

``data_dir`` contains one ``<table>.parquet`` per table. Jobs that write data take an ``output``
directory; if it is omitted, they create one under ``spark.checkpoint.dir`` and log its path.

Each module has a companion ``<module>_sql`` with equivalent reference queries in plain DuckDB SQL.
The tests compare job results against those queries.
"""

from datetime import date

# Default ``as_of`` date, fixed so that reruns are reproducible.
# The CLI passes the current date instead.
REPORTING_DATE = date(2026, 1, 15)
