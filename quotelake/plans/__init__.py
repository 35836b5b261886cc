"""Batch jobs and reports, grouped by dataset.

Each is exposed as a DataFrame transformation with its thresholds as parameters, and as a query
taking `(spark, data_dir)` that runs it on a directory of tables. A `.sql` file named after the query
specifies the same result in plain SQL; see `quotelake.specs`.
"""
