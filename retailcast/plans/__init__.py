"""End-to-end jobs.  Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the raw extracts as ``<name>.parquet``.  Jobs that
write tables put them below the session's shared folder (see
``retailcast.session.dataset_dir``).
"""
