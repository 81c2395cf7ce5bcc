"""End-to-end jobs.  Each public job is a function of ``(spark, data_dir)`` returning a DataFrame.

``data_dir`` is the folder holding the input tables as ``<name>.parquet``.  Jobs that write
files put them in a fresh folder under the session's checkpoint folder and return what they
read back.
"""
