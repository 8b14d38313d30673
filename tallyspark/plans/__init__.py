"""The named jobs.  Each is a function of (spark, data_dir) returning a DataFrame.

``data_dir`` is a folder holding the input tables as ``<name>.parquet``.
Jobs that must persist a table write it below the session's checkpoint
folder (see ``tallyspark.session``) and return the table read back.
"""
