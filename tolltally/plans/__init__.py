"""Whole jobs over a data folder.

Each public function takes ``(spark, data_dir)``, reads the input tables of
``data_dir`` (``<data_dir>/<table>.parquet``), performs the job's writes
under a fresh folder inside the session's checkpoint folder, and returns
the job's result as a DataFrame.
"""
