"""Named jobs. Each takes ``(spark, tables_dir)``, where ``tables_dir`` holds the input tables as
``<name>.parquet``, and returns a DataFrame (jobs that write tables also write them)."""
