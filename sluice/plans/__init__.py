"""Named jobs. Each public function takes ``(spark, root)``, reads the Parquet
tables under ``root`` and returns the job's result as a DataFrame; functions
ending in ``_job`` also perform the job's writes."""
