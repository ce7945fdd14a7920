"""The jobs: DataFrame in, DataFrame out, with ``*_job(spark, data_dir)`` wrappers."""
