"""Ready-to-run jobs: each reads the hub's tables from a folder and returns
the job's result as a DataFrame.  Signature: ``job(spark, data_dir)``."""
