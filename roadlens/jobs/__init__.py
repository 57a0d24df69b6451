"""Entry points that take ``(spark, tables_dir)``: they read the standard
tables from ``tables_dir`` (one ``<name>.parquet`` each), run a pipeline over
them and return the result as a DataFrame. Anything a job writes goes to a
fresh folder under the cluster's shared ``spark.checkpoint.dir``."""
