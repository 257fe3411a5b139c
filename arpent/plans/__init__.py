"""Job entry points. Each takes a SparkSession and a data directory and returns a DataFrame.

Jobs that write output also take `output_dir`; read their output with `Store(spark, output_dir)`. If it is omitted,
the job writes to a new directory under spark.checkpoint.dir and logs the path.

The `*_sql` modules hold equivalent DuckDB reference queries, which the tests compare with the job results.
"""
