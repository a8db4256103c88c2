"""Predefined queries and jobs over a data folder. Each is a function of `(spark, data_dir)`.

Queries that write output use a new folder under `spark.checkpoint.dir` for each run; the jobs in `rationcast.plans`
and `rationcast.streaming` write to a caller-supplied path. Each module has a companion `<module>_sql` with
reference implementations in plain DuckDB SQL, which the tests compare against.
"""
