"""Named queries over a folder of tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. A query that runs a job gives it a new
scratch folder for its output. The ``*_sql`` modules compute the same results in DuckDB SQL, as an
independent reference implementation.
"""
