"""Named queries over a folder of warehouse tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that run a job write its output to a
scratch folder that exists for the lifetime of the application; call the job directly to keep its output.

Queries that can be expressed in plain SQL have a reference implementation named ``<NAME>_SQL``, in the DuckDB
dialect. It is written for clarity rather than scale, and the tests validate the query's result against it.
"""
