"""Column expressions reused across jobs (parsing, hashing, vector math).

Everything here returns a ``pyspark.sql.Column`` built from Spark's built-in
functions, so it runs inside whole-stage code generation with no Python in
the task.
"""
