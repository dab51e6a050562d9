"""Entry points with the signature ``(spark, folder)`` that run each job, operator and report on an archive.

Jobs run end to end on files and stores restored from the archive into scratch directories, and the query
returns the stored output. For deterministic results, the ``..._SQL`` constant next to the query holds the
equivalent DuckDB SQL over the same tables for the default run date, and the tests compare the two.
"""
