"""Jobs and reports for the orders lakehouse, with one module per subject area.

Jobs take their input and output locations as arguments. Functions that take ``(spark, data_dir)``
are ready-to-run queries over the lakehouse root directory and write only to the scratch directory.
Each module has a ``_sql`` counterpart with equivalent DuckDB SQL, used as a reference in tests.
"""
