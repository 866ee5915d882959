"""The analyses.  Each function takes input DataFrames and returns a lazy
DataFrame; ``corvid.catalog`` binds them to tables.  Where the answer can be
stated in SQL, a ``*_SQL`` constant beside the function states it over the
raw tables, as an independent check of the Spark plan."""
