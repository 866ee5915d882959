"""corvid: lazy, distributed batch and streaming analytics on Spark DataFrames.

The library answers questions over six kinds of data -- movie ratings, people
and their friend counts, customer purchases, weather-station readings, a
co-appearance graph and book text -- as Spark plans that Catalyst optimises
and the cluster executes.

Layout:

* ``corvid.sources``   readers and writers (Parquet tables, CSV, text, reports)
* ``corvid.functions`` column expressions (tokenizers, title parsing, rounding)
* ``corvid.operators`` reusable DataFrame -> DataFrame operators
* ``corvid.plans``     the analyses, one function per question
* ``corvid.streaming`` the same analyses kept current over arriving data
* ``corvid.jobs``      file-in, file-out batch jobs with command-line entry points
"""

__version__ = "0.1.0"
