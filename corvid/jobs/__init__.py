"""File-in, file-out batch jobs: each reads exports (CSV or text) from given
locations, runs one analysis and writes its result, with the save semantics
the job promises.  ``python -m corvid.jobs --help`` lists them."""
