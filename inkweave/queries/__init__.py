"""Named queries over a data folder containing the tables defined in `inkweave.sources.tables`.

Each is a function `(spark, data_dir) -> DataFrame`; run one with `python -m inkweave query NAME`.
Intermediate output is written to a unique path in the cluster's shared folder. Each module has a
companion module of equivalent DuckDB SQL, which the tests use as a reference implementation.
"""
