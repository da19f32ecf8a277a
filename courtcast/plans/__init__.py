"""Jobs and reports that connect operators to input directories and output tables.

A `run_*` function is a scheduled job's entry point and takes explicit directories. A function taking
`(spark, data_dir)` is a predefined query over a data directory; any writes go to a scratch directory. A `*_SQL`
constant is the corresponding query's reference implementation in DuckDB SQL, which the tests compare results against.
"""
