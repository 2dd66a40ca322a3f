"""Ready-to-run jobs: each function takes (spark, base_dir) and returns a result DataFrame.

`base_dir` is a folder holding the stored tables as `<name>.parquet`.
"""
