"""Registry jobs and reports.

Each subpackage implements its logic as functions that take DataFrames or paths. Its ``queries``
module runs them on a directory of input tables, using the signature ``query(spark, data_dir)``.
"""
