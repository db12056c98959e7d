"""End-to-end jobs over a folder of Parquet tables.

Each public function takes ``(spark, folder)`` and returns the job's result
DataFrame; the folder holds one ``<table>.parquet`` per input table.  Where a
job's result can be stated in plain SQL, the module also carries that SQL as a
constant so tests can compare the Spark plan with an independent engine.
"""
