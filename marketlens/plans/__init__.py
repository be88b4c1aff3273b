"""Ready-to-run jobs over a folder of source tables.

Each job takes a ``SparkSession`` and the folder holding the source tables
(one ``<table>.parquet`` dataset per table) and returns a lazy DataFrame, or
writes its tables and returns a small report.  Where a job's result can be
stated in SQL, a ``.sql`` file of the same name beside this module states it
over the source tables, and the tests compare the two.
"""
