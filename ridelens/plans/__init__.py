"""Jobs that read the operational tables and return a DataFrame.

Every job is called as ``job(spark, source, ...)``; see :class:`ridelens.Tables` for supported
sources. A ``.sql`` file next to a job holds the equivalent SQL query, for reference and testing.
"""
