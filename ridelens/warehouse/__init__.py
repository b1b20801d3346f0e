"""Batch jobs that write tables: loading, labelling, incremental updates and report publishing.

Each job writes :class:`~ridelens.sources.stored.StoredTable` tables under ``output`` (by default a
new directory inside ``spark.checkpoint.dir``) and returns the stored result. All jobs can be
interrupted at any point and safely rerun.
"""
