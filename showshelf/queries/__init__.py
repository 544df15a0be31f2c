"""Job entry points. Each takes ``(spark, data_dir)`` and returns its result as a DataFrame.

``data_dir`` holds the input tables (see ``showshelf.schemas``). Jobs that write data use a scratch
warehouse under ``spark.checkpoint.dir``, which exists for the lifetime of the application. To
persist the output, call the corresponding function in ``showshelf.jobs`` with your own warehouse.
"""
