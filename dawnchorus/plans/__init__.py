"""Batch jobs. Each takes ``(spark, input_dir)`` and returns its result as a DataFrame.

``input_dir`` is any input supported by ``sources.tables``. Jobs that write also take ``output_dir``
and publish their tables there as one release; without it they write to scratch space.
"""
