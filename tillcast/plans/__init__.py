"""Batch jobs: each reads its inputs, applies operators, writes any outputs and returns its result.

Every job is called as ``job(spark, source, ...)``. ``source`` is the input folder, or a mapping from input names to
paths. Jobs that write data also take an ``output`` folder, which defaults to a scratch folder that exists for the
lifetime of the application. A ``.sql`` file next to a job contains the equivalent SQL query, used by the tests.
"""
