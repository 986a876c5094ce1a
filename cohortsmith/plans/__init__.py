"""End-to-end batch jobs composed from the operators.

Every job takes ``(spark, source)``, where ``source`` is the location of the input tables, and
returns its result as a DataFrame. Jobs that also write tables or reports take ``output`` as the
next argument, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
