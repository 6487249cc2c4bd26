"""The bank's batch jobs and reports.

Each is a function that takes ``(spark, source)``, returns a DataFrame and is listed in its module's
``QUERIES``. ``source`` is any value accepted by :func:`creditforge.sources.bank.open_bank`. Jobs
that write tables also take a ``target`` directory: pass the same one to resume or rerun a job.
It defaults to a new directory under ``spark.checkpoint.dir``.
"""
