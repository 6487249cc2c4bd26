"""Streaming jobs that incrementally update stored tables from transaction and loan files.

Each job takes ``(spark, source, target, pace)``, processes the available files and returns the
stored table. The target folder holds the output in ``table`` and the checkpoint in ``progress``;
rerun with the same target to resume. No job uses a watermark, because late data is always accepted.
"""
