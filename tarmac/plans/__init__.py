"""Flight-operations jobs composed from the generic operators.

Only this package knows the flight columns.  ``schema`` declares the records,
``tables`` reads a folder of logs, and the other modules build the write side
(validation and patching), the read side (current flights and the turnaround
view), ingestion of serialized messages, incremental maintenance, data-quality
reports and synthetic load.  ``jobs`` wraps each as a ``(spark, folder)`` job.
"""
