"""Streaming jobs that update tables as files arrive in the source folder.

Each takes ``spark``, ``source`` and ``warehouse`` like a batch job, and two more arguments:

``files_per_batch``
    Maximum number of source files per micro-batch.
``interval``
    Trigger interval, such as ``"1 minute"``; if set, the job runs until stopped. By default, a job
    processes all available files, stops, and returns its output table.

Checkpoints are stored in the warehouse, so a job can stop at any time without losing or duplicating
data. No job uses a watermark, because late rows must be included however late they arrive.
"""
