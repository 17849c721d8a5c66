"""Structured Streaming jobs.

Every job reads a landing folder as a file stream under an explicit schema
and keeps its progress in a checkpoint folder, so a stopped query resumes
where it left off; sinks are written per micro-batch into a folder named by
the batch id, so a replayed micro-batch overwrites its own output instead of
adding to it.
"""
