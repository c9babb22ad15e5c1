"""Structured Streaming jobs over landed files.

Every job keeps its progress in a checkpoint folder, so a restart resumes
where the last run stopped. Each micro-batch writes its output into a new
``epoch=<id>/attempt=<a>`` folder and readers keep one attempt per epoch,
so a micro-batch replayed after a failure never adds rows twice and no
earlier output is ever deleted.
"""
