"""Structured Streaming versions of the incremental jobs.

Each job reads delivery rows as a file stream, applies every micro-batch with
``foreachBatch`` to a stored table whose versions are numbered by batch id
(so a batch replayed after a restart is skipped), and keeps its progress in a
checkpoint folder. ``trigger(availableNow=True)`` processes what has arrived
and stops; a long-running deployment uses a processing-time trigger instead.
"""
