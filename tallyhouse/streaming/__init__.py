"""Structured Streaming jobs that update tables incrementally as source files arrive.

Each job takes the sources, a warehouse ``target`` and a ``TriggerConfig``. By default it processes
the data that has arrived since its last run and returns its table. Late data is never dropped, and
results do not depend on arrival order or micro-batch boundaries.
"""
