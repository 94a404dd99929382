"""Structured Streaming jobs that keep warehouse tables up to date.

These jobs do not use watermarks: purchases and corrections are applied however late they arrive,
and the final tables are independent of arrival order and micro-batch boundaries.

State that never expires is stored in warehouse tables rather than Spark's state store. This lets it
commit atomically with the results and keeps adaptive query execution, which Spark disables for
stateful queries, available to split hot keys. Tables are clustered by their lookup key, so each
micro-batch skips pages and row groups that contain none of its keys.
"""
