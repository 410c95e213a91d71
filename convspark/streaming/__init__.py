"""Structured Streaming jobs over the click log.

Every stream writes through ``foreachBatch`` into a store whose tables are
versioned by micro-batch epoch and made visible by a commit marker written
last. A replayed epoch overwrites only its own folders, so replays after a
failure are idempotent, and the stored click table itself is the
deduplication state: a re-sent copy is recognised by an anti-join against the
stored clicks of the same day (partition-pruned), however late it arrives.
"""
