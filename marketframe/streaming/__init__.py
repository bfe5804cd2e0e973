"""Tables maintained by Structured Streaming from files in landing directories.

Results are unaffected by duplicates, arrival order, batch sizes and restarts, and late data is
never dropped. No stream uses Spark's state store. Latest-version tables need no extra state, as
each micro-batch is merged in. Aggregate tables store their deduplicated events in a second table.
"""
