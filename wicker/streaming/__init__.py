"""Incremental versions of the jobs on Structured Streaming.

Every stream keeps its progress in a checkpoint folder, so a stopped job resumes at the first
unprocessed input. Each micro-batch is reduced to a small delta (partial counts, partial maxima,
the latest write per key, the batch's mutations) and appended to a :class:`BatchLog`, skipping a
batch whose earlier attempt already committed. Reading a result merges the deltas with the same
commutative rule that defines the batch job (sum, max, newest version), so arrival order, batch
sizes and restarts do not change it. Every ``COMPACT_EVERY`` batches the same rule folds the
deltas into a snapshot, so a reader scans one snapshot and the batches after it.
"""
