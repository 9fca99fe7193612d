"""Incremental and streaming maintenance of sale-line tables.

Every writer here is idempotent per batch: a batch's output lands in
partitions keyed by its batch id, replaced as a whole, so re-running a
batch after a failure never double counts.
"""
