"""cohortline: a Spark-native engine for daily audience-profile extracts.

From versioned attribute scores and brand votes it selects each day's updated
profiles, resolves them to external customer keys, takes point-in-time
snapshots and pivots them into a wide, fixed-layout extract. The extract is
coded, cut into shards, described by a manifest and encrypted for delivery.
Users are labelled with their most likely demographics and their interests,
and those labels are merged into versioned current-state tables.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's own
primitives; jobs in :mod:`cohortline.plans` read tables and write results.
"""

from cohortline.config import RunConfig

__all__ = ["RunConfig"]
