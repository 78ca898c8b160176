"""merchantlake: multi-store commerce analytics on Spark.

Raw commerce feeds (bulk order, customer, refund and catalog exports, inventory
pulls, analytics report envelopes, the webhook event log, subscription provider
records, sync run and API audit logs) are normalized with set-based DataFrame
code, merged into latest-state tables keyed by ``(store_id, gid)``, and turned
into the reports a multi-store operator asks for.

Layout:

``functions``  column-level helpers (ids, money, statuses, time, privacy)
``operators``  reusable DataFrame operators (latest-by-key, top-n, sized broadcast)
``sources``    explicit-schema readers of the raw feeds and writers of lake tables
``plans``      the sync jobs, marts and reports, one function per result
``streaming``  the event-log pipeline on Structured Streaming
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
