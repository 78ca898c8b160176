"""Sync jobs, marts and reports: each public function takes ``(spark, base, ...)``
where ``base`` is the folder holding the raw feeds, and returns a DataFrame."""
