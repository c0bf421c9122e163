"""keyflow: enrich keyed event streams from changing lookup tables and keep live aggregates.

The library is a set of DataFrame-to-DataFrame operators plus the jobs composed from them:

* ``sources``   -- reading the click stream, the region changelog and raw topic dumps with
  declared schemas, and replaying a table as an ordered stream of micro-batches.
* ``functions`` -- column expressions: binary record codecs, validation rules, JSON snapshots.
* ``operators`` -- point-in-time (as-of) joins, upsert-table reduction, running totals and
  key-range splitting for hot keys.
* ``plans``     -- batch jobs (backfills, reports, incremental upserts).
* ``streaming`` -- Structured Streaming jobs with checkpointed keyed state and named views.
"""

__all__ = ["functions", "operators", "plans", "session", "sources", "streaming"]
