"""Message relay and archive jobs on Spark DataFrames.

A relay moves opaque messages from one source to one sink, optionally passing
each message through one transformer (for example, setting fields on JSON
objects).  Here every step is a DataFrame-to-DataFrame function, so the same
definition runs on a landing table (backfill) or a Structured Streaming source.

Subpackages:

* ``functions``  column expressions: UTF-8 handling, JSON validation and
  field setting, numeric text keys, UTC time formats, hash keys.
* ``sources``    envelopes from landed Kinesis records, RabbitMQ deliveries,
  WebSocket frames and line files; live capture through client factories.
* ``sinks``      Kinesis, RabbitMQ, WebSocket, line-file and archive sinks
  with per-row delivery outcomes.
* ``operators``  rolling into archive segments, de-duplication, ordering,
  shard checks and reports.
* ``plans``      flows (source -> transform -> sink) with error policies and
  counts; flow settings and their validation.
* ``streaming``  the same operators with state kept across micro-batches.
* ``jobs``       ready-made jobs over a folder of landing tables.
"""

__all__ = ["functions", "sources", "sinks", "operators", "plans", "streaming", "jobs"]
