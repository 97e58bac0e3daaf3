"""fleetlens: Spark analytics for telemetry sent by fleets of peer-to-peer nodes.

Nodes open sessions to a collector and send JSON frames. The collector keeps
two tables, ``node_logs`` (one row per stored payload) and ``peer_connections``
(one row per session, with the node identity learned from its frames). This
package answers questions over those tables with DataFrame plans:

* ``operators``  DataFrame-in, DataFrame-out building blocks per domain
  (nodes, reputation, benchmarks, dashboards, feeds, windows, ingest,
  maintenance).
* ``sources``    explicit table schemas and readers.
* ``functions``  typed accessors for the schemaless JSON payload.
* ``plans``      runnable jobs: read the stored tables from a folder, apply the
  operators with the documented parameters, and return or write the result.
* ``streaming``  Structured Streaming versions of the ingest, feed and
  aggregate jobs.
"""

__all__ = ["session"]
