"""keyline: keyed-telemetry analytics on Spark.

Plain ``DataFrame -> DataFrame`` functions that parse message feeds, route and
window readings, compute ordered per-key state (running counts, alarms,
bounded history) and shape payloads for message, key-value, document and
relational stores.  Every function works on batch tables; the ``streaming``
package runs the stateful ones continuously with checkpointed state.
"""

__all__ = ["session"]
