"""fleetlake: Spark-native analytics for fleets of connected sensor, camera and microphone devices.

The library is a set of ``DataFrame -> DataFrame`` operators (``fleetlake.operators``), readers
with explicit schemas (``fleetlake.sources``), column expressions and per-batch numeric helpers
(``fleetlake.functions``), whole jobs that chain them over landed tables (``fleetlake.plans``),
and Structured Streaming jobs (``fleetlake.streaming``).
"""

__version__ = "0.1.0"
