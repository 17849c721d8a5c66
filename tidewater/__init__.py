"""tidewater: sales ETL and cluster-telemetry analytics as Spark DataFrame jobs.

Sub-packages:

* ``sources``   - readers and writers (CSV landing folders, Parquet tables,
                  landed telemetry polls, Spark event logs, object-store set-up).
* ``functions`` - reusable column expressions and DataFrame helpers
                  (byte labels, JSON schemas, distributed ordering helpers).
* ``operators`` - DataFrame -> DataFrame operators (cleaning, rollups,
                  snapshots, change detection, metrics, run history).
* ``plans``     - end-to-end batch jobs that read tables, apply operators and
                  publish results.
* ``streaming`` - Structured Streaming versions of the jobs.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
