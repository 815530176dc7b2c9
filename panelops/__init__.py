"""panelops: Spark jobs for loading, reconciling and monitoring dated market data.

The package is a set of plain functions from DataFrames to DataFrames:

* ``functions``  column expressions that normalise labels, dates, codes and run parameters;
* ``sources``    scans and sinks (day scans, staged day files, idempotent day loads, upserts);
* ``operators``  calendar logic, table health, reconciliation, bars, feeds, run analytics, lineage;
* ``plans``      end-to-end jobs that read a folder of tables and return one result DataFrame;
* ``streaming``  Structured Streaming versions of the live feeds (liveness, run state, logs, counts).

Every operator takes whole date ranges and all entities at once; only configuration
scalars and one-row verdicts are ever brought back to the Spark driver.
"""

__version__ = "0.1.0"
