"""tidemark: seasonal anomaly detection for geolocated ocean sensor data on Spark.

The package is organised by role:

* ``sources``   - declared schemas, table readers and writers, document parsers, logs
* ``functions`` - Column-level helpers (rounding, scoring formulas, text rules)
* ``operators`` - DataFrame -> DataFrame building blocks (cleaning, baselines, zones,
                  series, forests, alerts, telemetry, profiles, reports)
* ``plans``     - end-to-end jobs that read a folder of tables and compose operators
* ``streaming`` - Structured Streaming jobs for live readings, alerts and telemetry
"""

__version__ = "0.1.0"
