"""Blade-erosion and fatigue analytics for wind fleets, on Spark.

The library turns SCADA telemetry, blade inspection reports and the asset register into a
point-in-time snapshot of the exposure every turbine had taken before each inspection, then
profiles that snapshot and fits a boosted-tree model of damage severity.

Layout:

* ``sources``   declared schemas, table readers and writers (Parquet, CSV, JDBC)
* ``functions`` column expressions: physics of the rotor and air, severity classes, hashing
* ``operators`` reusable DataFrame -> DataFrame steps: cleaning, defects, assets,
                point-in-time accumulation, profiling, data quality
* ``plans``     the composed jobs, one function per published table
* ``streaming`` Structured Streaming versions of the ingest and refresh jobs
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
