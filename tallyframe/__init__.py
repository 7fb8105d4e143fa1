"""tallyframe: sales-pipeline snapshots and shop-floor activity metrics on Spark.

Sub-packages:

* ``functions`` - column expressions and generated calendars;
* ``operators`` - reusable ``DataFrame -> DataFrame`` building blocks;
* ``sources``   - table schemas, scans, and the versioned log/table sinks;
* ``plans``     - the reports and refresh jobs, each a function of
  ``(spark, data_dir)``;
* ``streaming`` - incremental versions of two reports on Structured Streaming.
"""

__version__ = "0.1.0"
