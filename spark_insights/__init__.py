"""Spark-native product and business analytics.

The package is a library of plain DataFrame functions. Each analysis takes
DataFrames and returns a lazy DataFrame, so callers can chain them with
``DataFrame.transform`` and let Catalyst plan the whole job. Every analysis
also has a ``*_job(spark, data_dir)`` entry point that reads its Parquet
tables from ``data_dir`` and runs it end to end.

Subpackages:

* ``sources``   -- table schemas, readers and writers (Parquet, CSV, JDBC, tables)
* ``functions`` -- Column helpers: rounding, safe ratios, text and array tests,
                   normal and Student-t distribution functions
* ``operators`` -- reusable relational operators: exact distributed
                   percentiles and trimming, profiling, shares and growth,
                   top-k, survival curves, NULL-safe joins
* ``plans``     -- the analyses, one module per business area
* ``streaming`` -- incremental refresh of the payment marts as files land
* ``cli``       -- run any analysis from the command line or ``spark-submit``
"""

__version__ = "0.1.0"
