"""balancete: Spark jobs for quarterly expense statements of health-plan operators.

The package consolidates delivered statement lines (or the raw files and zip
archives they came in) into a typed expense table, enriches it from the
operator registry, validates company tax ids, and answers the summary,
ranking, lookup, audit and streaming questions asked of that data.

Layout:

* ``functions``  - Column expressions (parsing, tax-id checks, formatting).
* ``sources``    - readers and writers: CSV dialects, zip archives, exports.
* ``operators``  - DataFrame -> DataFrame building blocks.
* ``plans``      - jobs taking ``(spark, data_dir)``: load tables, run operators.
* ``streaming``  - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
