"""farescope: flight-fare analytics on Apache Spark.

The library lands fare spreadsheets, curates them (deduplication, validation,
corrections), derives typed journey features, summarises spending and
popularity, and trains, applies and evaluates a regularised linear fare model.

Layout:

* ``functions``  - Column expressions (date, time, duration, stop and route
  parsing; text normal forms).
* ``sources``    - table schemas and readers (Parquet tables, spreadsheet
  workbooks, all-text tables).
* ``operators``  - DataFrame-to-DataFrame steps: curation, preparation,
  summaries, route analysis, approximate summaries, lookups.
* ``plans``      - complete jobs taking ``(spark, data_dir)``: they read the
  tables, run the operators, write what must be kept and return the result.
* ``streaming``  - Structured Streaming versions of the landing, curation and
  summary jobs.
"""

__version__ = "0.1.0"
