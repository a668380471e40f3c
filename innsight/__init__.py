"""innsight: hotel revenue-management analytics on Spark.

The library turns raw property-management-system (PMS) exports -- booking
("production") lists and on-the-books (OTB) stay-date reports -- into the
figures a revenue manager reads every morning: production by day, week and
month, segment and channel analyses, budget attainment, shortfalls and a
forward outlook.  Every operator is a DataFrame-to-DataFrame transformation
keyed by ``property_id``, so one job covers a whole portfolio of hotels.

Layout:

* ``functions``  -- column expressions: lenient parsing, keyword tests, ratios.
* ``sources``    -- reading export tables, file validation, workbook reader.
* ``operators``  -- cleaning, enrichment, periods and every report.
* ``plans``      -- whole jobs from a folder of tables to result tables.
* ``streaming``  -- Structured Streaming ingest of files as they land.
"""

__version__ = "0.1.0"
