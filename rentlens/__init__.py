"""rentlens: Spark jobs for rental-advert crawl data and bank-campaign exports.

The package turns tables of fetched pages, extracted adverts, stored
listings, price logs and campaign records into clean, checked tables.
Everything is a DataFrame transformation; I/O sits at the edges.

Subpackages
-----------
functions  column expressions (text, numbers, dates, URLs, HTML tidying)
operators  DataFrame -> DataFrame building blocks
sources    readers and writers (Parquet tables, CSV, JDBC, append store)
plans      end-to-end jobs and named queries over a folder of tables
streaming  Structured Streaming forms of the ingest and price-check jobs
"""

__version__ = "0.1.0"
