"""docmart: Spark-native document marts, text sanitizing and sales ranking.

The package turns nested account-bucket documents into dimension and fact
tables, sanitizes and measures text corpora, and ranks products by revenue.
Every operator is a function over DataFrames or Columns built from Spark's
own primitives, so Catalyst plans and distributes the work.

Layout:

* ``functions``  Column expressions (text rules, decimal parsing, trade sides).
* ``operators``  DataFrame -> DataFrame transformations.
* ``sources``    Readers and writers: documents, Extended JSON exports, text
                 files, lake folders and warehouse tables.
* ``plans``      Whole jobs over a folder of tables, one function per job.
* ``streaming``  Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
