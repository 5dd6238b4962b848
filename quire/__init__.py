"""quire: book-shop analytics, loading and integrity jobs on Apache Spark.

The package turns the raw exports of a book shop (publishers, books, buyers,
profiles, orders, order lines, payments, reviews, editions and promotions) into
validated tables, reports and audits. Every job is a DataFrame plan that Spark
optimizes and runs; nothing is collected to the driver.

Layout:

* ``quire.sources``   declared table schemas, reading and writing tables.
* ``quire.functions`` column helpers: text folding, truncating means, dates.
* ``quire.operators`` integrity checks, guarded changes, dense numbering.
* ``quire.plans``     reports, analytic queries, loads and the view catalog.
* ``quire.streaming`` incremental jobs on Structured Streaming.
* ``quire.jobs``      one entry point per job, taking (spark, folder).
"""

__all__ = ["jobs"]
