"""Rental and customer analytics on Spark.

Jobs over a film-rental chain's tables (rentals, payments, copies,
customers, the catalogue and its cast): sales reports, recommendations,
customer lifecycle profiles refreshed in batch or from a stream, stock and
balance lookups, reporting views, bulk ingest and data-quality checks.  Every
job is a DataFrame plan; see ``rental_analytics.plans``.
"""

__version__ = "0.1.0"
