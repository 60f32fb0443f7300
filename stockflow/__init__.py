"""stockflow: retail inventory and point-of-sale analytics on Spark.

Every operator is a function from DataFrames to DataFrames. Stock is never
stored: it is derived from receipt lines minus sale lines per barcode. Reports
aggregate the sale lines as they were written, with the name, category, price
and cost captured at the time of sale. Document intake, master-data changes and
voids are set-based jobs that take a DataFrame of requests and return the next
version of a table.
"""

from stockflow.session import build_session, work_root

__all__ = ["build_session", "work_root"]
