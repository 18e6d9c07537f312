"""Trip analytics on Spark.

Loads taxi and for-hire-vehicle trip files into Parquet lakes and tables,
lays tables out for pruning, builds staging, dimension and fact models,
checks their quality and answers questions about trips, tips, routes,
vendors and dispatch bases. Every operator is a function from DataFrames to
DataFrames built from Spark's own expressions, so Catalyst plans and prunes
the whole pipeline.
"""

from meterline.session import configure, work_dir
from meterline.tables import read_table_file

__all__ = ["configure", "work_dir", "read_table_file"]
