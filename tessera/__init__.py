"""tessera: shop checkout, replenishment and show-graph analytics as Spark DataFrame jobs.

Subpackages:

- ``sources``   reading feeds and tables, and writing snapshots into a store folder
- ``functions`` column-level helpers (money rounding, lenient number parsing,
                global ordering positions)
- ``operators`` the retail, graph-building, graph-query and recommender operators;
                each takes and returns DataFrames
- ``plans``     named jobs ``job(spark, data_dir)`` that read a folder of tables and
                run an operator chain end to end
- ``streaming`` Structured Streaming versions of the request feed and checkout
"""

__version__ = "0.1.0"
