"""shoplens: e-commerce clickstream and ad-click analytics on Apache Spark.

The library is organised by role:

- ``sources``   reading and typing the raw tables and the ad-click topic
- ``functions`` column expressions shared by many jobs (id lists, action kinds,
                percent text, JSON rendering)
- ``operators`` DataFrame-in, DataFrame-out analyses (reports, ad statistics,
                sketches, graph and learning jobs)
- ``plans``     batch jobs that write result tables (offline reports, loads,
                dimension refresh, keyed merges)
- ``streaming`` Structured Streaming jobs over the ad-click topic

Every operator is a plain function from DataFrames to a DataFrame, so Catalyst
sees one declarative plan and can prune, push down and pick join strategies.
"""

__version__ = "0.1.0"
