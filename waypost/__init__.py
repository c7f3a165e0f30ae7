"""waypost: route-catalog jobs on Spark DataFrames.

The catalog of an HTTP proxy (paths, routes, tombstones, audits and the host
dimension) is read as Parquet tables.  Jobs compute the routes active at a
time and compile them to proxy rule text, produce change feeds, search and
enrich routes, detect URI and host collisions, validate and apply batches of
commands under team-ownership rules, and summarise request logs.
"""

__version__ = "0.1.0"
