"""firmkit: Spark jobs that turn captured business-directory pages into clean company records.

Subpackages: ``functions`` (rules and the page parser), ``operators`` (DataFrame
operators), ``sources`` (tables, result CSV files, key files), ``plans`` (composed
jobs and named queries) and ``streaming`` (incremental jobs).
"""
