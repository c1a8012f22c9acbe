"""reelrank: recommendation analytics for a film-rating service, built on Spark DataFrames.

Every job takes whole tables (films, members, ratings, tags, service logs, request batches)
and answers for every user, film or query in one Spark plan.  The sub-packages are:

* ``functions``  - column expressions shared by the jobs (trimming, Java-compatible
  splitting and hashing, calendar months, ranking and list packing);
* ``sources``    - parsing of raw loader files and of the service log, and the table store;
* ``operators``  - DataFrame -> DataFrame operators: statistics, catalogue lookups, member
  and rating maintenance, matrix factorisation, dense and sparse similarity, search,
  stream scoring and personal feeds;
* ``streaming``  - Structured Streaming jobs over the service log;
* ``plans``      - end-to-end jobs that read stored tables from a folder and return results.
"""

__version__ = "0.1.0"
