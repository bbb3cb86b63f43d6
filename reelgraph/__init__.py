"""reelgraph: film-credits graph analytics on Spark.

A film graph (people, films and the credits linking them) is held as three
node/edge tables and joined to a table of film measures.  Every answer is a
lazy DataFrame plan, so traversal, the cross-source join, aggregation and
ranking run as one distributed Spark job.

Layout:
    sources    readers and writers: graph snapshot, metadata table, raw CSV
               feed, JDBC
    functions  column expressions: numeral parsing, key checks, exact means,
               JSON rendering
    operators  reusable DataFrame -> DataFrame steps: role matches, metadata
               join, weighted co-actor pairs, ranking, graph algorithms
    plans      the user-level questions, composed from operators
    streaming  Structured Streaming jobs over the incoming metadata feed
    jobs       one (spark, root) function per question, reading the tables
               stored under ``root``
"""

__all__ = ["jobs"]
