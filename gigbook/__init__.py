"""gigbook: load and report on hand-kept logs of dated events with Spark.

A log of concerts (one tab-separated line per concert) is cleaned, checked,
normalised into city, venue and band dimensions plus a concert fact table,
and turned into rankings, a newest-first listing and Markdown documents.
Every step is a DataFrame transformation, so the same code runs on a laptop
log and on a log spread over a cluster.

Subpackages:

* ``functions`` - column expressions (parsing, formatting, name folding)
* ``operators`` - generic DataFrame operators (ordered numbering, running
  aggregates, dimension upserts, array encode/decode, top-k, graph walks)
* ``sources``   - log readers, the history table store, report writers
* ``plans``     - the concert jobs: cleaning, loading, reports, statistics
* ``streaming`` - Structured Streaming versions of the load and counters
"""

__version__ = "0.1.0"
