"""vaultline: retail-bank analytics on Spark.

Raw banking extracts (customers, accounts, ATM/POS transactions, credit cards,
loans, KYC documents, digital sessions, fraud events and market quotes) are
cleaned into dated silver snapshots, enriched into gold tables, summarised and
joined into marts.  Every operator is a plain ``DataFrame -> DataFrame``
function built from Spark's own expressions, so Catalyst can prune, push down
and pipeline the whole plan.

Layout:

- ``functions``: column expressions and business rules (title case, strict
  date parsing, banding thresholds).
- ``sources``: declared schemas, raw readers, bronze text files, JDBC, market
  quote documents.
- ``operators``: cleaning, silver, enrichment, summaries, marts, analytics,
  data-quality, sketches, graph and model operators.
- ``plans``: runnable jobs over a source folder and a lake folder (silver
  refresh, gold publish, catalog, compaction, history, daily batch).
- ``streaming``: Structured Streaming jobs over the fraud feed and session logs.
"""

__version__ = "0.1.0"
