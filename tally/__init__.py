"""tally: term relevancy, a user directory and an account ledger as Spark jobs.

The package is a set of plain functions over DataFrames:

* ``tally.functions``  column expressions (trimming, digests, tokens, money text, replies)
* ``tally.sources``    reading the input tables, catalog tables, JDBC, the job store
* ``tally.operators``  the relational work: words, relevancy, directory, logins,
                       accounts, ledger settlement and journals
* ``tally.plans``      end-to-end jobs that read a folder of tables and return results
* ``tally.streaming``  Structured Streaming versions of the continuous jobs
"""

__version__ = "0.1.0"
