"""ledgerflow: payment routing and ledger analytics on Apache Spark.

Banks send payment messages through a hub topic that routes each one to the
topic of the receiving bank; every bank keeps an append-only ledger of signed
entries, and a balance is always a sum of ledger entries.  This package
expresses every step of that flow -- admission, message coding, routing,
posting, balances and reporting -- as DataFrame-to-DataFrame functions that
run unchanged on batch and on Structured Streaming input.
"""

__version__ = "0.1.0"
