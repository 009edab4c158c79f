"""Readers and writers: the given tables, topic stores, the ledger store and sinks."""
