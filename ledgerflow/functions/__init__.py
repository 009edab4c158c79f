"""Column expressions shared by the operators.  All are Spark built-ins."""

from ledgerflow.functions.amounts import (amount_text, epoch_timestamp, parse_cents,
                                          parse_epoch_seconds, parse_whole_dollars)
from ledgerflow.functions.text import canonical_id, epoch_text, starts_with, utc_day

__all__ = ["amount_text", "parse_cents", "parse_epoch_seconds", "parse_whole_dollars",
           "canonical_id", "epoch_text", "epoch_timestamp", "starts_with", "utc_day"]
