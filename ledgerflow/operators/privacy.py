"""Copies of the ledger that can leave the house: accounts under pseudonyms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.amounts import NUMBER_PATTERN
from ledgerflow.operators.ledger import NETWORK, OPENING_NOTE, credit_prefix, debit_prefix

_BLOCK = 64  # bytes that SHA-256 takes at once
_LETTERS = 32  # of the 64 hexadecimal digits: 128 bits, so no two accounts meet


def keyed_digest(secret: bytes, message: Column) -> Column:
    """HMAC-SHA256 of a binary column in hexadecimal, from Spark's own functions."""
    if len(secret) > _BLOCK:
        raise ValueError(f"the secret may have {_BLOCK} bytes at most")
    key = secret.ljust(_BLOCK, b"\0")
    inner, outer = (F.lit(bytearray(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, message), 256))), 256)


def pseudonym(secret: bytes, institution: Column, user: Column) -> Column:
    """The account's pseudonym, NULL without a user id.

    The bank's length goes before its id, so that no two accounts are written alike.
    """
    bank = F.coalesce(F.concat(F.octet_length(institution).cast("string"), F.lit(":"), institution),
                      F.lit("-"))
    return F.substr(keyed_digest(secret, F.encode(F.concat(bank, user), "UTF-8")),
                    F.lit(1), F.lit(_LETTERS))


def pseudonymize(raw_ledger: DataFrame, secret: bytes, network: str = NETWORK) -> DataFrame:
    """Raw ledger rows with every user id replaced, also where a note names the other side.

    An account has the same pseudonym everywhere, so balances and the matching of debits to
    credits come out as before.  Notes other than those of payments and openings are free text
    that may name people, and become NULL.  Without the secret a pseudonym cannot be found by
    trying ids.  The secret is part of the query plan: keep Spark's event logs as safe as it.
    """
    note = F.col("note")

    def renamed(pattern: str) -> Column:
        """The note with the user in the fourth group, of the bank in the second, replaced."""
        found, start, bank, between, user, end = (
            F.regexp_extract(note, pattern, i) for i in range(6))
        return F.when(found != "", F.concat(start, bank, between, pseudonym(secret, bank, user), end))

    number = NUMBER_PATTERN.strip("^$")
    debit = renamed(rf"(?s)\A({debit_prefix(network)})([^-]*)(-)(.*)()\z")
    credit = renamed(rf"(?s)\A({credit_prefix(network)})(.*?)( -- )(.*)( at \s*{number}\s*)\z")
    return raw_ledger.select(
        "institution_id", pseudonym(secret, F.col("institution_id"), F.col("user_id")).alias("user_id"),
        "net_change", "posted_epoch",
        F.when(note == OPENING_NOTE, note).when(note.startswith(debit_prefix(network)), debit)
        .when(note.startswith(credit_prefix(network)), credit).alias("note"))
