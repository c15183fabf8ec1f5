"""Keyed tokens in place of personal identifiers."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ivrlake.functions.columns import UNKNOWN

#: Columns with personal identifiers, by what they identify; columns of one kind share tokens.
IDENTIFIERS = {
    "phone": ("calls_phone_number", "customer_phone"),
    "document": ("document_identification",),
    "account": ("billing_account_id",),
}
#: The shortest secret taken, in bytes.
SHORTEST_SECRET = 16
_BLOCK = 64


def keyed_hash(value: Column, key: bytes) -> Column:
    """HMAC-SHA256 of a string column in hexadecimal, from built-in functions alone."""
    padded = (hashlib.sha256(key).digest() if len(key) > _BLOCK else key).ljust(_BLOCK, b"\0")
    inner, outer = (F.lit(bytearray(b ^ pad for b in padded)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, F.encode(value, "UTF-8")), 256))), 256)


def pseudonymise_detail(detail: DataFrame, secret: bytes | str) -> DataFrame:
    """Replace phone numbers, documents and billing accounts of the detail by tokens.

    Equal values of one kind get equal tokens, so rows still link; NULL and UNKNOWN stay.
    The same secret always gives the same tokens. Without it a token can't be traced to its
    value, not even by trying all phone numbers. Each kind has a key of its own, so a phone
    number that is also an account number has two tokens.

    The secret is part of the query plan, not of the result: keep plans and event logs
    of this job from those who read the result, or set ``spark.redaction.string.regex``.
    """
    secret = secret.encode() if isinstance(secret, str) else secret
    if len(secret) < SHORTEST_SECRET:
        raise ValueError(f"the secret needs at least {SHORTEST_SECRET} bytes")
    tokens = {}
    for kind, columns in IDENTIFIERS.items():
        key = hashlib.sha256(secret + kind.encode()).digest()
        for c in columns:
            tokens[c] = F.when(F.col(c) == UNKNOWN, F.col(c)).otherwise(keyed_hash(F.col(c), key))
    return detail.withColumns(tokens)
