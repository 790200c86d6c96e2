"""Pseudonymize account ids with deterministic tokens."""

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, sha2, unhex

# SHA-256's block size and the inner and outer pad bytes of HMAC (RFC 2104).
_HMAC_BLOCK_BYTES = 64
_HMAC_PADS = (0x36, 0x5C)


def with_account_token(df: DataFrame, secret: bytes) -> DataFrame:
    """Add `account_token`, the hex-encoded HMAC-SHA-256 of `account_id`.

    Account ids cannot be brute-forced without the secret. The key is passed as a scalar subquery
    rather than a literal to keep it out of printed query plans and event logs.
    """
    if not secret:
        raise ValueError("The secret is empty.")
    key = hashlib.sha256(secret).digest() if len(secret) > _HMAC_BLOCK_BYTES else secret
    padded_keys = [
        bytes(byte ^ pad for byte in key.ljust(_HMAC_BLOCK_BYTES, b"\0"))
        for pad in _HMAC_PADS
    ]
    keys = df.sparkSession.createDataFrame(
        [(padded_keys,)], "keys array<binary>"
    ).scalar()
    inner_hash = unhex(sha2(concat(keys[0], col("account_id").cast("binary")), 256))
    return df.withColumn("account_token", sha2(concat(keys[1], inner_hash), 256))
