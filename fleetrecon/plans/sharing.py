"""Exports that can be given away: pseudonyms in place of serials, host names and users.

A pseudonym is the HMAC-SHA-256 of the original under a secret, so equal originals still match across
rows, nights and feeds, but without the secret nobody can compute a pseudonym or test a guess.  The
HMAC is taken in a pandas UDF, as a secret among Spark's own expressions would show in query plans and
event logs.
"""

from __future__ import annotations

import hashlib
import hmac

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetrecon.functions.text import host_key, null_tokens, serial_key, user_key
from fleetrecon.plans.reconcile import Exports
from fleetrecon.spec import CLOUD, FEEDS, ONPREM

# Staged columns of each feed: host name, user, recency, operating system and compliance.
_COLUMNS = {
    CLOUD: ("device_name", "primary_user_email", "last_check_in", "os", "compliance"),
    ONPREM: ("name", "primary_users", "last_online_time", "operating_system", None),
}


def pseudonyms(secret: bytes):
    """A function of (kind, original) columns; NULL for a NULL or empty original."""

    @F.pandas_udf("string")
    def pseudonym(kind: pd.Series, original: pd.Series) -> pd.Series:
        known: dict[tuple[str, str], str] = {}
        for pair in set(zip(kind, original, strict=True)):
            if pair[1]:
                known[pair] = hmac.new(secret, "\0".join(pair).encode(), hashlib.sha256).hexdigest()
        return pd.Series([known.get(pair) for pair in zip(kind, original, strict=True)], dtype=object)

    return pseudonym


def share_safe(exports: Exports, secret: bytes) -> DataFrame:
    """One row per exported line of both feeds with pseudonyms under ``secret``, the recency, the
    operating system and the compliance; all else is left out."""
    pseudonym, parts = pseudonyms(secret), []
    for feed in FEEDS:
        host, user, *kept = _COLUMNS[feed]
        originals = {
            "serial": serial_key("serial_number"), "host": host_key(null_tokens(host)),
            "user": user_key(null_tokens(user)),
        }
        parts.append(exports.of(feed).dropDuplicates(["source_file", "row_in_file"]).select(
            F.lit(feed).alias("feed"), "source_file", "row_in_file", "snapshot_date",
            *[pseudonym(F.lit(kind), c).alias(f"{kind}_pseudonym") for kind, c in originals.items()],
            *[(null_tokens(c) if c else F.lit(None).cast("string")).alias(name)
              for name, c in zip(("recency", "os", "compliance"), kept, strict=True)],
        ))
    return parts[0].unionByName(parts[1])
