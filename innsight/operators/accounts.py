"""Which spellings of a sales account mean the same channel."""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Unicode normalisation runs in Python workers, which need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LEAST_LENGTH = 10
"""Letters and digits from which on a single difference can be a typing error."""
LEAST_RATIO = 20
"""Times that the right spelling must be more frequent."""


def account_key(account: str) -> str:
    """Letters and decimal digits of an account in lower case; Korean syllables are split into letters."""
    text = unicodedata.normalize("NFKD", account).lower()
    return "".join(c for c in text if c.isalpha() or c.isdecimal())


def misspellings(keys: DataFrame) -> DataFrame:
    """``key`` and ``parent``, the far more frequent key that it differs from in one character.

    Two keys differ in one replaced character if they are equal without their ``i``-th
    characters, and in an inserted one if the longer is equal to the shorter without it.
    So keys meet under their shortened forms, and no two keys are compared otherwise.
    """
    long = keys.filter(F.length("key") >= LEAST_LENGTH).withColumn("digits", F.regexp_replace("key", r"[^\p{Nd}]", ""))
    places = F.transform(F.sequence(F.lit(1), F.length("key")), lambda i: F.struct(
        i.alias("place"), F.concat(F.left("key", i - 1), F.substring("key", i + 1, F.length("key"))).alias("short")))
    cut = long.select("*", F.inline(places))
    # Place 0 is for an inserted character, wherever it stands.
    whole = long.select("*", F.lit(0).alias("place"), F.col("key").alias("short"))
    forms = cut.unionByName(whole).unionByName(cut.withColumn("place", F.lit(0)))
    right = forms.select("place", "short", "digits", F.col("key").alias("parent"), F.col("n").alias("parent_n"))
    longer = F.abs(F.length("key") - F.length("parent"))
    pairs = forms.join(right, ["place", "short", "digits"]).filter(
        (F.col("parent_n") >= LEAST_RATIO * F.col("n")) & (longer == F.when(F.col("place") == 0, 1).otherwise(0)))
    best = pairs.groupBy("key").agg(F.min(F.struct(-F.col("parent_n"), "parent")).alias("best"))
    return best.select("key", F.col("best.parent").alias("parent"))


def account_identities(bookings: DataFrame) -> DataFrame:
    """Every spelling of an account with its bookings and the usual spelling of the same channel.

    Accounts are one if they have equal letters and digits, or if one is a rare misspelling
    of the other.  Each step of a chain of misspellings is many times more frequent than
    the last, so following parents' parents four times reaches every end.
    """
    @F.pandas_udf("string")
    def key(accounts: pd.Series) -> pd.Series:
        return accounts.map(account_key)

    counts = bookings.filter("account is not null").groupBy("account").agg(F.count(F.lit(1)).alias("bookings"))
    keyed = counts.withColumn("key", key("account"))
    keys = keyed.filter("key <> ''").groupBy("key").agg(
        F.sum("bookings").alias("n"), F.min(F.struct(-F.col("bookings"), "account"))["account"].alias("usual"))
    links = misspellings(keys)
    for _ in range(4):
        further = links.select(F.col("key").alias("parent"), F.col("parent").alias("next"))
        links = links.join(further, "parent", "left").select("key", F.coalesce("next", "parent").alias("parent"))
    ends = keys.join(links, "key", "left").select("key", F.coalesce("parent", "key").alias("end"))
    named = ends.join(keys.select(F.col("key").alias("end"), "usual"), "end").select("key", "usual")
    return keyed.join(named, "key", "left").select("account", "bookings", F.coalesce("usual", "account").alias("identity"))
