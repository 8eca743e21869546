"""Which valid listings are one security: the key of a security master."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgate.functions import json as J
from tollgate.operators import messages as M
from tollgate.operators.links import connected
from tollgate.plans.reports import valid_messages

#: Fields that identify a security; each is compared with itself only.
IDENTIFIERS = ("figi", "isin", "shareClassFIGI")


def link_securities(assessed: DataFrame, work: str) -> DataFrame:
    """Group the valid (``symbol``, ``mic``) listings that share an identifier,
    directly or through others.

    One row per listing, with ``security_symbol`` and ``security_mic`` of its
    security's first listing and the number of ``listings`` in the security.
    Missing identifiers link nothing. Messages are reduced to distinct listings
    and identifiers first, and each identifier links its listings to the first of
    them, not to each other, so a placeholder that many listings carry costs one
    link each. ``work`` is a new shared folder for intermediate tables.
    """
    carried = assessed.withColumns({
        f"_{name}": F.when(~J.is_missing(J.field(F.col(M.RECORD), name)), F.col(name)) for name in IDENTIFIERS
    })
    rows = valid_messages(carried, ["symbol", "mic", *[f"_{name}" for name in IDENTIFIERS]])
    # Without nulls inside, so that it compares and joins like any other value; null comes before every text.
    listing = F.struct("symbol", F.col("mic").isNotNull().alias("listed"), F.coalesce("mic", F.lit("")).alias("mic"))
    identifiers = F.filter(
        F.array(*[F.struct(F.lit(i).alias("field"), F.col(f"_{name}").alias("value")) for i, name in enumerate(IDENTIFIERS)]),
        lambda entry: entry["value"].isNotNull(),
    )
    found = rows.select(listing.alias("listing"), F.explode_outer(identifiers).alias("identifier")).distinct()
    path = os.path.join(work, "identifiers")
    found.write.parquet(path)
    carriers = assessed.sparkSession.read.schema(found.schema).parquet(path)

    known = carriers.where("identifier IS NOT NULL").select("listing", "identifier.*")
    first = known.groupBy("field", "value").agg(F.min("listing").alias("b"))
    links = known.join(first, ["field", "value"]).select(F.col("listing").alias("a"), "b")
    groups = connected(links, os.path.join(work, "links"))

    listings = carriers.select("listing").distinct().join(groups, F.col("listing") == F.col("node"), "left")
    placed = listings.select("listing", F.coalesce("first", "listing").alias("security"))
    sizes = placed.groupBy("security").agg(F.count(F.lit(1)).alias("listings"))
    return placed.join(sizes, "security").select(
        "listing.symbol", F.when(F.col("listing.listed"), F.col("listing.mic")).alias("mic"),
        F.col("security.symbol").alias("security_symbol"),
        F.when(F.col("security.listed"), F.col("security.mic")).alias("security_mic"), "listings",
    )
