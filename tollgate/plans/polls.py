"""Reports over the landed poll responses.

Polls of one exchange are put in time order without sorting an exchange's
whole history in one task: ``neighbours`` orders each UTC day of polls on its
own and links the days through one small row per (exchange, day). The work of
a single task is then bounded by the polls of one exchange on one day, however
long the history grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tollgate.functions import json as J
from tollgate.functions.time import seconds_between, utc_day
from tollgate.operators import messages as M
from tollgate.operators import snapshots as S
from tollgate.operators import validate as V
from tollgate.operators.rules import LISTING_RULES, RuleSet
from tollgate.plans.reports import OUTCOME_COLUMNS, count_if

ADDED = "added"
REMOVED = "removed"


def neighbours(points: DataFrame, key: str, ts: str, carry: tuple[str, ...] = ()) -> DataFrame:
    """Add ``prev_ts`` and ``next_ts``: the neighbouring ``ts`` values of the
    same key in time order (NULL at the ends), and ``ordinal``, the 1-based
    position of the row in that order: its place within its day plus the rows
    of the key's earlier days, summed over the small per-day rows.

    Without ``carry`` the distinct (``key``, ``ts``) rows of ``points`` are
    ordered. With ``carry``, ``points`` must already be unique on (``key``,
    ``ts``); the carried columns are kept and each gets ``prev_<name>``, its
    value at ``prev_ts``. Reading such rows as they are lets every branch of
    the plan share one shuffle of ``points`` instead of recomputing it.
    """
    day = "_day"
    base = points.select(key, ts, *carry)
    if not carry:
        base = base.distinct()
    dated = base.withColumn(day, utc_day(F.col(ts)))
    in_day = Window.partitionBy(key, day).orderBy(ts)
    local = dated.withColumns(
        {
            "_prev": F.lag(ts).over(in_day),
            "_next": F.lead(ts).over(in_day),
            "_n": F.row_number().over(in_day),
            **{f"_prev_{c}": F.lag(c).over(in_day) for c in carry},
        }
    )
    days = dated.groupBy(key, day).agg(
        F.min(ts).alias("_first"),
        F.max(F.struct(ts, *carry)).alias("_last"),
        F.count(F.lit(1)).alias("_rows"),
    )
    across = Window.partitionBy(key).orderBy(day)
    earlier = across.rowsBetween(Window.unboundedPreceding, -1)
    linked = days.select(
        key,
        day,
        F.lag("_last").over(across).alias("_prev_day_last"),
        F.lead("_first").over(across).alias("_next_day_first"),
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"),
    )
    # A null-safe join infers no NOT NULL filters, which would otherwise be
    # pushed into one branch only and keep the two from sharing a shuffle.
    here, there = local.alias("_here"), linked.alias("_there")
    joined = here.join(
        there,
        F.col(f"_here.{key}").eqNullSafe(F.col(f"_there.{key}"))
        & F.col(f"_here.{day}").eqNullSafe(F.col(f"_there.{day}")),
    )
    in_day_prev = F.col("_prev").isNotNull()
    return joined.select(
        F.col(f"_here.{key}").alias(key),
        ts,
        *carry,
        F.coalesce(F.col("_prev"), F.col(f"_prev_day_last.{ts}")).alias("prev_ts"),
        F.coalesce(F.col("_next"), F.col("_next_day_first")).alias("next_ts"),
        (F.col("_before") + F.col("_n")).cast("bigint").alias("ordinal"),
        *[
            F.when(in_day_prev, F.col(f"_prev_{c}"))
            .otherwise(F.col(f"_prev_day_last.{c}"))
            .alias(f"prev_{c}")
            for c in carry
        ],
    )


def acceptance(snapshots: DataFrame) -> DataFrame:
    """``snapshot_acceptance`` without the parsed elements."""
    return S.snapshot_acceptance(snapshots).drop(S.ELEMENTS)


def poll_health_by_exchange(snapshots: DataFrame, exchanges: DataFrame) -> DataFrame:
    """Poll outcomes per requested exchange value, exact; one aggregation."""
    judged = acceptance(snapshots)
    reason = F.col("reason")
    per_exchange = judged.groupBy("exchange").agg(
        F.count(F.lit(1)).alias("polls"),
        count_if(reason == S.ACCEPTED).alias("accepted"),
        count_if((reason == S.ACCEPTED) & (F.col("record_count") == 0)).alias("empty"),
        count_if(reason == S.HTTP_ERROR).alias("http_errors"),
        count_if(reason == S.NO_RESPONSE).alias("no_response"),
        count_if(reason == S.NOT_JSON).alias("not_json"),
        count_if(reason == S.NOT_ARRAY).alias("not_array"),
        F.coalesce(F.sum("record_count"), F.lit(0)).cast("bigint").alias("records"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    names = exchanges.select("exchange_code", "name")
    joined = per_exchange.join(
        names, per_exchange["exchange"] == names["exchange_code"], "left"
    )
    return joined.select(
        "exchange", "name", "polls", "accepted", "empty", "http_errors", "no_response",
        "not_json", "not_array", "records", "first_fetched_at", "last_fetched_at",
    )


def poll_coverage(snapshots: DataFrame, exchanges: DataFrame) -> DataFrame:
    """Per listed exchange: polls, accepted polls, the longest gap between
    accepted poll times and how many gaps exceeded twice the interval.

    Responses are first counted per (exchange, fetched_at); the poll counts
    and the gaps both derive from that one aggregate, so bodies are parsed
    once: a response without an exchange can match no listed exchange and is
    dropped first, so every branch reads the same aggregate."""
    judged = acceptance(snapshots).where(F.col("exchange").isNotNull())
    per_time = judged.groupBy("exchange", "fetched_at").agg(
        F.count(F.lit(1)).alias("polls"), count_if(F.col("accepted")).alias("accepted")
    )
    counts = per_time.groupBy("exchange").agg(
        F.sum("polls").alias("polls"),
        F.sum("accepted").alias("accepted"),
        F.max(F.when(F.col("accepted") > 0, F.col("fetched_at"))).alias("last_accepted_at"),
    )
    # Every row has polls >= 1; naming the column keeps this branch on the
    # same aggregate as ``counts``, so the responses are shuffled and parsed once.
    accepted = per_time.where((F.col("accepted") > 0) & (F.col("polls") > 0))
    linked = neighbours(accepted, "exchange", "fetched_at", carry=("accepted",)).where(
        F.col("prev_ts").isNotNull()
    )
    gaps = linked.select(
        "exchange", seconds_between(F.col("fetched_at"), F.col("prev_ts")).alias("gap_s")
    )
    listed = exchanges.select("exchange_code", "name", "poll_interval_s")
    intervals = listed.select(F.col("exchange_code").alias("exchange"), "poll_interval_s")
    gap_stats = gaps.join(intervals, "exchange").groupBy("exchange").agg(
        F.max("gap_s").alias("max_gap_s"),
        count_if(F.col("gap_s") > 2 * F.col("poll_interval_s")).alias("late_gaps"),
    )
    merged = listed.join(
        counts.withColumnRenamed("exchange", "exchange_code"), "exchange_code", "left"
    ).join(gap_stats.withColumnRenamed("exchange", "exchange_code"), "exchange_code", "left")
    return merged.select(
        "exchange_code",
        "name",
        "poll_interval_s",
        F.coalesce(F.col("polls"), F.lit(0)).cast("bigint").alias("polls"),
        F.coalesce(F.col("accepted"), F.lit(0)).cast("bigint").alias("accepted"),
        F.col("max_gap_s").cast("double"),
        F.coalesce(F.col("late_gaps"), F.lit(0)).cast("bigint").alias("late_gaps"),
        "last_accepted_at",
    )


def snapshot_size_drift(snapshots: DataFrame, threshold: float = 0.1) -> DataFrame:
    """Accepted polls whose record count moved by more than ``threshold`` (a
    share of the previous count) from the previous accepted poll of the same
    exchange; responses with equal ``fetched_at`` form one poll.

    A sudden drop usually means a truncated or partial listing response, a
    jump a response that mixed in another market. A poll after one of zero
    records counts as moved when it holds any. Responses are parsed once into
    one row per poll, and the ordering carries each poll's count along, so no
    poll is looked up again.
    """
    judged = S.accepted_snapshots(snapshots, ["exchange", "fetched_at"])
    per_poll = judged.groupBy("exchange", "fetched_at").agg(
        F.sum("record_count").cast("bigint").alias("records")
    )
    linked = neighbours(per_poll, "exchange", "fetched_at", carry=("records",))
    paired = linked.where(F.col("prev_ts").isNotNull()).withColumnRenamed(
        "prev_records", "previous_records"
    )
    change = F.col("records") - F.col("previous_records")
    share = F.when(F.col("previous_records") > 0, change / F.col("previous_records"))
    moved = F.coalesce(F.abs(share) > F.lit(threshold), F.col("records") > 0)
    return paired.where(moved).select(
        "exchange",
        "fetched_at",
        F.col("prev_ts").alias("previous_fetched_at"),
        "records",
        "previous_records",
        change.alias("change"),
        share.cast("double").alias("change_share"),
    )


def poll_listings(snapshots: DataFrame) -> DataFrame:
    """One row per accepted poll of an exchange (responses with equal
    ``fetched_at`` form one poll): ``listing``, the set of its non-NULL
    symbol texts (object elements only), ``ordinal``, the poll's 1-based
    position among the exchange's accepted polls, and ``prev_ts`` and
    ``prev_listing`` of the previous accepted poll (NULL for the first).

    Each response is reduced to its symbol set where it was parsed, and the
    responses of one poll are merged into one row: a listing is never larger
    than the response bodies, which already arrive one row each. Only the poll
    times are put in order; each poll's listing is then joined to the previous
    one, so no task gets more than a few listings at a time.
    """
    accepted = S.accepted_snapshots(snapshots, ["exchange", "fetched_at"])
    symbols = F.filter(
        F.transform(
            F.col(S.ELEMENTS), lambda e: J.value_text(J.field(J.as_object(e), "symbol"))
        ),
        lambda s: s.isNotNull(),
    )
    # A struct is never null, so polls without an exchange or time join like any other.
    poll = F.struct("exchange", "fetched_at").alias("poll")
    responses = accepted.select(poll, F.array_distinct(symbols).alias("_symbols"))
    per_poll = responses.groupBy("poll").agg(
        F.array_distinct(F.flatten(F.collect_list("_symbols"))).alias("listing")
    )
    # Naming the listing keeps this branch on the same shuffle as the joined
    # ones, so the responses are parsed once.
    times = per_poll.where(F.size("listing") >= 0).select("poll.exchange", "poll.fetched_at")
    linked = neighbours(times, "exchange", "fetched_at").select(
        poll, "ordinal", "prev_ts",
        F.when(F.col("prev_ts").isNotNull(), F.struct("exchange", F.col("prev_ts").alias("fetched_at"))).alias("_prev"),
    )
    before = per_poll.select(F.col("poll").alias("_prev"), F.col("listing").alias("prev_listing"))
    return linked.join(per_poll, "poll").join(before, "_prev", "left").select(
        "poll.exchange", "poll.fetched_at", "ordinal", "listing", "prev_ts", "prev_listing"
    )


def listing_changes(snapshots: DataFrame) -> DataFrame:
    """Symbols added or removed between consecutive accepted polls of an
    exchange: the two set differences of each poll's listing and the
    previous one (see ``poll_listings``); the first poll gives no rows."""
    return changes_of(poll_listings(snapshots)).select("exchange", "fetched_at", "symbol", "change")


def changes_of(listings: DataFrame) -> DataFrame:
    """The added and removed symbols of each row of ``poll_listings`` that
    has a previous poll, one row each, with the poll's columns."""
    linked = listings.where(F.col("prev_ts").isNotNull())

    def tagged(values, change: str):
        return F.transform(
            values, lambda v: F.struct(v.alias("symbol"), F.lit(change).alias("change"))
        )

    changes = F.concat(
        tagged(F.array_except("listing", "prev_listing"), ADDED),
        tagged(F.array_except("prev_listing", "listing"), REMOVED),
    )
    return linked.select("exchange", "fetched_at", "ordinal", F.inline(changes))


def symbol_flapping(snapshots: DataFrame, within: int = 3) -> DataFrame:
    """Symbols that an exchange's polls remove and list again within
    ``within`` accepted polls, a sign of unstable upstream listings: one row
    per return, with the poll that removed the symbol, the poll that listed it
    again and ``polls_absent``, how many accepted polls lacked it.

    A symbol's changes at one exchange alternate between removed and added,
    so a return is an added change whose previous change is a removal. The
    changes of each (exchange, symbol) are put in time order by
    ``neighbours``, a day at a time, so a symbol that flaps at every poll
    costs no task more than one day of its changes; no changes are paired
    beyond each one's predecessor.
    """
    changes = changes_of(poll_listings(snapshots))
    keyed = changes.select(
        F.struct("exchange", "symbol").alias("_key"), "fetched_at", "change",
        F.col("ordinal").alias("poll"),
    )
    linked = neighbours(keyed, "_key", "fetched_at", carry=("change", "poll"))
    absent = F.col("poll") - F.col("prev_poll")
    returns = linked.where(
        (F.col("change") == ADDED) & (F.col("prev_change") == REMOVED) & (absent <= F.lit(within))
    )
    return returns.select(
        F.col("_key.exchange").alias("exchange"),
        F.col("_key.symbol").alias("symbol"),
        F.col("prev_ts").alias("removed_at"),
        F.col("fetched_at").alias("relisted_at"),
        absent.cast("bigint").alias("polls_absent"),
    )


def listing_churn_daily(snapshots: DataFrame) -> DataFrame:
    """Per exchange and UTC day of its accepted polls: how many polls arrived,
    how many symbols they added and removed against each previous poll (the
    first poll of an exchange compares with nothing), and the listing size
    at the day's first and last poll. Counted per poll, then summed in one
    aggregation; no change is exploded into rows."""
    linked = poll_listings(snapshots)
    has_prev = F.col("prev_ts").isNotNull()
    per_poll = linked.select(
        "exchange",
        utc_day(F.col("fetched_at")).alias("day"),
        "fetched_at",
        F.size("listing").alias("_size"),
        F.when(has_prev, F.size(F.array_except("listing", "prev_listing"))).otherwise(0).alias("_added"),
        F.when(has_prev, F.size(F.array_except("prev_listing", "listing"))).otherwise(0).alias("_removed"),
    )
    per_day = per_poll.groupBy("exchange", "day").agg(
        F.count(F.lit(1)).alias("polls"),
        F.sum("_added").cast("bigint").alias("added"),
        F.sum("_removed").cast("bigint").alias("removed"),
        F.min(F.struct("fetched_at", "_size")).alias("_first"),
        F.max(F.struct("fetched_at", "_size")).alias("_last"),
    )
    return per_day.select(
        "exchange",
        "day",
        "polls",
        "added",
        "removed",
        F.col("_first._size").cast("bigint").alias("first_listed"),
        F.col("_last._size").cast("bigint").alias("last_listed"),
    )


def snapshot_quality_summary(snapshots: DataFrame, rules: RuleSet = LISTING_RULES) -> DataFrame:
    """Per accepted response, how many of its elements would be valid and how
    many fail each way, judged as messages. A response's elements stay in the
    task that split it, so the counts combine there before any shuffle; an
    empty array keeps its response as one row that counts nothing."""
    keep = ["snapshot_id", "exchange", "fetched_at"]
    accepted = S.accepted_snapshots(snapshots, keep)
    elements = accepted.select(
        *keep, F.posexplode_outer(F.col(S.ELEMENTS)).alias("position", "element")
    )
    documents = M.parse_documents(elements, F.col("element"), J.json_text(F.col("element")))
    judged = V.annotate(documents, rules)
    present = F.col("position").isNotNull()
    outcome = F.col("outcome")
    return judged.groupBy(*keep).agg(
        count_if(present).alias("records"),
        *[
            count_if(present & (outcome == OUTCOME_COLUMNS[name])).alias(name)
            for name in ("valid", "completeness", "validity", "both", "parsing")
        ],
    )
