"""Reports over the validated message feed.

Each report takes the frame of ``assess`` (with the message's ``message_id``,
``publish_time`` and ``exchange`` carried along) and is one grouped aggregation:
counts are partial-aggregated inside every task before the shuffle, so a hot
group (one exchange can hold a large share of all messages) costs no more than
one pre-aggregated row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tollgate.functions.time import utc_day, utc_hour
from tollgate.operators import messages as M
from tollgate.operators import validate as V
from tollgate.operators.rules import LISTING_RULES, VALIDITY, RuleSet
from tollgate.plans import quality as Q

OUTCOME_COLUMNS = {
    "valid": Q.OUTCOME_VALID,
    "completeness": Q.OUTCOME_COMPLETENESS,
    "validity": Q.OUTCOME_VALIDITY,
    "both": Q.OUTCOME_BOTH,
    "parsing": Q.OUTCOME_PARSING,
}

# The rule name of unparseable messages in per-rule reports.
PARSE_RULE = "parse"

# Repeated deliveries stated in SQL over a ``messages`` view.
REDELIVERY_COUNTS_SQL = """
SELECT message_id, count(*) AS deliveries
FROM messages
GROUP BY message_id
HAVING count(*) > 1
"""


def count_if(condition: Column) -> Column:
    """Rows where ``condition`` holds, as BIGINT (NULL counts as false)."""
    return F.sum(F.when(condition, F.lit(1)).otherwise(F.lit(0))).cast("bigint")


def outcome_counts(names: tuple[str, ...] = tuple(OUTCOME_COLUMNS)) -> list[Column]:
    return [count_if(F.col("outcome") == OUTCOME_COLUMNS[n]).alias(n) for n in names]


def settled(assessed: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of ``assessed``, computed in their own projection.

    The checks make large expressions; grouping directly on them would pull
    the whole parse into the aggregation's generated code, which then exceeds
    the JVM's method size and runs interpreted."""
    return M.evaluate_once(assessed.select(*columns))


def validation_failures(assessed: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of the parseable messages that break at least one rule,
    settled first so the filter does not run the parse a second time."""
    kept = settled(assessed, list(dict.fromkeys([*columns, "parseable", "route"])))
    return kept.where(F.col("parseable") & (F.col("route") == V.INVALID))


def valid_messages(assessed: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of the messages that pass every rule, settled first so the
    filter on ``outcome`` does not run the parse a second time."""
    kept = settled(assessed, list(dict.fromkeys([*columns, "outcome"])))
    return kept.where(F.col("outcome") == Q.OUTCOME_VALID)


def failure_counts_by_dimension(assessed: DataFrame) -> DataFrame:
    """Failure rows per (error_type, dq_dimension) and their share of all
    messages. The grouping leaves at most five rows, so the total is taken
    over that tiny result."""
    by_outcome = settled(assessed, ["outcome"]).groupBy("outcome").agg(F.count(F.lit(1)).alias("failures"))
    total = F.sum("failures").over(Window.partitionBy(F.lit(0)))
    shares = by_outcome.withColumn("share", F.col("failures") / total)
    failed = shares.where(F.col("outcome") != Q.OUTCOME_VALID)
    return failed.select(
        F.when(F.col("outcome") == Q.OUTCOME_PARSING, F.lit(M.PARSING_ERROR))
        .otherwise(F.lit(V.VALIDATION_ERROR))
        .alias("error_type"),
        F.col("outcome").alias("dq_dimension"),
        F.col("failures").cast("bigint"),
        F.col("share").cast("double"),
    )


def failure_counts_hourly(assessed: DataFrame) -> DataFrame:
    """Messages per UTC publish hour, split by outcome."""
    kept = settled(assessed, ["publish_time", "outcome"])
    return kept.groupBy(utc_hour(F.col("publish_time")).alias("hour")).agg(
        F.count(F.lit(1)).alias("messages"), *outcome_counts()
    )


def exchange_quality(assessed: DataFrame, exchanges: DataFrame) -> DataFrame:
    """Volume and failure rate per exchange attribute, trimmed and upper-cased
    so ``us`` and `` US `` count as ``US``."""
    return _quality_per_exchange(assessed, exchanges)


def exchange_quality_daily(assessed: DataFrame, exchanges: DataFrame) -> DataFrame:
    """``exchange_quality`` per exchange group and UTC publish day: the trend
    of each exchange's failure rate."""
    return _quality_per_exchange(assessed, exchanges, day=True)


def _quality_per_exchange(assessed: DataFrame, exchanges: DataFrame, day: bool = False) -> DataFrame:
    """Messages, valid, failures, parsing failures and failure rate per
    exchange group (and UTC publish day when ``day``). The exchange names are
    joined to the aggregate, which has one row per group, so the join's size
    is bounded by the groups, not by the feed."""
    keys = [exchange_group(F.col("exchange")).alias("exchange")]
    columns = ["exchange", "outcome"]
    if day:
        keys.append(utc_day(F.col("publish_time")).alias("day"))
        columns.append("publish_time")
    per_exchange = settled(assessed, columns).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("messages"),
        *outcome_counts(("valid", "parsing")),
    )
    names = exchanges.select(F.col("exchange_code"), F.col("name"))
    joined = per_exchange.join(
        names, per_exchange["exchange"] == names["exchange_code"], "left"
    )
    failures = F.col("messages") - F.col("valid")
    return joined.select(
        "exchange",
        *(["day"] if day else []),
        "name",
        "messages",
        "valid",
        failures.alias("failures"),
        "parsing",
        (failures / F.col("messages")).cast("double").alias("failure_rate"),
    )


def quality_by_field(assessed: DataFrame, field: str) -> DataFrame:
    """Parsed messages per text of the listing field ``field`` (NULL and ""
    are their own groups), split by outcome, with the failure rate."""
    parsed = settled(assessed, [field, "outcome", "parseable"]).where(F.col("parseable"))
    counted = parsed.groupBy(field).agg(
        F.count(F.lit(1)).alias("messages"),
        *outcome_counts(("valid", "completeness", "validity", "both")),
    )
    return counted.withColumn(
        "failure_rate",
        ((F.col("messages") - F.col("valid")) / F.col("messages")).cast("double"),
    )


def quality_by_listing_type(assessed: DataFrame) -> DataFrame:
    """Parsed messages per ``type`` text, split by outcome."""
    return quality_by_field(assessed, "type")


def quality_by_currency(assessed: DataFrame) -> DataFrame:
    """Parsed messages per ``currency`` text, split by outcome: which markets
    send the worst records, disallowed currency codes included."""
    return quality_by_field(assessed, "currency")


def rule_violations_daily(assessed: DataFrame, rules: RuleSet = LISTING_RULES) -> DataFrame:
    """Per UTC day, one row per rule: parsed messages checked and how many
    broke the rule. All rules are counted in one aggregation, then unpivoted,
    so a day reports every rule, zeros included."""
    flags = [V.rule_column(i) for i in range(len(rules.rules))]
    parsed = settled(assessed, ["publish_time", "parseable", *flags]).where(F.col("parseable"))
    sums = [
        count_if(F.col(V.rule_column(i)).isNotNull()).alias(f"v{i}")
        for i in range(len(rules.rules))
    ]
    per_day = parsed.groupBy(utc_day(F.col("publish_time")).alias("day")).agg(
        F.count(F.lit(1)).alias("checked"), *sums
    )
    entries = F.array(
        *[
            F.struct(
                F.lit(rule.name).alias("rule"),
                F.lit(rule.field).alias("field"),
                F.lit(rule.dimension).alias("dimension"),
                F.col(f"v{i}").alias("violations"),
            )
            for i, rule in enumerate(rules.rules)
        ]
    )
    rows = per_day.select("day", "checked", F.inline(entries))
    return rows.select("day", "rule", "field", "dimension", "checked", "violations")


def exchange_group(exchange: Column) -> Column:
    """The exchange attribute trimmed and upper-cased, so ``us`` and `` US ``
    form one group; NULL stays NULL."""
    return F.upper(F.trim(exchange))


def failure_reasons_by_exchange(assessed: DataFrame, rules: RuleSet = LISTING_RULES) -> DataFrame:
    """Per exchange group, one row per rule plus one for unparseable messages:
    how many of the group's messages broke it and their share of the group.

    Rule rows count parsed messages only, since an unparseable message is
    judged by no rule. All counts come out of one aggregation on the exchange
    group, combined inside every task before the shuffle, and are then
    unpivoted, so each group reports every rule, zeros included."""
    flags = [V.rule_column(i) for i in range(len(rules.rules))]
    kept = settled(assessed, ["exchange", "parseable", *flags])
    parsed = F.col("parseable")
    sums = [
        count_if(parsed & F.col(flag).isNotNull()).alias(f"v{i}") for i, flag in enumerate(flags)
    ]
    per_group = kept.groupBy(exchange_group(F.col("exchange")).alias("exchange")).agg(
        F.count(F.lit(1)).alias("messages"), count_if(~parsed).alias("v_parse"), *sums
    )
    entries = [
        F.struct(
            F.lit(rule.name).alias("rule"),
            F.lit(rule.field).alias("field"),
            F.lit(rule.dimension).alias("dimension"),
            F.col(f"v{i}").alias("violations"),
        )
        for i, rule in enumerate(rules.rules)
    ]
    entries.append(
        F.struct(
            F.lit(PARSE_RULE).alias("rule"),
            F.lit(None).cast("string").alias("field"),
            F.lit(M.PARSING_DIMENSION).alias("dimension"),
            F.col("v_parse").alias("violations"),
        )
    )
    rows = per_group.select("exchange", "messages", F.inline(F.array(*entries)))
    return rows.select(
        "exchange", "rule", "field", "dimension", "messages", "violations",
        (F.col("violations") / F.col("messages")).cast("double").alias("share"),
    )


def invalid_values_by_rule(assessed: DataFrame, rules: RuleSet = LISTING_RULES) -> DataFrame:
    """Each distinct value a validity rule rejected, with how often and when."""
    validity = [(i, r) for i, r in enumerate(rules.rules) if r.dimension == VALIDITY]
    needed = ["publish_time", "parseable", *dict.fromkeys(r.field for _, r in validity)]
    needed += [V.rule_column(i) for i, _ in validity]
    parsed = settled(assessed, needed).where(F.col("parseable"))
    hits = F.array(
        *[
            F.struct(
                F.lit(rule.name).alias("rule"),
                F.lit(rule.field).alias("field"),
                F.col(rule.field).alias("value"),
                F.col(V.rule_column(i)).isNotNull().alias("hit"),
            )
            for i, rule in validity
        ]
    )
    exploded = parsed.select("publish_time", F.inline(F.filter(hits, lambda h: h["hit"])))
    return exploded.groupBy("rule", "field", "value").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.min("publish_time").alias("first_seen"),
        F.max("publish_time").alias("last_seen"),
    )


def top_failing_symbols(assessed: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` present symbols with the most validation failures; ties go
    to the smaller symbol in code-point order."""
    failing = validation_failures(assessed, ["symbol", "publish_time", "_missing_symbol"]).where(
        ~F.col("_missing_symbol")
    )
    counted = failing.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("failures"),
        F.max("publish_time").alias("last_failed_at"),
    )
    leaders = counted.orderBy(F.col("failures").desc(), F.col("symbol").asc()).limit(top)
    rank = F.row_number().over(
        Window.partitionBy(F.lit(0)).orderBy(F.col("failures").desc(), F.col("symbol").asc())
    )
    return leaders.select(rank.cast("int").alias("rank"), "symbol", "failures", "last_failed_at")


def persistent_failures(assessed: DataFrame) -> DataFrame:
    """Per (symbol, mic): validation failures, on how many UTC days, and when
    the defect was first and last seen."""
    failing = validation_failures(assessed, ["symbol", "mic", "publish_time"])
    return failing.groupBy("symbol", "mic").agg(
        F.count(F.lit(1)).alias("failures"),
        F.countDistinct(utc_day(F.col("publish_time"))).alias("failing_days"),
        F.min("publish_time").alias("first_failed_at"),
        F.max("publish_time").alias("last_failed_at"),
    )


def distinct_failing_symbols_approx(assessed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day, a HyperLogLog++ estimate (relative standard deviation
    ``rsd``) of distinct symbols among validation failures. The sketches are
    merged across tasks, so no task holds a day's symbols."""
    failing = validation_failures(assessed, ["symbol", "publish_time"]).where(
        F.col("symbol").isNotNull()
    )
    return failing.groupBy(utc_day(F.col("publish_time")).alias("day")).agg(
        F.approx_count_distinct("symbol", rsd).cast("double").alias("distinct_symbols")
    )


def valid_listings_by_mic(assessed: DataFrame) -> DataFrame:
    """Per ``mic`` text of valid messages: rows, distinct symbols, first and
    last publish time."""
    kept = valid_messages(assessed, ["mic", "symbol", "publish_time"])
    return kept.groupBy("mic").agg(
        F.count(F.lit(1)).alias("valid_rows"),
        F.countDistinct("symbol").alias("distinct_symbols"),
        F.min("publish_time").alias("first_seen"),
        F.max("publish_time").alias("last_seen"),
    )


def latest_valid_listing(assessed: DataFrame) -> DataFrame:
    """The latest valid version of each (symbol, mic) listing.

    Messages are first reduced to the distinct combinations of the ten fields
    (NULLs equal), which ``versions`` counts. Their latest place in the feed is
    one number, made of publish time and message id, so that this large step
    aggregates by hash without sorting; only the versions are compared as rows.
    """
    fields = Q.field_texts()
    kept = valid_messages(assessed, [*fields, "publish_time", "message_id"])
    time = F.unix_micros("publish_time").cast("decimal(18,0)")
    place = time * F.lit("1" + "0" * 19).cast("decimal(20,0)") + F.col("message_id").cast("decimal(19,0)")
    versions = kept.groupBy(*fields).agg(
        F.max(place.cast("decimal(38,0)")).alias("_place"),
        F.min("publish_time").alias("first_seen"),
        F.max("publish_time").alias("last_seen"),
    )
    others = [name for name in fields if name not in ("symbol", "mic")]
    grouped = versions.groupBy("symbol", "mic").agg(
        F.max(F.struct("_place", "last_seen", *others)).alias("_latest"),
        F.min("first_seen").alias("first_seen"),
        F.count(F.lit(1)).alias("versions"),
    )
    return grouped.select(
        *[F.col(f"_latest.{name}").alias(name) if name in others else F.col(name) for name in fields],
        "first_seen",
        F.col("_latest.last_seen").alias("last_seen"),
        "versions",
    )


def redelivery_counts(messages: DataFrame) -> DataFrame:
    """Message ids delivered more than once, with their delivery count."""
    counted = messages.groupBy("message_id").agg(F.count(F.lit(1)).alias("deliveries"))
    return counted.where(F.col("deliveries") > 1)
