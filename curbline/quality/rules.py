"""Audit the cleaning rules and quarantine the trips they reject."""

from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, expr, lit, posexplode, when

from curbline.session import run_concurrently
from curbline.sources.tables import write_table
from curbline.trips.cleaning import DEFAULT_RULES, CleaningRules
from curbline.trips.enrichment import enrich_trips, attach_route_labels


class ReconciliationError(RuntimeError):
    """Raised when rows are lost or duplicated between a job's input and its outputs."""


def audit_rules(
    raw_trips: DataFrame, zones: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Count trips that fail each rule, fail only that rule, and remain after it, per monthly file.

    Trips are pre-aggregated by a bitmask of the rules they fail, so only the aggregated counts
    are exploded to one row per rule.
    """
    failures = _build_failure_conditions(rules)
    mask = reduce(
        add, [fails.cast("int") * 2**i for i, fails in enumerate(failures.values())]
    )
    mask_counts = (
        attach_route_labels(raw_trips, zones, keep_unlisted=True)
        .groupBy("source_month", mask.alias("mask"))
        .count()
        .select("*", posexplode(lit(list(failures))).alias("position", "rule_name"))
    )

    def count_trips_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    failure_mask = col("mask")
    rule_bit = expr("shiftleft(1, position)")
    rule_no = (col("position") + 1).alias("rule_no")
    return mask_counts.groupBy("source_month", rule_no, "rule_name").agg(
        count_trips_where(failure_mask.bitwiseAND(rule_bit) != 0).alias("failing"),
        count_trips_where(failure_mask == rule_bit).alias("failing_only"),
        count_trips_where(failure_mask.bitwiseAND(2 * rule_bit - 1) == 0).alias(
            "remaining"
        ),
    )


def rejected_trips(
    raw_trips: DataFrame, zones: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return raw trips that fail any rule, listing all failed rule names in ``reasons``."""
    failures = _build_failure_conditions(rules)
    reasons = concat_ws(",", *[when(fails, name) for name, fails in failures.items()])
    return (
        attach_route_labels(raw_trips, zones, keep_unlisted=True)
        .filter(reduce(or_, failures.values()))
        .select(*raw_trips.columns, reasons.alias("reasons"))
    )


def quarantine_trips(
    raw_trips: DataFrame,
    zones: DataFrame,
    output_dir: str,
    rules: CleaningRules = DEFAULT_RULES,
) -> tuple[DataFrame, DataFrame]:
    """Write the ``accepted`` and ``rejected`` tables under ``output_dir`` and return them.

    The tables are computed independently, so reconciling their row counts against the input
    can detect lost or duplicated rows.
    """
    transforms = {"accepted": enrich_trips, "rejected": rejected_trips}

    def write_output(name: str) -> DataFrame:
        return write_table(
            transforms[name](raw_trips, zones, rules), f"{output_dir}/{name}"
        )

    accepted_df, rejected_df = run_concurrently(
        raw_trips.sparkSession, write_output, transforms
    )
    rows_written = accepted_df.count() + rejected_df.count()
    rows_read = raw_trips.count()
    if rows_written != rows_read:
        raise ReconciliationError(
            f"Read {rows_read} trips, but accepted or rejected {rows_written}."
        )
    return accepted_df, rejected_df


def _build_failure_conditions(rules: CleaningRules) -> dict[str, Column]:
    """Build failure predicates for labelled raw trips in rule order, with the zone lookup last."""
    zones_matched = col("pulocation").isNotNull() & col("dolocation").isNotNull()
    conditions = rules.conditions() | {"lookup": zones_matched}
    return {name: ~coalesce(passes, lit(False)) for name, passes in conditions.items()}
