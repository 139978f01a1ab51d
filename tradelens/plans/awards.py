"""Subsidy awards: the award panel's scorecard, timeline, state split and listing.

Awards are keyed in by hand, so a row can be entered twice; every report first keeps one
row per award id (the copies are identical).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.functions.money import as_decimal, exact_sum, positive_number, ratio
from tradelens.functions.text import clean_lower, split_list
from tradelens.operators.linkage import best_matches, plain_name
from tradelens.operators.ranking import number_in_order, ranked_shares
from tradelens.plans.financials import distinct_awards

AMOUNT_SCALE = 6
LISTING_COLUMNS = ["company", "state", "chips_type", "announced_amount_b", "finalized_amount_b",
                   "status", "expected_completion"]
# Programme budget in USD billions that headline amounts are set against.
PROGRAMME_BUDGET_B = 39.0
ACTIVE_STATES = ("yes", "partial")


def _amount_sum(c: str) -> Column:
    return F.coalesce(exact_sum(c, AMOUNT_SCALE), F.lit(0).cast("decimal(38,6)"))


def award_scorecard(awards: DataFrame) -> DataFrame:
    """Counts, amounts and funding gap per status and chip type, per status, and overall.

    ``level`` is 0 for a status and chip type, 1 for a status subtotal and 2 for the
    grand total.
    """
    grouped = (distinct_awards(awards).rollup("status", "chips_type")
               .agg(F.count(F.lit(1)).alias("awards"),
                    _amount_sum("announced_amount_b").alias("_announced"),
                    _amount_sum("finalized_amount_b").alias("_finalized"),
                    F.grouping_id().alias("_g")))
    level = F.when(F.col("_g") == 0, 0).when(F.col("_g") == 1, 1).otherwise(2)
    return grouped.select(
        "status", "chips_type", level.cast("int").alias("level"), "awards",
        F.col("_announced").cast("double").alias("announced_b"),
        F.col("_finalized").cast("double").alias("finalized_b"),
        (F.col("_announced") - F.col("_finalized")).cast("double").alias("gap_b"),
    )


def award_timeline(awards: DataFrame) -> DataFrame:
    """Per expected completion year: awards, unsigned awards and mean days to signature."""
    days = F.datediff("date_finalized", "date_proposed")
    return (distinct_awards(awards).groupBy("expected_completion")
            .agg(F.count(F.lit(1)).alias("awards"),
                 F.count_if(F.col("date_finalized").isNull()).alias("open_awards"),
                 ratio(F.sum(days), F.count(days)).alias("mean_days_to_sign")))


def state_list(state: Column) -> Column:
    """The states an award lists; a null state is one null entry, and 'TBD' is a state."""
    return F.when(state.isNull(), F.array(F.lit(None).cast("string"))).otherwise(
        split_list(state, "/"))


def award_states(awards: DataFrame) -> DataFrame:
    """One row per listed state: distinct awards naming it and their full announced sum.

    An award listing a state twice counts once there.  The hot state is summed with
    partial aggregation on each task, so its many awards never gather in one place.
    """
    per_award = (distinct_awards(awards)
                 .select("award_id", "announced_amount_b",
                         F.explode(state_list(F.col("state"))).alias("state"))
                 .dropDuplicates(["award_id", "state"]))
    return (per_award.groupBy("state")
            .agg(F.count(F.lit(1)).alias("awards"),
                 exact_sum("announced_amount_b", AMOUNT_SCALE).cast("double").alias("announced_b")))


def award_state_gap(awards: DataFrame) -> DataFrame:
    """Per listed state: awards, announced and finalized amounts and the gap between them,
    showing where promised funding has not been signed.  Multi-state awards count in full
    in each state they list, as in ``award_states``."""
    per_award = (distinct_awards(awards)
                 .select("award_id", "announced_amount_b", "finalized_amount_b",
                         F.explode(state_list(F.col("state"))).alias("state"))
                 .dropDuplicates(["award_id", "state"]))
    grouped = per_award.groupBy("state").agg(
        F.count(F.lit(1)).alias("awards"),
        _amount_sum("announced_amount_b").alias("_announced"),
        _amount_sum("finalized_amount_b").alias("_finalized"))
    return grouped.select(
        "state", "awards", F.col("_announced").cast("double").alias("announced_b"),
        F.col("_finalized").cast("double").alias("finalized_b"),
        (F.col("_announced") - F.col("_finalized")).cast("double").alias("gap_b"),
        ratio(F.col("_finalized"), F.col("_announced")).alias("finalized_share"))


def award_company_concentration(awards: DataFrame) -> DataFrame:
    """Each recipient's awards, announced amount, share and rank within a chip type, to show how
    much goes to the largest ones.  Case and padding of names don't matter."""
    totals = (awards.dropDuplicates().where(positive_number("announced_amount_b"))
              .groupBy("chips_type", clean_lower(F.col("company")).alias("company"))
              .agg(F.count(F.lit(1)).alias("awards"),
                   exact_sum("announced_amount_b", AMOUNT_SCALE).alias("_announced")))
    return ranked_shares(totals, ["chips_type"], "company", "_announced").select(
        "chips_type", "company", "awards", F.col("_announced").cast("double").alias("announced_b"),
        "share", "rank", "cumulative_share")


def award_listing(awards: DataFrame) -> DataFrame:
    """The award panel: seven columns, largest announced amount first, numbered."""
    rows = distinct_awards(awards).select("award_id", F.trim("company").alias("company"),
                                          *LISTING_COLUMNS[1:])
    numbered = number_in_order(rows, [F.col("announced_amount_b").desc_nulls_last(),
                                      F.col("award_id").asc()])
    return numbered.select("position", "award_id", *LISTING_COLUMNS)


def headline_metrics(awards: DataFrame, scenarios: DataFrame,
                     budget_b: float = PROGRAMME_BUDGET_B) -> DataFrame:
    """Amount awarded against the programme budget, and scenarios already active."""
    distinct = distinct_awards(awards)
    money = distinct.agg(
        _amount_sum_when("announced_amount_b", F.col("status") != "proposed").alias("a"),
        _amount_sum("finalized_amount_b").alias("f"),
    )
    budget = F.lit(float(budget_b))
    money_rows = money.select(F.explode(F.array(
        F.struct(F.lit("announced_non_proposed_b").alias("metric"),
                 F.col("a").cast("double").alias("value"), budget.alias("total")),
        F.struct(F.lit("finalized_b").alias("metric"),
                 F.col("f").cast("double").alias("value"), budget.alias("total")),
    )).alias("m")).select("m.*")
    active = clean_lower(F.col("scenario_already_active")).isin(*ACTIVE_STATES)
    scen = scenarios.agg(
        F.count_distinct(F.when(active, F.col("scenario_code"))).cast("double").alias("value"),
        F.count_distinct("scenario_code").cast("double").alias("total"),
    ).select(F.lit("active_scenarios").alias("metric"), "value", "total")
    return money_rows.unionByName(scen)


def _amount_sum_when(c: str, cond: Column) -> Column:
    return F.coalesce(F.sum(F.when(cond, as_decimal(c, AMOUNT_SCALE))),
                      F.lit(0).cast("decimal(38,6)"))


def award_rules() -> list[tuple[str, Column]]:
    """Rules a hand-keyed award row must keep, in the order they are checked."""
    return [
        ("negative_amount", (F.col("announced_amount_b") < 0) | (F.col("finalized_amount_b") < 0)),
        ("finalized_above_announced", F.col("finalized_amount_b") > F.col("announced_amount_b")),
        ("signed_before_proposed", F.col("date_finalized") < F.col("date_proposed")),
        ("signed_without_date", F.col("status").isin("finalized", "renegotiating")
         & F.col("date_finalized").isNull()),
    ]


def first_broken_rule(rules: list[tuple[str, Column]]) -> Column:
    """The name of the first rule whose test is true; a null comparison breaks nothing."""
    expr = None
    for name, broken in rules:
        test = F.coalesce(broken, F.lit(False))
        expr = F.when(test, name) if expr is None else expr.when(test, name)
    return expr


def curate_awards(awards: DataFrame) -> DataFrame:
    """Distinct award rows, company trimmed, with the first broken rule in ``reason``."""
    rows = awards.dropDuplicates().withColumn("company", F.trim("company"))
    return rows.withColumn("reason", first_broken_rule(award_rules()))


def quarantine_summary(curated: DataFrame, table: str) -> DataFrame:
    """Rows per broken rule of a curated load (null reason: clean rows)."""
    return curated.groupBy("reason").agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(table).alias("table_name"), "reason", "rows")


def match_recipients(awards: DataFrame, companies: DataFrame, min_similarity: float) -> DataFrame:
    """The listed company behind each award recipient, also where the name is spelled differently or shortened.

    One row per distinct recipient name; ``companies`` counts the listed companies of the matched name.
    """
    wanted = awards.select(plain_name("company").alias("name"), F.lit(1).alias("wanted"), F.lit(0).alias("listed"))
    listed = companies.select(plain_name("company_name").alias("name"), F.lit(0).alias("wanted"), F.lit(1).alias("listed"))
    names = wanted.unionByName(listed).where("name != ''").groupBy("name").agg(
        (F.max("wanted") > 0).alias("wanted"), (F.sum("listed") > 0).alias("listed"), F.sum("listed").alias("companies"))
    counts = names.where("listed").select(F.col("name").alias("matched_name"), "companies")
    return (names.where("wanted").select("name").join(best_matches(names, min_similarity), "name", "left")
            .join(counts, "matched_name", "left")
            .select(F.col("name").alias("recipient"), "matched_name", "similarity",
                    F.coalesce("companies", F.lit(0)).cast("bigint").alias("companies")))
