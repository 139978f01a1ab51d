"""Company statements to the financials table, and the questions asked of it.

Statement lines arrive long (one row per company, period, statement and line) from a
market-data service, may be fetched again with restated amounts, and are reported in
the company's own currency.  Everything here stays in that long form until a single
pivoting aggregate per company period, so one plan covers every company at once.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelens.functions.money import as_decimal, exact_sum, outflow_to_positive, ratio, zero_to_null

LINE_KEY = ["ticker", "period_end", "statement", "line_item"]
PERIOD_KEY = ["ticker", "period_end"]

# Pivoted measures: output column -> (statement, line item).
PIVOT_LINES = {
    "total_revenue": ("income", "Total Revenue"),
    "gross_profit": ("income", "Gross Profit"),
    "research_development": ("income", "Research And Development"),
    "capital_expenditure": ("cashflow", "Capital Expenditure"),
}
CAPEX_LINE = PIVOT_LINES["capital_expenditure"]

# Local currency units per USD used for conversion; other currencies are not converted.
RATES = {"USD": 1, "KRW": 1300, "NTD": 31}

BILLION = 1e9
DIGITS = 3
FAB_TYPES = ("foundry", "memory")
EQUIPMENT_TYPE = "equipment"


def current_lines(lines: DataFrame) -> DataFrame:
    """One row per statement line with the amount of its latest fetch.

    ``fetches`` counts the distinct fetch times of the line; exact repeats count once.
    NaN and null amounts are kept as they are.
    """
    return (lines.groupBy(*LINE_KEY)
                 .agg(F.max(F.struct("fetched_at", "amount")).alias("_c"),
                      F.count_distinct("fetched_at").alias("fetches"))
                 .select(*LINE_KEY, "_c.amount", "_c.fetched_at", "fetches"))


def _is_line(statement: str, line: str) -> Column:
    return (F.col("statement") == statement) & (F.col("line_item") == line)


def pivot_statements(current: DataFrame) -> DataFrame:
    """One row per company period with revenue, gross profit, R&D and capex as columns.

    Each period has at most one current row per line, so ``max`` just picks it (NaN,
    zero and sign included); an absent line gives null.
    """
    return current.groupBy(*PERIOD_KEY).agg(*[
        F.max(F.when(_is_line(stmt, line), F.col("amount"))).alias(name)
        for name, (stmt, line) in PIVOT_LINES.items()
    ])


def period_alignment(lines: DataFrame) -> DataFrame:
    """Per company period: which statements it has, and whether strict alignment keeps it.

    A company that reports a capex line in any period loses the periods where that line
    is missing; lenient alignment keeps every period.  The per-company flag is a window
    over the company's few periods, computed after the lines are grouped by period.
    """
    per_period = lines.groupBy(*PERIOD_KEY).agg(
        F.count_if(F.col("statement") == "income").alias("_income"),
        (F.count_if(F.col("statement") == "cashflow") > 0).alias("has_cashflow"),
        (F.count_if(_is_line(*CAPEX_LINE)) > 0).alias("has_capex_here"),
    )
    has_line = F.max("has_capex_here").over(Window.partitionBy("ticker"))
    flagged = per_period.withColumn("has_capex_line", has_line)
    return (flagged.where(F.col("_income") > 0)
                   .select(*PERIOD_KEY, "has_cashflow", "has_capex_line", "has_capex_here",
                           (~F.col("has_capex_line") | F.col("has_capex_here")).alias("kept_strict"),
                           F.lit(True).alias("kept_lenient")))


def latest_period_per_year(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Per company and calendar year of ``period_end``, the row of the latest period."""
    cols = list(columns)
    return (df.groupBy("ticker", F.year("period_end").cast("int").alias("fiscal_year"))
              .agg(F.max(F.struct("period_end", *cols)).alias("_p"))
              .select("ticker", "fiscal_year", *[F.col(f"_p.{c}").alias(c) for c in cols]))


def gross_margin(current: DataFrame) -> DataFrame:
    """Gross profit as a percentage of revenue per company and fiscal year, unrounded."""
    per_year = latest_period_per_year(pivot_statements(current), ["gross_profit", "total_revenue"])
    gp, rev = F.col("gross_profit"), F.col("total_revenue")
    usable = gp.isNotNull() & rev.isNotNull() & ~F.isnan(gp) & ~F.isnan(rev) & (rev != 0)
    return per_year.select("ticker", "fiscal_year",
                           F.when(usable, F.lit(100.0) * gp / rev).alias("gross_margin_pct"))


def rate_of(currency: Column, rates: Mapping[str, float] = RATES) -> Column:
    """Units of ``currency`` per USD, from a literal map; null for an unknown currency."""
    pairs = []
    for code, rate in rates.items():
        pairs += [F.lit(code), F.lit(float(rate))]
    return F.element_at(F.create_map(*pairs), currency)


def currency_note(currency: Column, rates: Mapping[str, float] = RATES) -> Column:
    """``USD_billions``, or ``USD_billions_converted_from_<CUR>_at_<rate>``."""
    expr = None
    for code, rate in rates.items():
        text = "USD_billions" if code == "USD" else f"USD_billions_converted_from_{code}_at_{rate:g}"
        expr = F.when(currency == code, text) if expr is None else expr.when(currency == code, text)
    return expr


def to_usd_billions(amount: Column, rate: Column) -> Column:
    """Local currency to USD billions, half-up at three decimals; null stays null."""
    return F.round(amount / (F.lit(BILLION) * rate), DIGITS)


def financials(lines: DataFrame, companies: DataFrame, rates: Mapping[str, float] = RATES,
               strict: bool = True) -> DataFrame:
    """The eight-column financials table: one row per listed company and fiscal year.

    Current lines are pivoted per period; only periods with income lines count, and with
    ``strict`` a company that reports capex loses the periods without it.  The latest
    period of a calendar year wins.  Zero and NaN amounts are missing; capex is reported
    as a positive outflow; amounts become USD billions at the currency's rate.
    """
    current = current_lines(lines)
    # One aggregate per company period gives both the pivoted measures and the flags
    # strict alignment needs; the per-company capex flag is a window over the company's
    # periods, whose partitioning the per-year step below reuses.
    per_period = current.groupBy(*PERIOD_KEY).agg(
        *[F.max(F.when(_is_line(stmt, line), F.col("amount"))).alias(name)
          for name, (stmt, line) in PIVOT_LINES.items()],
        (F.count_if(F.col("statement") == "income") > 0).alias("_has_income"),
        (F.count_if(_is_line(*CAPEX_LINE)) > 0).alias("_capex_here"),
    )
    capex_line = F.max("_capex_here").over(Window.partitionBy("ticker"))
    flagged = per_period.withColumn("_capex_line", capex_line)
    keep = F.col("_has_income")
    if strict:
        keep = keep & (~F.col("_capex_line") | F.col("_capex_here"))
    per_year = latest_period_per_year(
        flagged.where(keep), ["total_revenue", "research_development", "capital_expenditure"])
    listed = companies.select("ticker", "company_name", "company_type", "reporting_currency")
    joined = per_year.join(listed, "ticker", "inner")
    rate = rate_of(F.col("reporting_currency"), rates)
    revenue = zero_to_null("total_revenue")
    rd = zero_to_null("research_development")
    capex = outflow_to_positive(zero_to_null("capital_expenditure"))
    return joined.select(
        "ticker", "company_name", "company_type", "fiscal_year",
        to_usd_billions(revenue, rate).alias("revenue_b"),
        to_usd_billions(rd, rate).alias("rd_spend_b"),
        to_usd_billions(capex, rate).alias("capex_b"),
        currency_note(F.col("reporting_currency"), rates).alias("currency_note"),
    )


def drop_all_null(df: DataFrame, measures: Iterable[str]) -> DataFrame:
    """Drop rows whose measures are all missing (null or NaN)."""
    return df.na.drop(how="all", subset=list(measures))


def _billions_sum(c: str) -> Column:
    return exact_sum(c, DIGITS)


def capex_cycle(fin: DataFrame) -> DataFrame:
    """Per fiscal year: equipment makers' revenue against fab makers' capex and R&D, with
    year-on-year change against the previous fiscal year."""
    equipment = F.col("company_type") == EQUIPMENT_TYPE
    fab = F.col("company_type").isin(*FAB_TYPES)
    yearly = fin.groupBy("fiscal_year").agg(
        F.sum(F.when(equipment, as_decimal("revenue_b", DIGITS))).alias("_rev"),
        F.sum(F.when(fab, as_decimal("capex_b", DIGITS))).alias("_capex"),
        F.sum(F.when(fab, as_decimal("rd_spend_b", DIGITS))).alias("_rd"),
        F.count_if(equipment & F.col("revenue_b").isNotNull()).alias("equipment_companies"),
        F.count_if(fab & F.col("capex_b").isNotNull()).alias("fab_companies"),
    )
    # One row per fiscal year, so the ordered window over all of them is tiny.
    by_year = Window.orderBy("fiscal_year")
    after_prior = F.lag("fiscal_year").over(by_year) == F.col("fiscal_year") - 1
    both = yearly.select(
        "*",
        F.when(after_prior, F.lag("_rev").over(by_year)).alias("_prev_rev"),
        F.when(after_prior, F.lag("_capex").over(by_year)).alias("_prev_capex"),
    )

    def change(this: str, before: str) -> Column:
        usable = F.col(this) != 0
        return F.when(usable, F.lit(100.0) * ratio(F.col(this) - F.col(before), F.col(before)))

    return both.select(
        "fiscal_year",
        F.col("_rev").cast("double").alias("equipment_revenue_b"),
        F.col("_capex").cast("double").alias("fab_capex_b"),
        F.col("_rd").cast("double").alias("fab_rd_b"),
        "equipment_companies", "fab_companies",
        change("_rev", "_prev_rev").alias("revenue_yoy_pct"),
        change("_capex", "_prev_capex").alias("capex_yoy_pct"),
    )


def award_name_key(c: Column) -> Column:
    """Names match when trimmed and lower-cased names are equal."""
    return F.lower(F.trim(c))


def distinct_awards(awards: DataFrame) -> DataFrame:
    """One row per award id; a row keyed in twice is an exact copy, so either one serves."""
    return awards.dropDuplicates(["award_id"])


def flag_recipients(companies: DataFrame, awards: DataFrame, more: Sequence[str] = ()) -> DataFrame:
    """Each listed company with the awards matched to it by name, never multiplying rows.

    Awards are reduced to one row per name first, so the join to companies is one-to-one
    on the name key whatever the number of awards.  ``more`` names further company columns to keep.
    """
    per_name = (distinct_awards(awards)
                .groupBy(award_name_key(F.col("company")).alias("_key"))
                .agg(F.count(F.lit(1)).alias("_awards"),
                     exact_sum("announced_amount_b", 6).alias("_announced")))
    keyed = companies.withColumn("_key", award_name_key(F.col("company_name")))
    joined = keyed.join(per_name, "_key", "left")
    awards_n = F.coalesce(F.col("_awards"), F.lit(0)).cast("bigint")
    return joined.select(
        "ticker", "company_name", (awards_n > 0).alias("is_recipient"), awards_n.alias("awards"),
        F.coalesce(F.col("_announced").cast("double"), F.lit(0.0)).alias("announced_b"), *more,
    )


def recipient_capex_comparison(fin: DataFrame, recipients: DataFrame) -> DataFrame:
    """Capex of award recipients and non-recipients per company type and fiscal year."""
    flagged = fin.join(recipients.select("ticker", "is_recipient"), "ticker", "left")
    total = _billions_sum("capex_b")
    return (flagged.groupBy("company_type", "is_recipient", "fiscal_year")
                   .agg(F.count(F.lit(1)).alias("companies"),
                        ratio(total, F.count("capex_b")).alias("mean_capex_b"),
                        total.cast("double").alias("total_capex_b")))


def scaled_sum_when(c: str, cond: Column, digits: int = DIGITS) -> Column:
    """Sum of ``c`` where ``cond`` holds, as an integer count of its last decimal place."""
    return F.sum(F.round(F.when(cond, F.col(c)) * (10 ** digits)).cast("bigint"))


def half_up_mean(total: str, count: str, digits: int = DIGITS) -> Column:
    """``total / count`` rounded half-up at ``digits`` decimals, where ``total`` is an
    integer count of the last decimal place; integer division keeps ties exact."""
    unit = float(10 ** digits)
    return F.expr(f"CASE WHEN {count} > 0 THEN sign({total}) * "
                  f"((2 * abs({total}) + {count}) div (2 * {count})) / {unit} END")


def financials_summary(fin: DataFrame, year: int = 2024) -> DataFrame:
    """Per company type for one year: companies, rounded mean revenue and capex; with the
    whole table's distinct fiscal years and ticker count on every row."""
    in_year = F.col("fiscal_year") == F.lit(year)
    per_type = fin.groupBy("company_type").agg(
        F.count_if(in_year).alias("companies"),
        scaled_sum_when("revenue_b", in_year).alias("_rev"),
        F.count(F.when(in_year, F.col("revenue_b"))).alias("_rev_n"),
        scaled_sum_when("capex_b", in_year).alias("_capex"),
        F.count(F.when(in_year, F.col("capex_b"))).alias("_capex_n"),
        F.collect_set("fiscal_year").alias("_years"),
        F.count_distinct("ticker").alias("_tickers"),
    )
    # Each ticker has one company type, so per-type distinct tickers add up; the window
    # spans only the handful of company-type rows.
    everything = Window.partitionBy()
    whole = per_type.select(
        "company_type", "companies",
        half_up_mean("_rev", "_rev_n").alias("mean_revenue_b"),
        half_up_mean("_capex", "_capex_n").alias("mean_capex_b"),
        F.array_sort(F.array_distinct(F.flatten(
            F.collect_list("_years").over(everything)))).alias("fiscal_years"),
        F.sum("_tickers").over(everything).cast("bigint").alias("tickers"))
    return whole.where(F.col("companies") > 0)
