"""Company financials jobs: current statement lines, the financials table and its reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


from tradelens.jobs.common import table
from tradelens.plans import financials as finplans
from tradelens.plans.revisions import read_current_lines, statement_table
from tradelens.schemas import FINANCIALS
from tradelens.session import run_folder
from tradelens.sources.sinks import write_csv


def financials_table(spark: SparkSession, base: str, strict: bool = True) -> DataFrame:
    """The financials table as a lazy plan, rows without any measure dropped."""
    fin = finplans.financials(table(spark, base, "statement_lines"),
                              table(spark, base, "companies"), strict=strict)
    return finplans.drop_all_null(fin, ["revenue_b", "rd_spend_b", "capex_b"])


def build_financials(spark: SparkSession, base: str) -> DataFrame:
    """Build the financials table, export it as CSV sorted by ticker and fiscal year, and
    return the export read back.  Rows dropped for having no measure are counted while
    the export runs."""
    folder = run_folder(spark, "financials")
    export = export_financials(spark, base, folder)
    return (spark.read.schema(FINANCIALS).option("header", True).option("escape", '"').option("nullValue", "\\N")
            .csv(export))


def export_financials(spark: SparkSession, base: str, folder: str) -> str:
    """Write the financials CSV export (sorted by ticker and fiscal year) under ``folder``
    and, beside it, a one-row report of rows built and rows dropped for having no
    measure.  (The sorted export samples its input before writing, so the counts come
    from their own aggregate rather than from observing the export.)  Returns the CSV
    path."""
    measures = ["revenue_b", "rd_spend_b", "capex_b"]
    fin = finplans.financials(table(spark, base, "statement_lines"), table(spark, base, "companies"))
    no_measure = F.col(measures[0]).isNull()
    for c in measures[1:]:
        no_measure = no_measure & F.col(c).isNull()
    report = fin.agg(F.count(F.lit(1)).alias("rows_built"),
                     F.count_if(no_measure).alias("dropped_all_null"))
    report.write.mode("overwrite").parquet(f"{folder}/drop_report")
    path = f"{folder}/company_financials_csv"
    write_csv(finplans.drop_all_null(fin, measures), path, order_by=["ticker", "fiscal_year"])
    return path


def pivot_statements(spark: SparkSession, base: str) -> DataFrame:
    """Current revenue, gross profit, R&D and capex per company period, in local currency."""
    return finplans.pivot_statements(finplans.current_lines(table(spark, base, "statement_lines")))


def align_statements(spark: SparkSession, base: str) -> DataFrame:
    """Which company periods strict and lenient statement alignment keep."""
    return finplans.period_alignment(table(spark, base, "statement_lines"))


def gross_margin(spark: SparkSession, base: str) -> DataFrame:
    """Gross margin per company and fiscal year."""
    return finplans.gross_margin(finplans.current_lines(table(spark, base, "statement_lines")))


def capex_cycle(spark: SparkSession, base: str) -> DataFrame:
    """Equipment revenue against fab capex and R&D per fiscal year."""
    return finplans.capex_cycle(financials_table(spark, base))


def flag_recipients(spark: SparkSession, base: str) -> DataFrame:
    """Each listed company with the subsidy awards matched to it by name."""
    return finplans.flag_recipients(table(spark, base, "companies"),
                                    table(spark, base, "subsidy_awards"))


def recipient_capex_comparison(spark: SparkSession, base: str) -> DataFrame:
    """Capex of award recipients against non-recipients per type and fiscal year."""
    recipients = finplans.flag_recipients(table(spark, base, "companies"),
                                          table(spark, base, "subsidy_awards"))
    return finplans.recipient_capex_comparison(financials_table(spark, base), recipients)


def financials_summary(spark: SparkSession, base: str, year: int = 2024) -> DataFrame:
    """Mean revenue and capex per company type for one year, with table-wide counts."""
    return finplans.financials_summary(financials_table(spark, base), year=year)


def upsert_statement_restatements(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Merge the fetched statement lines into the current table and read it back.

    ``folder`` keeps the table for later calls; without one, every call starts a new table.
    """
    current = statement_table(spark, folder or run_folder(spark, "statement_lines"))
    current.merge(table(spark, base, "statement_lines"))
    return read_current_lines(current)


