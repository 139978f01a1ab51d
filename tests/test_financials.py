import datetime as dt

from tests import rows as R
from tradelens.plans import financials as fin

D = dt.date
AT = dt.datetime(2025, 1, 1)
LATER = dt.datetime(2025, 6, 1)


def _companies(spark):
    return R.companies(spark, [
        ("KR1", "Korea Fab", "foundry", 1, "Seoul", 1990, "KRW"),
        ("US1", "US Tools", "equipment", 2, "Austin", 1980, "USD"),
        ("JP1", "Japan Memory", "memory", 3, "Tokyo", 1970, "JPY"),
    ])


def test_conversion_zero_and_capex_sign(spark):
    lines = R.statement_lines(spark, [
        ("KR1", D(2024, 12, 31), "income", "Total Revenue", 2.6e12, AT),
        ("KR1", D(2024, 12, 31), "income", "Research And Development", 0.0, AT),
        ("KR1", D(2024, 12, 31), "cashflow", "Capital Expenditure", -1.3e12, AT),
    ])
    row = fin.financials(lines, _companies(spark)).first()
    assert (row.revenue_b, row.rd_spend_b, row.capex_b) == (2.0, None, 1.0)
    assert row.currency_note == "USD_billions_converted_from_KRW_at_1300"
    assert row.fiscal_year == 2024


def test_all_null_measures_are_dropped_and_unknown_currency_is_null(spark):
    lines = R.statement_lines(spark, [
        ("US1", D(2023, 12, 31), "income", "Total Revenue", float("nan"), AT),
        ("US1", D(2023, 12, 31), "income", "Research And Development", 0.0, AT),
        ("US1", D(2024, 12, 31), "income", "Total Revenue", 5e9, AT),
        ("JP1", D(2024, 3, 31), "income", "Total Revenue", 5e11, AT),
    ])
    table = fin.drop_all_null(fin.financials(lines, _companies(spark)),
                              ["revenue_b", "rd_spend_b", "capex_b"])
    got = {(r.ticker, r.fiscal_year): r.revenue_b for r in table.collect()}
    assert got == {("US1", 2024): 5.0}


def test_strict_alignment_drops_a_year_without_capex(spark):
    lines = R.statement_lines(spark, [
        ("US1", D(2023, 12, 31), "income", "Total Revenue", 1e9, AT),
        ("US1", D(2023, 12, 31), "cashflow", "Capital Expenditure", -1e8, AT),
        ("US1", D(2024, 12, 31), "income", "Total Revenue", 2e9, AT),
    ])
    strict = {r.fiscal_year for r in fin.financials(lines, _companies(spark)).collect()}
    lenient = {r.fiscal_year for r in fin.financials(lines, _companies(spark), strict=False).collect()}
    assert strict == {2023} and lenient == {2023, 2024}


def test_restatement_latest_fetch_wins_and_repeats_count_once(spark):
    lines = R.statement_lines(spark, [
        ("US1", D(2024, 12, 31), "income", "Total Revenue", 1e9, AT),
        ("US1", D(2024, 12, 31), "income", "Total Revenue", 1e9, AT),
        ("US1", D(2024, 12, 31), "income", "Total Revenue", 3e9, LATER),
    ])
    cur = fin.current_lines(lines).first()
    assert cur.amount == 3e9 and cur.fetches == 2


def test_pivot_keeps_sign_nan_and_absent_lines(spark):
    lines = R.statement_lines(spark, [
        ("US1", D(2024, 12, 31), "income", "Total Revenue", float("nan"), AT),
        ("US1", D(2024, 12, 31), "cashflow", "Capital Expenditure", -5.0, AT),
        ("US1", D(2024, 12, 31), "cashflow", "Total Revenue", 7.0, AT),
    ])
    row = fin.pivot_statements(fin.current_lines(lines)).first()
    assert row.total_revenue != row.total_revenue
    assert row.capital_expenditure == -5.0
    assert row.gross_profit is None


def test_gross_margin_nulls(spark):
    lines = R.statement_lines(spark, [
        ("US1", D(2024, 12, 31), "income", "Total Revenue", 200.0, AT),
        ("US1", D(2024, 12, 31), "income", "Gross Profit", 50.0, AT),
        ("KR1", D(2024, 12, 31), "income", "Total Revenue", 0.0, AT),
        ("KR1", D(2024, 12, 31), "income", "Gross Profit", 50.0, AT),
    ])
    got = {r.ticker: r.gross_margin_pct for r in fin.gross_margin(fin.current_lines(lines)).collect()}
    assert got == {"US1": 25.0, "KR1": None}


def test_summary_means_round_half_up_exactly(spark):
    table = spark.createDataFrame([
        ("A", "N", "foundry", 2024, 1.0, None, 0.001, "USD_billions"),
        ("B", "N", "foundry", 2024, 1.001, None, 0.002, "USD_billions"),
        ("C", "N", "foundry", 2023, 9.0, None, None, "USD_billions"),
    ], "ticker string, company_name string, company_type string, fiscal_year int, "
       "revenue_b double, rd_spend_b double, capex_b double, currency_note string")
    row = fin.financials_summary(table, 2024).first()
    # (1.0 + 1.001) / 2 = 1.0005 rounds half-up to 1.001; (0.001 + 0.002) / 2 = 0.0015 to 0.002.
    assert (row.companies, row.mean_revenue_b, row.mean_capex_b) == (2, 1.001, 0.002)
    assert row.fiscal_years == [2023, 2024] and row.tickers == 3


def test_recipients_match_by_trimmed_lower_name_without_multiplying(spark):
    companies = _companies(spark)
    awards = R.awards(spark, [
        (1, " korea FAB ", "AA", None, "memory", 1.5, 1.0, "finalized", None, None, 2026, None),
        (1, " korea FAB ", "AA", None, "memory", 1.5, 1.0, "finalized", None, None, 2026, None),
        (2, "Korea Fab", "BB", None, "memory", 0.5, 0.0, "proposed", None, None, 2027, None),
    ])
    got = {r.ticker: (r.is_recipient, r.awards, r.announced_b)
           for r in fin.flag_recipients(companies, awards).collect()}
    assert got == {"KR1": (True, 2, 2.0), "US1": (False, 0, 0.0), "JP1": (False, 0, 0.0)}
