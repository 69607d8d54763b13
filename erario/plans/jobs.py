"""Ledger jobs: each takes a SparkSession and the folder holding the stored
tables, applies the project's fixed parameters, and returns a lazy DataFrame.

Parameters the project fixes: the focus entity 'Porto Alvorada'; the health
('10 -') and education ('12 -') functions; trend years 2020 to 2024; the
health function '10' for the subfunction breakdown; a year is complete when
it has at least 90% of the best-covered year's entities.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from erario.operators import alike_names, analysis, estimates, identity, indicators, quality, refilings, reports, returns
from erario.plans.batch import arrivals_of
from erario.sources import landing
from erario.session import reliable_checkpoint
from erario.sources.tables import read_landing_files, read_ledger, read_table


def _ledger(spark: SparkSession, root: str) -> DataFrame:
    # The account level is derived by the operators that filter on it, so
    # queries that never look at levels do not read the account column.
    return read_ledger(spark, root, classified=False)


def _arrivals(spark: SparkSession, root: str) -> DataFrame:
    """The landing files' ledger rows, parsed once and checkpointed: the merge
    reads them several times."""
    return reliable_checkpoint(arrivals_of(read_landing_files(spark, root)))


def coverage(spark: SparkSession, root: str) -> DataFrame:
    """Distinct reporting entities per year."""
    return indicators.coverage(_ledger(spark, root))


def complete_years(spark: SparkSession, root: str) -> DataFrame:
    """Years with enough entities to compare; the latest is the reference year."""
    return indicators.complete_years(_ledger(spark, root))


def reference_year(spark: SparkSession, root: str) -> DataFrame:
    """The latest complete year, or no row."""
    return indicators.reference_year(_ledger(spark, root))


def distinct_years(spark: SparkSession, root: str) -> DataFrame:
    """The fiscal years present, ascending."""
    return indicators.distinct_years(_ledger(spark, root))


def load_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows and entities per year plus a grand-total row."""
    return indicators.load_audit(_ledger(spark, root))


def classify_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct account label with its level and row count."""
    return indicators.classify_accounts(read_ledger(spark, root, classified=False))


def execution_rate(spark: SparkSession, root: str) -> DataFrame:
    """Paid over committed per entity, function and year."""
    return indicators.execution_rate(_ledger(spark, root))


def execution_rate_top20(spark: SparkSession, root: str) -> DataFrame:
    """The first twenty execution-rate rows in the indicator's order."""
    return indicators.execution_rate_top(_ledger(spark, root), 20)


def execution_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Entities by mean yearly execution rate."""
    return indicators.execution_ranking(_ledger(spark, root))


def execution_ranking_complete_years(spark: SparkSession, root: str) -> DataFrame:
    """The execution ranking over complete years only."""
    return indicators.execution_ranking_complete_years(_ledger(spark, root))


def per_capita(spark: SparkSession, root: str) -> DataFrame:
    """Paid per inhabitant per entity and function in the reference year."""
    return indicators.per_capita(_ledger(spark, root))


def focus_vs_mean(spark: SparkSession, root: str) -> DataFrame:
    """The focus entity's health and education spending against the per-row mean."""
    return indicators.focus_vs_mean(_ledger(spark, root))


def subfunction_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Paid per health subfunction in the reference year."""
    return indicators.subfunction_breakdown(_ledger(spark, root))


def stage_totals(spark: SparkSession, root: str) -> DataFrame:
    """Money per year and stage over function rows."""
    return indicators.stage_totals(_ledger(spark, root))


def median_execution_rate(spark: SparkSession, root: str) -> DataFrame:
    """Exact median of the entities' mean execution rates."""
    return reports.median_execution_rate(_ledger(spark, root))


def short_entity_names(spark: SparkSession, root: str) -> DataFrame:
    """Every entity name with the short display name used on chart axes."""
    return reports.short_entity_names(_ledger(spark, root))


def coverage_report(spark: SparkSession, root: str) -> DataFrame:
    """Coverage with the expected count, a full/partial flag and a text label."""
    return reports.coverage_report(_ledger(spark, root))


def ranking_report(spark: SparkSession, root: str) -> DataFrame:
    """The execution ranking with display names, focus flag, position, median and label."""
    return reports.ranking_report(_ledger(spark, root))


def per_capita_report(spark: SparkSession, root: str) -> DataFrame:
    """Health and education per-capita values with names, focus flag, position, maximum and label."""
    return reports.per_capita_report(_ledger(spark, root))


def trend_report(spark: SparkSession, root: str) -> DataFrame:
    """The focus-against-mean series with both amounts also in millions."""
    return reports.trend_report(_ledger(spark, root))


def subfunction_report(spark: SparkSession, root: str) -> DataFrame:
    """The health subfunction breakdown with paid totals also in billions."""
    return reports.subfunction_report(_ledger(spark, root))


def focus_function_profile(spark: SparkSession, root: str) -> DataFrame:
    """The focus entity's per-capita value, position and function mean, per function."""
    return reports.focus_function_profile(_ledger(spark, root))


def ledger_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows, NULLs and distinct values for every ledger column."""
    return quality.ledger_profile(read_ledger(spark, root, classified=False))


def duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows filed more than once in identical form, which every sum counts twice."""
    return quality.duplicate_rows(read_ledger(spark, root, classified=False))


def conflicting_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Entity, year, stage and account keys filed with two or more amounts."""
    return quality.conflicting_amounts(read_ledger(spark, root, classified=False))


def entity_name_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Entity codes filed under several names, which split name-keyed indicators."""
    return quality.entity_name_conflicts(read_ledger(spark, root, classified=False))


def account_code_validation(spark: SparkSession, root: str) -> DataFrame:
    """Function and subfunction labels with unknown codes or names that differ from the code lists."""
    return quality.account_code_validation(
        _ledger(spark, root),
        read_table(spark, root, "budget_functions"),
        read_table(spark, root, "budget_subfunctions"),
    )


def label_spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """Account labels spelled in several ways for one account."""
    return quality.label_spelling_variants(read_ledger(spark, root, classified=False))


def hierarchy_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Functions whose amount differs from the sum of their subfunctions and residual."""
    return quality.hierarchy_reconciliation(_ledger(spark, root))


def total_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Grand totals that differ from the sum of the functions."""
    return quality.total_reconciliation(_ledger(spark, root))


def stage_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Function entries whose carry-over stages break the stage identities."""
    return quality.stage_consistency(_ledger(spark, root))


def missing_filers(spark: SparkSession, root: str) -> DataFrame:
    """Entity codes missing from a year in which other codes filed."""
    return quality.missing_filers(read_ledger(spark, root, classified=False))


def subfunction_cross_functions(spark: SparkSession, root: str) -> DataFrame:
    """Subfunction codes used under two or more functions."""
    return quality.subfunction_cross_functions(_ledger(spark, root))


def entity_identity_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Names and codes grouped into one entity through shared links."""
    return identity.entity_identity_resolution(read_ledger(spark, root, classified=False))


def rates_above_100(spark: SparkSession, root: str) -> DataFrame:
    """Function entries paid above committed, beside all five stage totals."""
    return analysis.rates_above_100(_ledger(spark, root))


def carryover_by_function(spark: SparkSession, root: str) -> DataFrame:
    """Functions ranked per year by the share of committed money carried over."""
    return analysis.carryover_by_function(_ledger(spark, root))


def best_worst_by_function(spark: SparkSession, root: str) -> DataFrame:
    """Highest and lowest execution rate per function and year."""
    return analysis.best_worst_by_function(_ledger(spark, root))


def per_capita_change(spark: SparkSession, root: str) -> DataFrame:
    """Year-over-year change of paid per inhabitant per entity and function."""
    return analysis.per_capita_change(_ledger(spark, root))


def function_share(spark: SparkSession, root: str) -> DataFrame:
    """Each function's share of an entity-year's paid money."""
    return analysis.function_share(_ledger(spark, root))


def state_function_totals(spark: SparkSession, root: str) -> DataFrame:
    """Committed and paid per state, function and year, with the entities behind them."""
    return analysis.state_function_totals(_ledger(spark, root))


def peer_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Each per-capita value against the mean of its function."""
    return analysis.peer_comparison(_ledger(spark, root))


def subfunction_concentration(spark: SparkSession, root: str) -> DataFrame:
    """The top subfunction of each function in the reference year and its share."""
    return analysis.subfunction_concentration(_ledger(spark, root))


def intra_budget_share(spark: SparkSession, root: str) -> DataFrame:
    """Intra-budget share of paid spending per entity and year."""
    return analysis.intra_budget_share(_ledger(spark, root))


def execution_rate_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Pooled execution rate per state and year."""
    return analysis.execution_rate_by_state(_ledger(spark, root))


def execution_trend_by_function(spark: SparkSession, root: str) -> DataFrame:
    """Pooled execution rate per function and year, with the previous year's rate."""
    return analysis.execution_trend_by_function(_ledger(spark, root))


def subfunction_execution_rate(spark: SparkSession, root: str) -> DataFrame:
    """Execution rate per entity, subfunction and year."""
    return analysis.subfunction_execution_rate(_ledger(spark, root))


def per_capita_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Paid per inhabitant per state and function in the reference year."""
    return analysis.per_capita_by_state(_ledger(spark, root))


def entity_code_history(spark: SparkSession, root: str) -> DataFrame:
    """Names and states each entity code was filed under, per year."""
    return quality.entity_code_history(read_ledger(spark, root, classified=False))


def approx_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Distinct reporting entities per year from a HyperLogLog sketch."""
    return analysis.approx_coverage(read_ledger(spark, root, classified=False))


def approx_rate_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles of execution rates per function."""
    return analysis.approx_rate_quantiles(_ledger(spark, root))


def list_landing_inputs(spark: SparkSession, root: str) -> DataFrame:
    """Filing inputs one folder below the landing root, with their folder year."""
    return landing.list_landing_inputs(read_landing_files(spark, root))


def unzip_archives(spark: SparkSession, root: str) -> DataFrame:
    """Numbered raw lines of every CSV member of every yearly archive."""
    return landing.unzip_archives(read_landing_files(spark, root))


def scan_locale_csv(spark: SparkSession, root: str) -> DataFrame:
    """Every filing data line as text fields bound by header name."""
    return landing.scan_locale_csv(read_landing_files(spark, root))


def header_layouts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct header layouts of the filings; fails when one lacks a required column."""
    return landing.header_layouts(read_landing_files(spark, root))


def parse_locale_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Typed amount, population and entity code of every scanned line."""
    return landing.parse_fields(landing.scan_locale_csv(read_landing_files(spark, root)))


def quarantine_bad_lines(spark: SparkSession, root: str) -> DataFrame:
    """Data lines that cannot become complete ledger rows, with the reason."""
    return landing.quarantine_bad_lines(read_landing_files(spark, root))


def quarantine_bad_archives(spark: SparkSession, root: str) -> DataFrame:
    """Inputs that yield no data line, with the reason."""
    return landing.quarantine_bad_archives(read_landing_files(spark, root))


def coverage_with_late_filings(spark: SparkSession, root: str) -> DataFrame:
    """Coverage before and after merging the landing files' returns."""
    ledger = read_ledger(spark, root, classified=False)
    return refilings.coverage_with_late_filings(ledger, _arrivals(spark, root))


def refiling_changes(spark: SparkSession, root: str) -> DataFrame:
    """Arriving returns' paid function totals against the stored ledger."""
    ledger = read_ledger(spark, root, classified=False)
    return refilings.refiling_changes(ledger, _arrivals(spark, root))


def filing_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Input files, returns and arrival window per year folder."""
    return landing.filing_arrivals(read_landing_files(spark, root))


def late_filing_delay(spark: SparkSession, root: str) -> DataFrame:
    """How late each arriving return is, and whether it corrects one already held."""
    ledger = read_ledger(spark, root, classified=False)
    return refilings.late_filing_delay(_arrivals(spark, root), ledger)


def carryover_by_entity(spark: SparkSession, root: str) -> DataFrame:
    """Entities ranked per year by the share of committed money carried over."""
    return analysis.carryover_by_entity(_ledger(spark, root))


def execution_rate_by_stage_flow(spark: SparkSession, root: str) -> DataFrame:
    """Where each entity's money stops between commitment and payment."""
    return analysis.execution_rate_by_stage_flow(_ledger(spark, root))


def excess_paid_vs_carryover(spark: SparkSession, root: str) -> DataFrame:
    """Payments above the year's commitments against the money carried over before."""
    return analysis.excess_paid_vs_carryover(_ledger(spark, root))


def carryover_settlement(spark: SparkSession, root: str) -> DataFrame:
    """Which carried-over money pays for what was paid beyond the year's commitments."""
    return analysis.carryover_settlement(_ledger(spark, root))


def return_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every filed return with its number of faults of each kind."""
    functions = read_table(spark, root, "budget_functions")
    return returns.return_quality(_ledger(spark, root), functions, read_table(spark, root, "budget_subfunctions"))


def alike_entity_names(spark: SparkSession, root: str) -> DataFrame:
    """Names that are nearly alike but share no code: perhaps one entity filed as two."""
    return alike_names.alike_names(_ledger(spark, root))


def partial_year_estimate(spark: SparkSession, root: str) -> DataFrame:
    """Each function's expected payments of a year once all entities have filed it."""
    return estimates.partial_year_estimate(_ledger(spark, root))
