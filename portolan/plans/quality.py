"""Validation and audit jobs over a data folder."""

from __future__ import annotations

import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.operators import audits, reconcile
from portolan.plans.context import TradeData
from portolan.plans.stores import refresh_release_store
from portolan.session import local_session, work_folder

DEFAULT_YEARS = (2025, 2026)


def yearly_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, kg, FOB and quantity per dataset (flow and grain) and year."""
    data = TradeData(spark, folder)
    return reconcile.yearly_totals(data.current, data.current_municipal)


def control_totals_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The publisher's control totals, cleaned and typed."""
    return reconcile.scan_control_totals(TradeData(spark, folder).tables.control_totals())


def reconcile_totals(spark: SparkSession, folder: str, years: Sequence[int] = DEFAULT_YEARS) -> DataFrame:
    """Per landed file and metric: computed against official totals."""
    data = TradeData(spark, folder)
    return reconcile_rows(data.tables.control_totals(), data.current, data.current_municipal, years)


def reconcile_rows(control: DataFrame, product: DataFrame, municipal: DataFrame, years: Sequence[int]) -> DataFrame:
    """The checks of current product and municipality rows, wherever they are stored."""
    official = reconcile.official_totals(reconcile.control_figures(control))
    return reconcile.reconcile_totals(official, reconcile.computed_totals(product, municipal), list(years))


def reconcile_verdict(spark: SparkSession, folder: str, years: Sequence[int] = DEFAULT_YEARS,
                      report_path: str | None = None) -> DataFrame:
    """Write the per-file check report and return one row computed from it:
    whether every check passed, with check and failure counts."""
    target = report_path or f"{work_folder(spark, 'reconciliation')}/report"
    return written_verdict(reconcile_totals(spark, folder, years), target)


def written_verdict(checks: DataFrame, report_path: str) -> DataFrame:
    checks.write.mode("overwrite").parquet(report_path)
    return reconcile.reconcile_verdict(checks.sparkSession.read.parquet(report_path))


def validate_load(spark: SparkSession, folder: str, report_path: str,
                  years: Sequence[int] = DEFAULT_YEARS) -> bool:
    """Write the per-file check report to ``report_path`` and return whether
    the load passed. The verdict is computed from the written report."""
    return bool(reconcile_verdict(spark, folder, years, report_path).first()["passed"])


#: Relative difference allowed between official and computed figures of municipality-grain files.
MUNICIPAL_TOLERANCES = {"row_count": 1e-9, "kg": 1e-9, "fob": 1e-9}


def municipality_reconciliation(spark: SparkSession, folder: str, years: Sequence[int] = DEFAULT_YEARS,
                                tolerances: dict[str, float] | None = None, report_path: str | None = None) -> DataFrame:
    """Check every municipality-grain file against the control totals, each
    metric with its own tolerance. The check report is written and read back;
    ``validate_municipal`` gives its verdict."""
    data = TradeData(spark, folder)
    official = reconcile.official_totals(reconcile.control_figures(data.tables.control_totals()))
    checks = reconcile.reconcile_municipal(official, data.current_municipal, list(years), MUNICIPAL_TOLERANCES | (tolerances or {}))
    target = report_path or f"{work_folder(spark, 'municipal-reconciliation')}/report"
    checks.write.mode("errorifexists").parquet(target)
    return spark.read.schema(checks.schema).parquet(target)


def validate_municipal(spark: SparkSession, folder: str, report_path: str, years: Sequence[int] = DEFAULT_YEARS) -> bool:
    """Write the report of the municipality-grain files to ``report_path`` and return whether every check passed."""
    checks = municipality_reconciliation(spark, folder, years, report_path=report_path)
    return bool(reconcile.reconcile_verdict(checks).first()["passed"])


def release_revision_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Per revised file and month: previous against latest release."""
    return audits.release_revision_diff(TradeData(spark, folder).tables.trade_lines())


def revision_impact_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per grain, flow and month: how much the latest releases changed
    records, FOB and kg against the previous releases, for release notes."""
    tables = TradeData(spark, folder).tables
    product = audits.revision_impact(tables.trade_lines()).select(F.lit("product").alias("grain"), "*")
    municipal = audits.revision_impact(tables.municipal_lines()).select(F.lit("municipality").alias("grain"), "*")
    return product.unionByName(municipal)


def late_row_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Records a revision added or withdrew for already covered months."""
    return audits.late_row_audit(TradeData(spark, folder).tables.trade_lines())


def duplicate_line_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file: how many current records repeat another's values."""
    return audits.duplicate_line_audit(TradeData(spark, folder).current)


def orphan_code_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of current records that their code table lacks."""
    data = TradeData(spark, folder)
    t = data.tables
    known = audits.known_codes(t.product_codes(), t.country_codes(), t.state_codes(),
                               t.code_lists(), t.border_posts())
    return audits.orphan_code_audit(data.current, known)


def quarantine_records(current: DataFrame, out: str) -> DataFrame:
    """Put the current records that pass every rule into the release store
    ``out/store`` and the others, with the first rule they break, into the table
    ``out/quarantine``. Returns the quarantine."""
    tagged = current.withColumn("reason", audits.first_failed_rule(current))
    refresh_release_store(tagged.where(F.col("reason").isNull()).drop("reason"), f"{out}/store")
    tagged.where(F.col("reason").isNotNull()).write.mode("errorifexists").parquet(f"{out}/quarantine")
    return current.sparkSession.read.schema(tagged.schema).parquet(f"{out}/quarantine")


def row_validation_quarantine(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Validate every current record; failures are kept apart with the first
    rule they break. Returns the quarantined (source_file, line_no, reason)."""
    target = out or work_folder(spark, "validated")
    return quarantine_records(TradeData(spark, folder).current, target).select("source_file", "line_no", "reason")


def grain_consistency_check(spark: SparkSession, folder: str) -> DataFrame:
    """Product-grain against municipality-grain FOB per flow, month, state."""
    data = TradeData(spark, folder)
    return audits.grain_consistency(data.current, data.current_municipal)


def main(argv: list[str] | None = None) -> int:
    """``python -m portolan.plans.quality FOLDER REPORT``: validate a load of
    both grains against its control totals; exit status 1 when it does not pass."""
    args = argv if argv is not None else sys.argv[1:]
    if len(args) != 2:
        print("usage: python -m portolan.plans.quality FOLDER REPORT_PATH", file=sys.stderr)
        return 2
    spark = local_session()
    passed = validate_load(spark, args[0], args[1])
    print("passed" if passed else "failed")
    return 0 if passed else 1


if __name__ == "__main__":
    raise SystemExit(main())
