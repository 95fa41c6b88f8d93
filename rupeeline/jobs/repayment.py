"""Jobs on the repayment plan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rupeeline.functions.columns import calendar_date
from rupeeline.jobs.loans import staged
from rupeeline.jobs.quality import AS_OF
from rupeeline.plans import repayment
from rupeeline.session import ensure_utc
from rupeeline.sources.tables import write_table


def installment_reconciliation(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Publish what became of every installment planned or billed before ``as_of``."""
    ensure_utc(spark)
    matched = repayment.installment_reconciliation(staged(spark, root, "repayment_schedules"), staged(spark, root, "repayment_events"), calendar_date(as_of))
    return write_table(matched, "installment_reconciliation", root)


def amortization_checks(spark: SparkSession, root: str) -> DataFrame:
    return repayment.amortization_checks(staged(spark, root, "repayment_schedules"))
