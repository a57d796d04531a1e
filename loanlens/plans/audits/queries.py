"""Audit queries over a snapshot directory."""

from pyspark.sql import DataFrame, SparkSession

from loanlens.datasets import CUSTOMERS
from loanlens.operators.frames import union_by_name
from loanlens.plans.audits import identity, reconciliation
from loanlens.plans.cleaning.tables import LoanBook, read_arrivals
from loanlens.sources.snapshot import read_table


def customer_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer ids that collide after lossy cleaning, and count the affected loans."""
    loans = LoanBook.from_snapshot(spark, data_dir).loans
    return identity.find_id_collisions(
        read_table(spark, data_dir, CUSTOMERS.name), loans
    )


def duplicate_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate loan ids, distinguishing exact duplicates from conflicting versions."""
    return identity.find_duplicate_loans(LoanBook.from_snapshot(spark, data_dir).loans)


def linked_borrower_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group borrower ids that are connected by loans reported under multiple borrowers."""
    loans = LoanBook.from_snapshot(spark, data_dir).loans
    return identity.find_borrower_components(
        union_by_name([loans, read_arrivals(spark, data_dir)])
    )


def referential_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphan rows and keys for each foreign key that the reports rely on."""
    return reconciliation.count_orphans_by_foreign_key(
        LoanBook.from_snapshot(spark, data_dir)
    )


def reconcile_year_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the supplied yearly loan counts with the loans actually delivered."""
    book = LoanBook.from_snapshot(spark, data_dir)
    return reconciliation.compare_year_totals(book.loans, book.year_totals)


def reconcile_region_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loans with mismatches between the loan book and the regional extract."""
    book = LoanBook.from_snapshot(spark, data_dir)
    return reconciliation.compare_bookings(book.loans, book.bookings)


def mart_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the input rows that each mart silently drops or duplicates."""
    return reconciliation.compute_mart_coverage(LoanBook.from_snapshot(spark, data_dir))
