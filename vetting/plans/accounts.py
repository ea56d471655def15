"""Jobs over the account table: feature preparation and data-quality constraints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vetting.operators import constraints as cs
from vetting.operators import features as ft
from vetting.plans import REPORT_TS
from vetting.sources.warehouse import read_table

# Column roles of the account table.
ACCOUNT_KEY = "account_id"
NUMERIC = ["employee_count", "branch_count", "annual_revenue_usd", "list_rank", "health_score",
           "adoption_score", "certified_staff"]
NUMERIC_TEXT = ["renewal_value_usd", "open_cases"]
DATES = ["customer_since", "subscription_end", "last_modified_at", "renewal_until"]
CATEGORICAL = ["status_code", "distributor_flag", "reseller_flag", "bill_country", "region_name",
               "industry_name", "account_type", "customer_class", "partner_level", "renewal_tier"]
ACCOUNT_FEATURES = ft.FeatureSpec(NUMERIC, NUMERIC_TEXT, DATES, CATEGORICAL)
# Ages are measured to this instant, so reruns give the same features.
AS_OF = REPORT_TS


def accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "account_profile")


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """The numbers-as-text account columns as doubles; unparsable text becomes NULL."""
    return ft.coerce_numeric(accounts(spark, data_dir), NUMERIC_TEXT, keep=[ACCOUNT_KEY])


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The numeric account columns with missing values as 0."""
    return ft.fill_missing(accounts(spark, data_dir), NUMERIC, keep=[ACCOUNT_KEY])


def age_in_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """The account date columns as whole days elapsed up to the report instant."""
    return ft.age_in_days(accounts(spark, data_dir), DATES, AS_OF, keep=[ACCOUNT_KEY])


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The categorical account columns as one true/false flag per distinct value."""
    return ft.one_hot(accounts(spark, data_dir), CATEGORICAL, keep=[ACCOUNT_KEY])


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One dense feature vector per account."""
    df, _ = ft.assemble_features(accounts(spark, data_dir), ACCOUNT_FEATURES, AS_OF, keep=[ACCOUNT_KEY])
    return df


def constraint_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """The account table is not empty."""
    check = cs.Check("size", "Error").has_size(lambda n: n > 0)
    return cs.evaluate_constraint(accounts(spark, data_dir), check)


def constraint_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every account has an employee count."""
    check = cs.Check("complete", "Error").is_complete("employee_count")
    return cs.evaluate_constraint(accounts(spark, data_dir), check)


def constraint_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every employee number occurs on exactly one employee row."""
    check = cs.Check("unique", "Error").is_unique("empno")
    return cs.evaluate_constraint(read_table(spark, data_dir, "employee"), check)


def constraint_contained_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reseller flag is NULL, 'Y' or 'N'."""
    check = cs.Check("contained", "Error").is_contained_in("reseller_flag", ["Y", "N"])
    return cs.evaluate_constraint(accounts(spark, data_dir), check)


def verify_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """The error-level account check: size, key completeness and uniqueness, flag membership."""
    check = (cs.Check("Account Check", "Error")
             .has_size(lambda n: n > 0)
             .is_complete("account_id")
             .is_unique("account_id")
             .is_contained_in("distributor_flag", ["Y", "N"])
             .is_contained_in("reseller_flag", ["Y", "N"]))
    return cs.verify(accounts(spark, data_dir), check)
