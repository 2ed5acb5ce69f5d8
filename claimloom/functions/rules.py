"""Business rules for payers, claim types, places of service and ages."""

from __future__ import annotations

from collections.abc import Collection
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimloom.functions.keys import surrogate_key

# The plan's payer names, keyed by payer ID.
PAYERS = {
    1: "Medicaid",
    2: "Commercial",
    3: "Medicare",
    4: "Unspecified",
    5: "Medicare Supplement",
}

# Allowed-to-charge ratio for each payer, and the default for unlisted payers.
ALLOWED_FACTORS = {
    "Medicaid": Decimal("0.60"),
    "Medicare": Decimal("0.75"),
    "Commercial": Decimal("0.85"),
    "Medicare Supplement": Decimal("0.80"),
    "Unspecified": Decimal("0.65"),
}
DEFAULT_ALLOWED_FACTOR = Decimal("0.70")

# Uppercase claim types that identify a pharmacy claim.
PHARMACY_CLAIM_TYPES = ("RX", "PHARMACY")

# Place-of-service codes that are reported individually.
COMMON_PLACES_OF_SERVICE = ("11", "21", "22", "23", "02", "24", "31")

# Age band labels, keyed by inclusive lower bound.
AGE_BANDS = {0: "0-17", 18: "18-34", 35: "35-49", 50: "50-64", 65: "65+"}


def known_payer(
    column: str = "payer_type", payers: Collection[str] = PAYERS.values()
) -> Column:
    """Return the payer name if it is in ``payers``, otherwise null."""
    return F.when(F.col(column).isin(list(payers)), F.col(column))


def payer_key(
    column: str = "payer_type", payers: Collection[str] = PAYERS.values()
) -> Column:
    """Return the payer dimension key, or null for an unknown payer. The list is short enough to avoid a join."""
    return F.when(F.col(column).isin(list(payers)), surrogate_key(column))


def allowed_factor(column: str = "payer_type") -> Column:
    """Return the payer's standard allowed-to-charge ratio."""
    cases = [
        F.when(F.col(column) == payer, F.lit(factor))
        for payer, factor in ALLOWED_FACTORS.items()
    ]
    return F.coalesce(*cases, F.lit(DEFAULT_ALLOWED_FACTOR)).cast("decimal(3,2)")


def is_rx_claim(column: str = "claim_type") -> Column:
    """Return 1 for a pharmacy claim and 0 otherwise, including when the claim type is null."""
    return F.when(F.upper(column).isin(*PHARMACY_CLAIM_TYPES), 1).otherwise(0)


def is_billed() -> Column:
    """Check whether a claim line has a positive charge and has been adjudicated (``line_paid`` is not null)."""
    return (F.col("line_charge") > 0) & F.isnotnull("line_paid")


def is_denied() -> Column:
    """Check whether a claim line's paid amount is zero. Assumes the line is billed."""
    return F.col("line_paid") == 0


def is_priced() -> Column:
    """Check whether a claim line has a unit price, which excludes reversals and lines without units."""
    return (F.col("line_charge") > 0) & (F.col("units") > 0)


def place_of_service_bucket(column: str = "place_of_service_code") -> Column:
    """Keep common place-of-service codes and map all other values to ``OTHER``."""
    return F.when(
        F.col(column).isin(*COMMON_PLACES_OF_SERVICE), F.col(column)
    ).otherwise("OTHER")


def age_band(age: Column) -> Column:
    """Return the reporting band for an age in years, or null if the age is null."""
    return F.coalesce(
        *(F.when(age >= min_age, band) for min_age, band in reversed(AGE_BANDS.items()))
    )
