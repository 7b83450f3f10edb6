"""Parse and annualize salaries from French salary text."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pay period keywords in order of precedence, mapped to their annualization factors
# (assuming 52 weeks of 5 days and 35 hours).
PAYMENTS_PER_YEAR = {
    "Mensuel": 12,
    "Annuel": 1,
    "Horaire": 1820,
    "Journalier": 260,
    "Hebdomadaire": 52,
}
STORED_PERIODS = ("Mensuel", "Annuel", "Horaire")

# Amount formats used by the employment service. Ingestion parses them leniently; the salary
# statistics accept only amounts with decimals, directly followed by "Euros".
LENIENT_RANGE_PATTERN = r"de (\d+[.,]?\d*) [^\n]+ à (\d+[.,]?\d*)"
LENIENT_AMOUNT_PATTERN = r"(\d+[.,]?\d*) (?:Euro|€)"
STRICT_RANGE_PATTERN = r"de (\d+[.,]\d+)(?: [àa] (\d+[.,]\d+))? Euros"
MONTHS_PATTERN = r"sur (\d+) mois"


def _extract_amount(salary_text: Column, pattern: str, group: int) -> Column:
    digits = F.nullif(F.regexp_extract(salary_text, pattern, group), F.lit(""))
    return F.replace(digits, F.lit(","), F.lit(".")).try_cast("double")


def extract_pay_period(
    salary_text: Column, periods: Sequence[str] = tuple(PAYMENTS_PER_YEAR)
) -> Column:
    """Return the first entry of ``periods`` that the salary text contains."""
    return F.coalesce(
        *(F.when(salary_text.contains(period), period) for period in periods)
    )


def parse_range_lenient(salary_text: Column) -> tuple[Column, Column]:
    """Parse the minimum and maximum salary; a single amount is used for both."""
    single_amount = _extract_amount(salary_text, LENIENT_AMOUNT_PATTERN, 1)
    salary_min, salary_max = (
        F.coalesce(
            _extract_amount(salary_text, LENIENT_RANGE_PATTERN, group), single_amount
        )
        for group in (1, 2)
    )
    return salary_min, salary_max


def parse_range_strict(salary_text: Column) -> tuple[Column, Column]:
    """Parse the minimum salary, and the maximum if both amounts share one "Euros" suffix."""
    return _extract_amount(salary_text, STRICT_RANGE_PATTERN, 1), _extract_amount(
        salary_text, STRICT_RANGE_PATTERN, 2
    )


def extract_months_paid(salary_text: Column) -> Column:
    """Extract the number of months paid per year, or null if it is not stated."""
    return F.nullif(
        F.regexp_extract(salary_text, MONTHS_PATTERN, 1), F.lit("")
    ).try_cast("int")


def parse_annual_salary(salary_text: Column) -> Column:
    """Parse and annualize the minimum salary; an amount without a pay period is left unscaled."""
    factors = {
        **PAYMENTS_PER_YEAR,
        "Mensuel": F.coalesce(
            extract_months_paid(salary_text), F.lit(PAYMENTS_PER_YEAR["Mensuel"])
        ),
    }
    factor = F.coalesce(
        *(
            F.when(salary_text.contains(period), multiplier)
            for period, multiplier in factors.items()
        ),
        F.lit(1)
    )
    return parse_range_strict(salary_text)[0] * factor


def salary_midpoint() -> Column:
    """Return the midpoint of ``salary_min`` and ``salary_max``, or null if either is null."""
    return F.expr("(double(salary_min) + double(salary_max)) / 2")


def annualized_midpoint() -> Column:
    """Return the salary midpoint, annualized according to ``salary_period``."""
    period = F.col("salary_period")
    factors = (
        F.when(period == name.lower(), PAYMENTS_PER_YEAR[name])
        for name in STORED_PERIODS
    )
    return salary_midpoint() * F.coalesce(*factors, F.lit(1))


def stated_annual_midpoint() -> Column:
    """Return the salary midpoint if the pay period is annual, otherwise null."""
    return F.when(F.col("salary_period") == "annuel", salary_midpoint())
