"""The date dimension."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerloom.functions.dates import to_utc_date
from offerloom.registry import job
from offerloom.sources.inputs import load

UNKNOWN_DATE = date(1900, 1, 1)

# French month and weekday names, hardcoded so that they don't depend on the system locale.
MONTHS = "Janvier Février Mars Avril Mai Juin Juillet Août Septembre Octobre Novembre Décembre".split()
WEEKDAYS = "Lundi Mardi Mercredi Jeudi Vendredi Samedi Dimanche".split()


@dataclass(frozen=True)
class Calendar:
    """A date range. It is contiguous, so date keys are resolved with a range check instead of a join."""

    first: date
    length: int

    @classmethod
    def covering(cls, offers: DataFrame) -> "Calendar":
        """Build a calendar of full years, from the year before the first extraction through the year of the last."""
        min_date, max_date = offers.agg(
            to_utc_date(F.min("date_extraction")), to_utc_date(F.max("date_extraction"))
        ).first()
        if min_date is None:
            return cls(UNKNOWN_DATE, 0)
        start_date = date(min_date.year - 1, 1, 1)
        return cls(start_date, (date(max_date.year, 12, 31) - start_date).days + 1)

    def key_of(self, timestamp_col: str) -> Column:
        """Return the UTC date of a timestamp, or ``UNKNOWN_DATE`` if it is null or outside the calendar."""
        utc_date = to_utc_date(timestamp_col)
        return F.when(
            F.date_diff(utc_date, F.lit(self.first)).between(0, self.length - 1),
            utc_date,
        ).otherwise(UNKNOWN_DATE)

    def days(self, spark: SparkSession) -> DataFrame:
        """Generate the date dimension, with one row per day."""
        dates = spark.range(self.length).select(
            F.date_add(F.lit(self.first), F.expr("int(id)")).alias("id_date")
        )
        half_year = F.expr("if(month(id_date) <= 6, 1, 2)")
        return dates.withColumns(
            {"semestre": half_year, **build_date_attributes(F.col("id_date"))}
        )


def build_date_attributes(date_col: Column) -> dict[str, Column]:
    """Return the expressions for a date's calendar attributes, keyed by column name."""
    return {
        "mois": F.month(date_col),
        "jour": F.dayofmonth(date_col),
        "mois_nom": F.get(F.lit(MONTHS), F.month(date_col) - 1),
        "jour_semaine": F.get(F.lit(WEEKDAYS), F.weekday(date_col)),
        "week_end": F.weekday(date_col) >= 5,
    }


@job
def date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension referenced by the offers' date keys, with French month and weekday names."""
    return Calendar.covering(load(spark, data_dir, "raw_offre")).days(spark)
