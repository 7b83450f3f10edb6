"""Normalize both feeds to the common offer schema, clean them and report on data quality."""

from types import ModuleType

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from offerloom.functions.dates import to_utc_date
from offerloom.functions.text import squeezed
from offerloom.ingest import feed_a, feed_b
from offerloom.operators.ranking import first_per_key
from offerloom.registry import job
from offerloom.session import checkpoint_frame, resolve_output_folder
from offerloom.sources.inputs import load, load_arrivals
from offerloom.sources.tables import Table

OFFER_KEY = ("run_date", "source", "id")
OFFER_FIELDS = """
    title description company_name location_name latitude longitude date_created date_updated
    contract_type contract_duration working_hours salary_min salary_max salary_currency salary_period
    experience_required category sector application_url source_url skills remote_work
    is_handicap_accessible code_rome langues date_extraction
""".split()
FREE_TEXT_FIELDS = """
    title description company_name location_name contract_type contract_duration working_hours
    category sector
""".split()
UNSPECIFIED_EXPERIENCE = "Non spécifié"
MAX_PLAUSIBLE_SALARY = 1_000_000


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return the deduplicated arrivals that failed validation, in raw form with their rejection reason."""
    return (
        records.filter("rejection is not null")
        .drop("record")
        .dropDuplicates(["arrival_id"])
    )


def get_valid_records(records: DataFrame) -> DataFrame:
    """Return the arrivals that passed validation."""
    return records.filter("rejection is null").drop("rejection")


def union_feeds(records_a: DataFrame, records_b: DataFrame) -> DataFrame:
    """Normalize and union the validated arrivals of both feeds, adding the run date."""
    offers = feed_a.normalized(records_a).unionByName(
        feed_b.normalized(records_b), allowMissingColumns=True
    )
    return offers.withColumns(
        {
            "run_date": to_utc_date("date_extraction"),
            "remote_work": F.expr("boolean(null)"),
        }
    )


def _join_non_empty(array_col: str) -> Column:
    return F.array_join(F.array_remove(F.transform(array_col, squeezed), ""), "; ")


def clean_and_deduplicate_offers(offers: DataFrame) -> DataFrame:
    """Keep the latest valid arrival per offer and run, normalize whitespace and convert empty strings to null."""
    latest = first_per_key(get_valid_records(offers), OFFER_KEY, [F.desc("arrival_id")])
    cleaned = latest.withColumns(
        {
            **{name: squeezed(name) for name in FREE_TEXT_FIELDS},
            "skills": _join_non_empty("skills"),
            "langues": _join_non_empty("langues"),
            "experience_required": F.coalesce(
                "experience_required", F.lit(UNSPECIFIED_EXPERIENCE)
            ),
        }
    )
    string_columns = {
        field.name for field in cleaned.schema if isinstance(field.dataType, StringType)
    }
    return cleaned.selectExpr(
        *OFFER_KEY,
        *(
            f"nullif({name}, '') as {name}" if name in string_columns else name
            for name in OFFER_FIELDS
        ),
    )


def quality_report(offers: DataFrame) -> DataFrame:
    """Count the rows of ``union_feeds``, including duplicates, by outcome and quality issue per run and source."""
    arrival_stats = offers.groupBy(
        *OFFER_KEY,
        "arrival_id",
        "salary_min",
        "salary_max",
        F.expr("date_created is null").alias("undated"),
        F.expr("rejection is null").alias("usable"),
    ).agg(F.expr("count(*) as copies"))
    offer_stats = arrival_stats.groupBy(*OFFER_KEY, "usable").agg(
        F.expr("sum(copies) as copies"),
        F.expr("count(*) as arrivals"),
        *(
            F.max_by(name, "arrival_id").alias(name)
            for name in ("undated", "salary_min", "salary_max")
        ),
    )
    return offer_stats.groupBy("run_date", "source").agg(
        F.expr("sum(copies) as received"),
        F.expr("sum(copies - arrivals) as replayed"),
        F.expr("sum(if(usable, 0, arrivals)) as rejected"),
        F.expr("sum(if(usable, arrivals - 1, 0)) as superseded"),
        F.expr("count_if(usable) as kept"),
        F.expr("count_if(usable and undated) as missing_dates"),
        F.expr("count_if(usable and salary_min < 0) as negative_min"),
        F.expr("count_if(usable and salary_max < 0) as negative_max"),
        F.expr(
            f"count_if(usable and salary_min > {MAX_PLAUSIBLE_SALARY}) as extreme_min"
        ),
        F.expr(
            f"count_if(usable and salary_max > {MAX_PLAUSIBLE_SALARY}) as extreme_max"
        ),
    )


def _normalize(records: DataFrame, feed: ModuleType, out_dir: str | None) -> DataFrame:
    spark = records.sparkSession
    Table(
        spark,
        f"{resolve_output_folder(spark, 'ingest', out_dir)}/rejected/{feed.SOURCE}",
    ).replace(get_rejected_records(records))
    return get_valid_records(feed.normalized(records))


@job
def normalize_feed_a(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the aggregator's JSON into the common offer schema, one row per valid arrival.

    Records that aren't a JSON object with an id and a title are quarantined in ``rejected/feed_a``.
    """
    records = feed_a.validate_arrivals(load_arrivals(spark, data_dir, feed_a.SOURCE))
    # Checkpoint so each payload is parsed once for both outputs. Only rejected records keep their raw payload.
    parsed = checkpoint_frame(
        records.withColumn("payload", F.expr("if(rejection is null, null, payload)"))
    )
    return _normalize(parsed, feed_a, out_dir)


@job
def normalize_feed_b(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Map the employment service's offers to the common offer schema, decoding codes and parsing salaries.

    Records missing an id, a title or either date are quarantined in ``rejected/feed_b``.
    """
    return _normalize(
        feed_b.validated(load_arrivals(spark, data_dir, feed_b.SOURCE)), feed_b, out_dir
    )


@job
def ingest_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts per run and source, and count missing dates and out-of-range salaries.

    Each received row is exactly one of: replayed, rejected, superseded or kept.
    """
    records_a = feed_a.validate_arrivals(load(spark, data_dir, "feed_a", spread=True))
    return quality_report(
        union_feeds(records_a, feed_b.validated(load(spark, data_dir, "feed_b")))
    )
