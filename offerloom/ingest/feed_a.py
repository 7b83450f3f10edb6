"""Parse, validate and flatten the aggregator's records, and map them to the common offer schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerloom.functions.columns import (
    decoded,
    parse_json_object,
    null_if_empty,
    try_parse_number,
    evaluate_once,
)
from offerloom.functions.dates import parse_iso_time

SOURCE = "feed_a"

# Read every field as a string first, so that one type mismatch doesn't invalidate the whole record.
PAYLOAD_SCHEMA = """struct<
    id: string, title: string, description: string, created: string, redirect_url: string,
    contract_type: string, contract_time: string, salary_min: string, salary_max: string,
    salary_is_predicted: string, latitude: string, longitude: string,
    location: string, category: string, company: string
>"""
NESTED_SCHEMAS = {
    "location": "area string, display_name string",
    "category": "tag string, label string",
    "company": "display_name string, canonical_name string",
}
AREA_LEVELS = 8

# Map the aggregator's contract type and working hours codes to warehouse labels.
CONTRACT_TYPES = {"permanent": "CDI", "contract": "CDD"}
WORKING_HOURS = {"full_time": "Temps plein", "part_time": "Temps partiel"}


def validate_arrivals(arrivals: DataFrame) -> DataFrame:
    """Add the parsed ``record`` and a ``rejection`` reason, which is null for valid offers."""
    parsed = arrivals.withColumn(
        "record", evaluate_once(parse_json_object("payload", PAYLOAD_SCHEMA))
    )
    record = F.col("record")
    for name, schema in NESTED_SCHEMAS.items():
        record = record.withField(name, F.from_json(f"record.{name}", schema))
    validated = parsed.selectExpr(
        "*",
        """case when record is null then 'not a JSON object'
                when record.id is null then 'no id'
                when record.title is null then 'no title'
           end as rejection""",
    )
    return validated.withColumn("record", record)


def normalized(records: DataFrame) -> DataFrame:
    """Map validated arrivals to the common offer schema, keeping the ``rejection`` column."""
    created_at = parse_iso_time("record.created")
    return records.select(
        "arrival_id",
        "record.id",
        F.lit(SOURCE).alias("source"),
        "record.title",
        "record.description",
        null_if_empty("record.company.display_name").alias("company_name"),
        null_if_empty("record.location.display_name").alias("location_name"),
        try_parse_number("record.latitude").alias("latitude"),
        try_parse_number("record.longitude").alias("longitude"),
        created_at.alias("date_created"),
        created_at.alias("date_updated"),
        decoded(null_if_empty("record.contract_type"), CONTRACT_TYPES).alias(
            "contract_type"
        ),
        decoded(null_if_empty("record.contract_time"), WORKING_HOURS).alias(
            "working_hours"
        ),
        try_parse_number("record.salary_min").alias("salary_min"),
        try_parse_number("record.salary_max").alias("salary_max"),
        F.lit("EUR").alias("salary_currency"),
        F.lit("annuel").alias("salary_period"),
        null_if_empty("record.category.label").alias("category"),
        F.col("record.redirect_url").alias("application_url"),
        F.col("record.redirect_url").alias("source_url"),
        "code_rome",
        F.col("fetched_at").alias("date_extraction"),
        "rejection",
    )


def flatten_records(records: DataFrame) -> DataFrame:
    """Flatten validated arrivals to one typed column per payload field, keeping the aggregator's names and codes."""
    return records.withColumn(
        "area", F.from_json("record.location.area", "array<string>")
    ).select(
        "record.id",
        "arrival_id",
        "record.title",
        "record.description",
        parse_iso_time("record.created").alias("created"),
        "record.redirect_url",
        try_parse_number("record.salary_min").alias("salary_min"),
        try_parse_number("record.salary_max").alias("salary_max"),
        F.expr(
            "try_cast(record.salary_is_predicted as boolean) as salary_is_predicted"
        ),
        "record.contract_time",
        "record.contract_type",
        try_parse_number("record.latitude").alias("latitude"),
        try_parse_number("record.longitude").alias("longitude"),
        F.expr("record.category.tag as category_tag"),
        F.expr("record.category.label as category_label"),
        F.expr("record.location.display_name as location_display_name"),
        *(
            F.expr(f"get(area, {level}) as location_area_{level}")
            for level in range(AREA_LEVELS)
        ),
        F.expr("record.company.display_name as company_display_name"),
        F.expr("record.company.canonical_name as company_canonical_name"),
    )
