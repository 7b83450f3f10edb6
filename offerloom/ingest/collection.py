"""Offer collection: result quotas, new offer detection and resumable backfills."""

from collections.abc import Iterable, Sequence
from datetime import date, timedelta
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerloom.functions.dates import (
    DAY_MICROS,
    micros_between,
    utc_midnight,
    to_utc_date,
)
from offerloom.functions.text import single_cell
from offerloom.ingest import feed_a, feed_b
from offerloom.ingest.normalize import get_valid_records
from offerloom.operators.joins import salted_join
from offerloom.operators.ranking import first_per_key, numbered
from offerloom.registry import job
from offerloom.session import checkpoint_frame, measured, resolve_output_folder
from offerloom.sources.files import export_csv
from offerloom.sources.inputs import entries, load
from offerloom.sources.tables import Table

HISTORY_END = date(2025, 7, 4)
PERIODS = 12
PERIOD_DAYS = 30
PERIODS_PER_STEP = 6
WORK_ITEM_KEY = ["rome_code", "period_start"]
FEED_B_HISTORY_FIELDS = """
    rome_code period_start arrival_id period_end id intitule description date_creation date_actualisation
    type_contrat type_contrat_libelle experience_libelle nombre_postes lieu_travail.libelle
    lieu_travail.code_postal entreprise.nom salaire.libelle
""".split()


class Backfill:
    """An incrementally written CSV output with a checkpoint that tracks processed keys.

    A batch's files are committed in the same write that updates the checkpoint, so an
    interrupted run never loses or duplicates data.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.checkpoint = Table(spark, f"{folder}/checkpoint")

    def csv_folders(self) -> list[str]:
        """Return the output folders, one per committed batch."""
        return self.checkpoint.progress().get("csv_folders", [])

    def pending(self, work_items: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return the rows of ``work_items`` whose key is not yet in the checkpoint."""
        return (
            work_items.join(self.checkpoint.read(), list(key), "left_anti")
            if self.checkpoint.exists()
            else work_items
        )

    def finish(
        self,
        batch_df: DataFrame,
        processed_keys: DataFrame,
        partition_by: Sequence[str] = (),
    ) -> int:
        """Write ``batch_df``, append ``processed_keys`` to the checkpoint and return the key count."""
        key_count = processed_keys.count()
        if key_count:
            csv_folder = export_csv(
                batch_df, f"{self.folder}/offers", partition_by=partition_by
            )
            total = self.checkpoint.progress().get("total", 0) + key_count
            self.checkpoint.append(
                processed_keys,
                {"total": total, "csv_folders": [*self.csv_folders(), csv_folder]},
            )
        return key_count


def build_feed_a_history(
    arrivals: DataFrame, end: date = HISTORY_END, periods: int = PERIODS
) -> DataFrame:
    """Flatten and deduplicate offers that have a description and were created in the 30-day periods before ``end``.

    Periods are numbered backwards from 0. Deduplication prefers the most recent period, then the first arrival.
    """
    age = micros_between("created", F.lit(utc_midnight(end)))
    offers = feed_a.flatten_records(
        get_valid_records(feed_a.validate_arrivals(arrivals))
    ).filter("description is not null")
    in_range = offers.withColumn("age", age).filter(
        f"age between 0 and {periods * PERIOD_DAYS * DAY_MICROS}"
    )
    in_range = in_range.selectExpr(
        "id",
        f"int((age - 1) div {PERIOD_DAYS * DAY_MICROS}) as period",
        *offers.columns[1:],
    )
    return first_per_key(in_range, ["id"], ["period", "arrival_id"])


def build_work_items(
    ref_lists: DataFrame, end: date, periods: Iterable[int]
) -> DataFrame:
    """Return one row per job code and 30-day period, with periods numbered backwards from ``end``."""
    codes = (
        entries(ref_lists, "romecode")
        .selectExpr("code as rome_code")
        .dropna()
        .distinct()
    )
    period_starts = [end - timedelta(PERIOD_DAYS * (period + 1)) for period in periods]
    return codes.withColumn("period_start", F.explode(F.lit(period_starts)))


def build_feed_b_history(
    arrivals: DataFrame, work_items: DataFrame, end: date
) -> DataFrame:
    """Return the flattened arrivals for each work item; a boundary date belongs to both adjacent periods."""
    offers = arrivals.dropna(subset=["id", "intitule"])
    with_age = offers.withColumn(
        "age", F.date_diff(F.lit(end), to_utc_date("date_creation"))
    ).filter("age >= 0")
    with_period = with_age.selectExpr(
        "*",
        f"explode(sequence((age - 1) div {PERIOD_DAYS}, age div {PERIOD_DAYS})) as period",
    )
    with_period = with_period.withColumn(
        "period_end", F.date_sub(F.lit(end), F.expr(f"int(period * {PERIOD_DAYS})"))
    )
    with_period = with_period.withColumn(
        "period_start", F.date_sub("period_end", PERIOD_DAYS)
    )
    matched = salted_join(with_period, work_items, WORK_ITEM_KEY, "inner", "arrival_id")
    return feed_b.flattened(matched, FEED_B_HISTORY_FIELDS, single_cell).distinct()


def filter_new_arrivals(
    arrivals: DataFrame, bronze: DataFrame, max_age_days: int = 30
) -> DataFrame:
    """Return the first arrival of each recent employment-service offer that is not yet in bronze."""
    is_recent = micros_between("date_creation", "fetched_at").between(
        0, max_age_days * DAY_MICROS
    )
    recent = arrivals.filter(is_recent).filter("id is not null")
    recent = recent.select(
        "id", "arrival_id", "fetched_at", "intitule", "date_creation", "rome_code"
    )
    existing_ids = (
        bronze.filter(F.col("source") == feed_b.SOURCE)
        .selectExpr("id_local as id")
        .distinct()
    )
    return first_per_key(recent, ["id"], ["arrival_id"]).join(
        existing_ids, "id", "left_anti"
    )


def filter_within_quota(arrivals: DataFrame, budgets: Iterable[int]) -> DataFrame:
    """For each budget, return the arrivals within their search term's daily quota."""
    search_keys = ["code_rome", "search_term"]
    term_counts = arrivals.groupBy("code_rome").agg(
        F.expr("count(distinct search_term) as terms")
    )
    deduplicated = arrivals.select(
        "arrival_id", to_utc_date("fetched_at").alias("run_date"), *search_keys
    ).distinct()
    ranked = numbered(
        deduplicated, ["arrival_id"], ["run_date", *search_keys], name="turn"
    )
    within_quota = (
        salted_join(ranked, term_counts, ["code_rome"], "inner", "arrival_id")
        .withColumn("max_results", F.explode(F.lit(sorted(set(budgets)))))
        .selectExpr("*", "greatest(max_results div terms, 1) as term_quota")
        .filter("turn <= term_quota")
    )
    return numbered(
        within_quota, ["arrival_id"], ["max_results", "run_date"]
    ).selectExpr(
        "max_results",
        "arrival_id",
        "run_date",
        *search_keys,
        "term_quota",
        "rank <= max_results as within_cap",
    )


@job
def collect_feed_a_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    end: date = HISTORY_END,
    periods: int = PERIODS,
) -> DataFrame:
    """Backfill the aggregator's deduplicated offers into flat CSV by 30-day period.

    The collected ids and their count are checkpointed after each batch of periods. A rerun on the same
    ``out_dir``, after an interruption or with more ``periods``, writes only the missing offers.
    """
    backfill = Backfill(
        spark, f"{resolve_output_folder(spark, 'history', out_dir)}/feed_a"
    )
    offers = checkpoint_frame(
        build_feed_a_history(load(spark, data_dir, "feed_a", spread=True), end, periods)
    )
    for period_batch in batched(range(periods), PERIODS_PER_STEP):
        pending_offers = backfill.pending(
            offers.filter(F.col("period").isin(*period_batch)), ["id"]
        )
        backfill.finish(pending_offers, pending_offers.select("id"))
    return offers


@job
def collect_feed_b_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    end: date = HISTORY_END,
    periods: int = PERIODS,
) -> DataFrame:
    """Backfill the employment service's offers into CSV partitioned by job code and period.

    Completed work items, including empty ones, are checkpointed after each batch and skipped on restart.
    """
    backfill = Backfill(
        spark, f"{resolve_output_folder(spark, 'history', out_dir)}/feed_b"
    )
    arrivals = load(spark, data_dir, "feed_b")
    ref_lists = load(spark, data_dir, "ref_lists")
    for period_batch in batched(range(periods), PERIODS_PER_STEP):
        pending_items = measured(
            backfill.pending(
                build_work_items(ref_lists, end, period_batch), WORK_ITEM_KEY
            )
        )
        backfill.finish(
            build_feed_b_history(arrivals, pending_items, end),
            pending_items,
            WORK_ITEM_KEY,
        )
    return build_feed_b_history(
        arrivals, build_work_items(ref_lists, end, range(periods)), end
    )


@job
def unseen_offers(
    spark: SparkSession, data_dir: str, max_age_days: int = 30
) -> DataFrame:
    """Return the recent employment-service offers that are not yet in the warehouse."""
    return filter_new_arrivals(
        load(spark, data_dir, "feed_b"),
        load(spark, data_dir, "raw_offre"),
        max_age_days,
    )


@job
def collection_quota(
    spark: SparkSession, data_dir: str, budgets: Sequence[int] = (20, 10_000)
) -> DataFrame:
    """Split a run's result budget across each job code's search terms, filling quotas in arrival order.

    ``within_cap`` flags the arrivals that also fit the budget when it is applied as an overall daily cap.
    """
    return filter_within_quota(load(spark, data_dir, "feed_a"), budgets)
