"""Classify offers by contract type, seniority and work mode using label and keyword rules."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from offerloom.functions.columns import sql_string_literal
from offerloom.functions.text import contains_any_sql
from offerloom.matching import keywords
from offerloom.operators.joins import collect_if_within_limit, salted_join
from offerloom.operators.phrases import with_phrases
from offerloom.operators.ranking import first_per_key
from offerloom.registry import job
from offerloom.sources.inputs import entries, load

MAX_INLINE_ENTRIES = 64


@dataclass(frozen=True)
class RuleSet:
    """Rules for matching an offer to one entry of a reference list.

    An entry is matched first by its label in each of ``label_columns``, then by the ``keywords``
    listed under its label. Each rule outweighs all later rules combined, and ties are broken by
    lowest id. All comparisons are case-insensitive substring matches.
    """

    list_name: str
    result: str
    label_columns: Sequence[str]
    keywords: Mapping[str, Mapping[str, Sequence[str]]]

    @property
    def columns(self) -> list[str]:
        """The offer columns referenced by the rules."""
        return sorted(
            {
                *self.label_columns,
                *(
                    column
                    for keywords_by_column in self.keywords.values()
                    for column in keywords_by_column
                ),
            }
        )

    def score(self, label_sql: str) -> str:
        """Build the SQL for an entry's score, one bit per rule, given the SQL for its lowercase label."""
        conditions = [
            f"contains(_{column}, {label_sql})" for column in self.label_columns
        ]
        for label, keywords_by_column in self.keywords.items():
            keyword_match_sql = " or ".join(
                contains_any_sql(f"_{column}", words)
                for column, words in keywords_by_column.items()
            )
            conditions.append(
                f"{label_sql} = {sql_string_literal(label)} and ({keyword_match_sql})"
            )
        return " + ".join(
            f"if({condition}, {1 << bit}, 0)"
            for bit, condition in enumerate(reversed(conditions))
        )


CONTRACT = RuleSet(
    "contrat", "id_contrat", ["contract_type", "description"], keywords.CONTRACT
)
SENIORITY = RuleSet(
    "seniorite",
    "id_seniorite",
    ["experience_required", "description"],
    keywords.SENIORITY,
)
REMOTE_WORK = RuleSet(
    "teletravail", "id_teletravail", ["description"], keywords.REMOTE_WORK
)


def with_best_entry(
    offers: DataFrame,
    ref_lists: DataFrame,
    rules: RuleSet,
    inline_limit: int = MAX_INLINE_ENTRIES,
) -> DataFrame:
    """Add the id of the highest-scoring reference entry, or null if no rule matches.

    Short lists, the usual case, are inlined as one expression to avoid a join and a shuffle. For
    longer lists, each offer is joined only to the entries that match its text columns.
    """
    ref_entries = (
        entries(ref_lists, rules.list_name)
        .selectExpr("entry_id", "lower(label) as _label")
        .dropna()
    )
    normalized_offers = offers.selectExpr(
        "*", *(f"lower({column}) as _{column}" for column in rules.columns)
    )
    entry_rows = collect_if_within_limit(ref_entries, inline_limit)
    matched = (
        _match_by_join(normalized_offers, ref_entries, rules)
        if entry_rows is None
        else _match_inline(normalized_offers, entry_rows, rules)
    )
    return matched.select(*offers.columns, rules.result)


def _match_inline(
    normalized_offers: DataFrame, entry_rows: Sequence[Row], rules: RuleSet
) -> DataFrame:
    entry_by_score_column = {
        f"_score_{index}": entry for index, entry in enumerate(sorted(entry_rows))
    }
    scored = normalized_offers.selectExpr(
        "*",
        *(
            f"{rules.score(sql_string_literal(label))} as {name}"
            for name, (_, label) in entry_by_score_column.items()
        ),
    )
    when_clauses = " ".join(
        f"when {name} then {entry_id}L"
        for name, (entry_id, _) in entry_by_score_column.items()
    )
    max_score_sql = f"array_max(array({', '.join(['0', *entry_by_score_column])}))"
    return scored.selectExpr(
        "*",
        f"case {max_score_sql} when 0 then bigint(null) {when_clauses} end as {rules.result}",
    )


def _match_by_join(
    normalized_offers: DataFrame, ref_entries: DataFrame, rules: RuleSet
) -> DataFrame:
    ref_entries = ref_entries.groupBy("_label").agg(
        F.min("entry_id").alias(rules.result)
    )
    search_columns = {
        f"_in_{column}": F.col(f"_{column}") for column in rules.label_columns
    }
    label_matches = with_phrases(
        normalized_offers, "id_offre", search_columns, ref_entries.select("_label")
    )
    candidate_labels = F.array_distinct(
        F.concat(*search_columns, F.lit(list(rules.keywords)))
    )
    scored = label_matches.withColumn("_label", F.explode(candidate_labels)).selectExpr(
        "id_offre", "_label", f"{rules.score('_label')} as score"
    )
    candidates = salted_join(
        scored.filter("score > 0"), ref_entries, ["_label"], "inner", "id_offre"
    )
    best_matches = first_per_key(
        candidates, ["id_offre"], [F.desc("score"), rules.result]
    )
    return normalized_offers.join(
        best_matches.select("id_offre", rules.result), "id_offre", "left"
    )


def best_entries(offers: DataFrame, ref_lists: DataFrame, rules: RuleSet) -> DataFrame:
    """Return each offer's ids and the id of its best-matching reference entry."""
    return with_best_entry(offers, ref_lists, rules).select(
        "id_offre", "id_local", rules.result
    )


@job
def match_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a contract type to each offer, prioritising label matches over keyword matches."""
    return best_entries(
        load(spark, data_dir, "raw_offre", spread=True),
        load(spark, data_dir, "ref_lists"),
        CONTRACT,
    )


@job
def match_seniority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a seniority level to each offer, prioritising label matches over keyword matches."""
    return best_entries(
        load(spark, data_dir, "raw_offre", spread=True),
        load(spark, data_dir, "ref_lists"),
        SENIORITY,
    )


@job
def match_remote_work(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each offer as remote, on-site or hybrid from its description."""
    return best_entries(
        load(spark, data_dir, "raw_offre", spread=True),
        load(spark, data_dir, "ref_lists"),
        REMOTE_WORK,
    )
