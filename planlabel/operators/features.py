"""The feature space: TF-IDF terms followed by one-hot encoded payers, states and acronyms.

A sparse vector is stored as two columns: ``slots``, its non-zero indices in ascending order, and ``slot_values``.

Category cardinality grows with the data, so categories are kept in lookup tables and joined to the codes. With one
table per kind, states can still be broadcast when payers need a shuffle join, where Spark splits skewed keys.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planlabel.functions.common import complex_literal, percent, named_struct
from planlabel.functions.text import (
    clean_acronym,
    descriptive_text,
    or_empty,
    fill_unknown,
    trim,
)
from planlabel.operators.labelling import normalize_nulls
from planlabel.operators.numbering import with_position
from planlabel.operators.terms import Vocabulary
from planlabel.runtime import run_concurrently
from planlabel.schema import STATUS
from planlabel.sources.scratch import materialize_partitions, materialized
from planlabel.sources.tables import collect_lookup_table, create_local_dataframe

TERM = "term"
CATEGORY_KINDS = ("payer_name", "state_name", "acronym")
CATALOG_SCHEMA = "slot int, kind string, token string, idf double"

# Feature name prefix for each kind of token.
NAME_PREFIXES = {
    TERM: "",
    "payer_name": "PAYER NAME_",
    "state_name": "STATE NAME_",
    "acronym": "ACRONYM_clean_",
}


def category_tokens(trim_acronym: bool = True) -> dict[str, Column]:
    """Return the token expression for each category kind. Payer and state names are not normalized."""
    acronym = clean_acronym() if trim_acronym else F.upper("acronym")
    return {
        "payer_name": F.col("payer_name"),
        "state_name": F.col("state_name"),
        "acronym": acronym,
    }


def build_model_inputs(labelled_df: DataFrame) -> DataFrame:
    """Select each record's combined text and categories, filling missing values with defaults."""
    return normalize_nulls(labelled_df).select(
        "record_id",
        fill_unknown("payer_name").alias("payer_name"),
        fill_unknown("state_name").alias("state_name"),
        or_empty(clean_acronym()).alias("acronym_clean"),
        trim(descriptive_text()).alias("combined_text"),
    )


def index_class_labels(records: DataFrame) -> DataFrame:
    """Return each training class with its size and a zero-based ``label`` assigned in code point order."""
    return (
        records.groupBy(STATUS)
        .agg(F.count("*").alias("records"))
        .agg(
            F.collect_list(F.struct(STATUS, "records")).alias("classes"),
            F.sum("records").alias("total"),
        )
        .select("total", F.posexplode(F.sort_array("classes")).alias("label", "class"))
        .select(
            f"class.{STATUS}",
            "label",
            "class.records",
            percent("class.records", "total").alias("percent"),
        )
    )


def distinct_categories(records: DataFrame) -> DataFrame:
    """Return the distinct ``kind`` and ``token`` pairs. Expects records with no missing values."""
    tokens = F.array(
        *(
            named_struct(kind=F.lit(kind), token=token)
            for kind, token in category_tokens().items()
        )
    )
    return records.select(F.inline(tokens)).distinct()


def with_category_values(
    codes: DataFrame,
    categories: Mapping[str, DataFrame],
    value_col: str,
    trim_acronym: bool = True,
) -> DataFrame:
    """Add ``<kind>_<value_col>`` by joining each kind's lookup table on ``token``. Unseen categories get null."""
    for kind, token in category_tokens(trim_acronym).items():
        lookup_df = categories[kind].selectExpr(
            "token AS _token", f"{value_col} AS {kind}_{value_col}"
        )
        codes = codes.join(lookup_df, token == F.col("_token"), "left").drop("_token")
    return codes


def split_catalog_by_kind(catalog: DataFrame) -> dict[str, DataFrame]:
    """Split a catalog on its ``kind`` column into one materialized table per category kind."""
    return materialize_partitions(
        catalog.filter(F.col("kind").isin(*CATEGORY_KINDS)), "kind", CATEGORY_KINDS
    )


@materialized
def _index_categories(records: DataFrame) -> DataFrame:
    slot_order = [
        F.array_position(complex_literal(CATEGORY_KINDS), F.col("kind")),
        "token",
    ]
    return with_position(distinct_categories(records), slot_order)


@dataclass(frozen=True)
class FeatureSpace:
    """Fitted features. ``catalog`` has ``size`` rows, one per slot; ``categories`` has a lookup table per kind."""

    vocabulary: Vocabulary
    term_slots: Sequence[int]
    catalog: DataFrame
    categories: Mapping[str, DataFrame]
    size: int

    @classmethod
    def learn(
        cls, records: DataFrame, stop_words: Sequence[str], max_terms: int
    ) -> "FeatureSpace":
        """Assign slots to the most frequent terms, then to all categories, in code point order within each kind."""
        spark = records.sparkSession
        vocabulary, indexed_df = run_concurrently(
            spark,
            lambda: Vocabulary.learn(records, stop_words, max_terms),
            lambda: _index_categories(records),
        )
        slots = list(range(len(vocabulary.terms)))
        terms = [
            (slot, TERM, vocabulary.terms[slot], vocabulary.idf[slot]) for slot in slots
        ]
        categories = indexed_df.selectExpr(
            f"int(position + {len(slots)}) AS slot", "kind", "token", "1D AS idf"
        )
        catalog = create_local_dataframe(spark, terms, CATALOG_SCHEMA).unionByName(
            categories
        )
        return cls(
            vocabulary,
            slots,
            catalog,
            split_catalog_by_kind(categories),
            len(slots) + categories.count(),
        )

    @classmethod
    def from_catalog(
        cls, catalog: DataFrame, stop_words: Sequence[str]
    ) -> "FeatureSpace":
        """Restore a feature space from a saved catalog without refitting."""
        terms_df = catalog.filter(F.col("kind") == TERM).select("slot", "token", "idf")
        terms, categories, size = run_concurrently(
            catalog.sparkSession,
            lambda: sorted(collect_lookup_table(terms_df, "terms")),
            lambda: split_catalog_by_kind(catalog),
            catalog.count,
        )
        vocabulary = Vocabulary(
            stop_words, [term.token for term in terms], [term.idf for term in terms]
        )
        return cls(vocabulary, [term.slot for term in terms], catalog, categories, size)

    def named_catalog(self) -> DataFrame:
        """Return each slot with its kind, token and human-readable ``feature_name``."""
        prefix = F.element_at(
            complex_literal(NAME_PREFIXES, "map<string,string>"), F.col("kind")
        )
        return self.catalog.select(
            "slot", "kind", "token", F.concat(prefix, "token").alias("feature_name")
        )

    def with_vectors(self, codes: DataFrame, trim_acronym: bool = True) -> DataFrame:
        """Add each code's feature vector, ignoring out-of-vocabulary terms and unseen or null categories."""
        encoded_df = with_category_values(codes, self.categories, "slot", trim_acronym)
        term_slots = complex_literal(self.term_slots, "array<int>")
        category_slots = F.array_compact(
            F.array(*(f"{kind}_slot" for kind in CATEGORY_KINDS))
        )
        slots = F.concat(
            F.transform("tfidf.indices", lambda index: F.get(term_slots, index)),
            category_slots,
        )
        values = F.concat(
            "tfidf.values", F.array_repeat(F.lit(1.0), F.size(category_slots))
        )
        entries = F.sort_array(
            F.arrays_zip(slots.alias("slots"), values.alias("slot_values"))
        )
        return (
            self.vocabulary.with_weights(encoded_df)
            .withColumn("_entries", entries)
            .select(*codes.columns, "_entries.slots", "_entries.slot_values")
        )
