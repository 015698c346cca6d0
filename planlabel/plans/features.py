"""Feature engineering queries over labelled codes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planlabel.functions.common import complex_literal
from planlabel.jobs import training
from planlabel.operators import features, labelling, profiles, sizing, terms
from planlabel.operators.numbering import with_position
from planlabel.plans.inputs import stop_words, build_training_matrix, read_training_set
from planlabel.schema import CODE_COLUMNS
from planlabel.settings import DEFAULTS, UNSPLIT
from planlabel.sources.scratch import create_scratch_folder
from planlabel.sources.tables import read_repartitioned_table, read_table, table_path


def load_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the complete records that are labelled with one of the five classes."""
    return training.load_training_set(spark, table_path(data_dir, "labelled_codes"))


def training_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per column of the training input, to show why records are dropped."""
    return profiles.null_profile(
        read_table(spark, data_dir, "labelled_codes"), CODE_COLUMNS
    )


def prepare_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the combined text and cleaned categories used to build features."""
    return features.build_model_inputs(read_table(spark, data_dir, "labelled_codes"))


def label_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training set's classes with their label indices and record counts."""
    return features.index_class_labels(
        labelling.filter_training_records(read_table(spark, data_dir, "labelled_codes"))
    )


def text_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unigrams and bigrams in each training record."""
    counts = terms.term_counts(
        read_training_set(spark, data_dir), stop_words(spark, data_dir)
    )
    return counts.selectExpr(
        "record_id", "term", "if(contains(term, ' '), 2, 1) AS words", "occurrences"
    )


def top_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training set's most frequent terms with their inverse document frequency."""
    return terms.top_terms(
        read_training_set(spark, data_dir),
        stop_words(spark, data_dir),
        DEFAULTS.max_terms,
    )


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the L2-normalized TF-IDF weights of each training record's vocabulary terms."""
    records = read_training_set(spark, data_dir)
    vocabulary = terms.Vocabulary.learn(
        records, stop_words(spark, data_dir), DEFAULTS.max_terms
    )
    return (
        vocabulary.with_weights(records)
        .selectExpr(
            "record_id",
            "inline(arrays_zip(tfidf.indices, tfidf.values)) AS (index, weight)",
        )
        .select(
            "record_id",
            F.get(complex_literal(vocabulary.terms), "index").alias("term"),
            "weight",
        )
    )


def feature_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every feature in slot order: terms, then payers, states and acronyms."""
    records = read_training_set(spark, data_dir)
    return features.FeatureSpace.learn(
        records, stop_words(spark, data_dir), DEFAULTS.max_terms
    ).named_catalog()


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training matrix as sparse rows, saving the fitted features and classes as a side effect."""
    matrix = build_training_matrix(spark, data_dir, UNSPLIT)
    training.store_features(matrix, create_scratch_folder(spark, "features"))
    feature_count = F.lit(matrix.space.size).alias("feature_count")
    return matrix.rows.select(
        "record_id", "label", feature_count, "slots", "slot_values"
    )


def one_hot_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's one-hot payer, state and acronym indices, with null for values unseen in training."""
    records = labelling.filter_training_records(
        read_table(spark, data_dir, "labelled_codes")
    )
    categories = with_position(
        features.distinct_categories(records), ["token"], ["kind"]
    )
    requests = read_table(spark, data_dir, "score_requests")
    return features.with_category_values(
        requests, features.split_catalog_by_kind(categories), "position"
    ).selectExpr(
        "request_id",
        "int(payer_name_position) AS payer_index",
        "int(state_name_position) AS state_index",
        "int(acronym_position) AS acronym_index",
    )


def approx_feature_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct payers, states, acronyms and terms in each month's sheets."""
    return sizing.estimate_feature_cardinality(
        read_repartitioned_table(spark, data_dir, "raw_codes"),
        stop_words(spark, data_dir),
    )


def approx_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidate vocabulary from all raw sheets, ranked by frequency."""
    codes = read_repartitioned_table(spark, data_dir, "raw_codes")
    return sizing.frequent_terms(codes, stop_words(spark, data_dir), DEFAULTS.max_terms)
