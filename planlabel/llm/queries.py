"""Queries that run each operator on a data directory's full ``documents`` table with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from planlabel.llm.exact_dedup import find_exact_copies
from planlabel.llm.language_id import fit_language_network, identify_languages
from planlabel.llm.line_dedup import remove_similar_lines
from planlabel.llm.minhash import MinHashSettings
from planlabel.llm.mixing import Curriculum, plan_mix
from planlabel.llm.near_dedup import find_near_duplicates
from planlabel.llm.pieces import Tokenizer
from planlabel.llm.quality import apply_quality_rules
from planlabel.llm.secret_scan import PATTERNS, scan_secrets
from planlabel.llm.token_counts import length_histogram
from planlabel.llm.toxicity import fit_toxicity_model, score_toxicity
from planlabel.sources.tables import spread, table_path

# Sources are assigned schedules round-robin: ramp down, peak halfway, ramp up. These integrate to weights 5, 2 and 1.
CURRICULUM = Curriculum(
    [(7, 5, 3), (1.5, 2.5, 1.5), (0, 0.5, 3)], total_share=1.5, max_epochs=2
)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, partitioned for expensive per-row processing."""
    path = table_path(data_dir, "documents")
    return spread(spark.read.parquet(path), path)


def _in_fold(fold: int, num_folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document is sampled into the mix and at which positions, sorted by first position."""
    plan = plan_mix(read_documents(spark, data_dir), CURRICULUM)
    plan = plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "positions"
    )
    return plan.orderBy(F.get("positions", 0).asc_nulls_last(), "doc_id")


def sentencepiece_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token ids and whether they decode back to the original text."""
    encoded = Tokenizer(spark).encode(read_documents(spark, data_dir), verify=True)
    return encoded.select("doc_id", "token_ids", "n_tokens", "round_trip")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on ``labels``, holding out a third of the documents."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    held_out = _in_fold(1, 3)
    labels = spark.read.parquet(table_path(data_dir, "labels")).select(
        "doc_id", "toxic"
    )
    model = fit_toxicity_model(docs.filter(~held_out), labels=labels)
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with near duplicates of earlier lines removed."""
    return remove_similar_lines(read_documents(spark, data_dir)).select(
        "doc_id", "text", "n_lines", "n_removed_lines"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using three-word shingles and a Jaccard threshold of 0.85."""
    return find_near_duplicates(
        read_documents(spark, data_dir),
        MinHashSettings(shingle_words=3, threshold=0.85),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on ``lang``, holding out a fifth of the documents."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(0, 5)
    network = fit_language_network(docs.filter(~held_out))
    return identify_languages(docs, network).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, for each sequence length, the document count, quantile and tokens retained at that context length."""
    return length_histogram(
        read_documents(spark, data_dir), Tokenizer(spark).token_count()
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end`` spans, with counts and a digest of the pattern matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.transform(
                secrets, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    kinds = [pattern.kind for pattern in PATTERNS]
    return scan_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and which member is kept."""
    return find_exact_copies(read_documents(spark, data_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, its boilerplate counts within its source, and whether it is kept."""
    return apply_quality_rules(read_documents(spark, data_dir)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "kept",
        ),
        *("n_removed_lines", "n_removed_words", "depleted"),
    )
