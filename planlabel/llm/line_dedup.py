"""Line-level near-duplicate removal using an exact set-similarity join.

1. Count token frequencies across the corpus in a fixed-size hash table. The join is exact under any consistent token
   ordering, so collisions between rare and frequent tokens only affect performance.
2. Reduce each line to a sketch of its rarest tokens, keeping only the first line for each distinct token set.
3. Partition lines by prefix token and generate candidate pairs with the filters in ``prefix_filter``. Hot tokens are
   salted into slices that are assigned to different partitions.
4. Verify the candidate pairs against their actual words.

One match with an earlier line is enough to mark a line as a duplicate. Each line therefore starts by probing its own
slices for a few candidates. If none match, later rounds fetch more candidates from more slices until all have been
checked. This avoids an all-pairs comparison within large clusters of similar lines without missing any duplicates.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from planlabel.functions.common import named_struct
from planlabel.llm.batches import (
    SLICE_BYTES,
    byte_lengths,
    slice_by_size,
    hash_words,
    mix64,
    expand_ranges,
    split_batches,
)
from planlabel.llm.frames import (
    prepare_shuffle_join,
    join_as_struct,
    broadcast_with_code,
    materialize_and_clean_shuffle,
    expand_struct,
)
from planlabel.llm.parcels import (
    COUNT_AT_LEVEL,
    PACKED_RECORDS_SCHEMA,
    count_hashes,
    pack,
    unpack_records,
)
from planlabel.llm.prefix_filter import (
    POSTING_DTYPE,
    SKETCH_SCHEMA,
    PrefixIndex,
    are_similar,
    build_postings,
    prefix_tokens,
    sketch_lines,
)
from planlabel.llm.text import (
    document_text,
    has_word,
    index_range,
    join_lines,
    bind_once,
    split_lines,
)
from planlabel.operators.numbering import top_n_rows_per_group
from planlabel.runtime import task_count
from planlabel.sources.scratch import materialized

_LINE_KEY = ["doc_id", "line_no"]
_EARLIER_LINE_KEY = ["earlier_doc_id", "earlier_line_no"]
_CANDIDATE_SCHEMA = (
    "doc_id bigint, line_no int, earlier_doc_id bigint, earlier_line_no int"
)
_POSTINGS_PER_TASK = 1 << 19
_CANDIDATES_PER_BATCH = 1 << 17
_SKEW_FACTOR = 4
_INITIAL_QUOTA = 2
_EFFORT_GROWTH_FACTOR = 32


@dataclass(frozen=True)
class LineDedupSettings:
    """Settings for line deduplication.

    Two lines match if the Jaccard similarity of their ASCII-lowercased word sets is at least ``threshold``.

    The other settings only affect performance. ``counters`` is the size of the broadcast token tables, and a hot token
    is split into one slice per ``slice_size`` prefixes that contain it.
    """

    threshold: float = 0.8
    counters: int = 1 << 22
    slice_size: int = 4096

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and min(self.counters, self.slice_size) > 0):
            raise ValueError(f"Impossible settings: {self}")

    @property
    def fraction(self) -> Fraction:
        """The threshold as a fraction, for comparisons without rounding error."""
        return Fraction(self.threshold).limit_denominator()


def _sketch_distinct_lines(texts: DataFrame, settings: LineDedupSettings) -> DataFrame:
    """Return the sketch of the first line for each distinct token set."""

    def hash_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        return (hash_words(batch["text"])[0] for batch in split_batches(batches))

    token_levels = broadcast_with_code(
        texts.sparkSession,
        count_hashes(texts.select("text"), hash_tokens, settings.counters),
    )

    def build_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            sketch_lines(batch, token_levels.value, settings.fraction)
            for batch in split_batches(batches)
        )

    return top_n_rows_per_group(
        texts.mapInArrow(build_sketches, SKETCH_SCHEMA), 1, _LINE_KEY, ["digest"]
    ).drop("digest", "position")


def _count_prefix_levels(
    sketches_df: DataFrame, settings: LineDedupSettings
) -> np.ndarray:
    return count_hashes(
        sketches_df.select("prefix"),
        lambda batches: map(prefix_tokens, batches),
        settings.counters,
    )


def _plan_partitions(
    spark: SparkSession, prefix_levels: np.ndarray, settings: LineDedupSettings
) -> tuple[int, np.ndarray]:
    """Return the number of search partitions and the number of slices for each counter's tokens.

    Counters hit by at most one prefix get no slices. In a large corpus many tokens collide in every counter, so only
    a count well above the mean indicates a hot token.
    """
    counts = np.where(COUNT_AT_LEVEL > 1, COUNT_AT_LEVEL, 0)
    num_postings = int(counts[prefix_levels].sum())
    num_partitions = task_count(
        spark, num_postings, settings.slice_size, _POSTINGS_PER_TASK
    )
    slice_size = max(
        settings.slice_size, _SKEW_FACTOR * num_postings / settings.counters
    )
    return (
        num_partitions,
        np.minimum(np.ceil(counts / slice_size), num_partitions).astype(
            np.min_scalar_type(num_partitions)
        )[prefix_levels],
    )


@dataclass(frozen=True)
class _CandidateSearch:
    """Executor-side logic for one round of candidate generation.

    Each line probes up to ``effort`` slices per token, and its candidate quota scales with ``effort``.
    """

    settings: LineDedupSettings
    effort: int
    tasks: int
    slices: Broadcast[np.ndarray]

    def deal(
        self, fanout: int, sketches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Route each posting to up to ``fanout`` consecutive slices of its token, starting at its line's own slice."""
        for batch in sketches:
            postings = build_postings(
                batch, self.settings.fraction, self._slices_of(prefix_tokens(batch)) > 0
            )
            base_salts = (mix64(postings["doc_id"]) >> 33).astype(np.int64) + postings[
                "line_no"
            ]
            posting_indices, salts = expand_ranges(
                base_salts, np.minimum(self._slices_of(postings["token"]), fanout)
            )
            tokens = postings["token"][posting_indices]
            yield pack(
                postings.take(posting_indices),
                (tokens + salts % self._slices_of(tokens)) % self.tasks,
            )

    def join(
        self, is_self_join: bool, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Index a partition's build-side postings, which must arrive first, then probe with the ``asking`` postings."""
        build_side = [np.empty(0, POSTING_DTYPE)]
        index = None
        for batch in batches:
            build_side.append(
                unpack_records(batch.filter(pc.invert(batch["asking"])), POSTING_DTYPE)
            )
            if batch["asking"].true_count:
                index = index or PrefixIndex(
                    np.concatenate(build_side), self.settings.fraction
                )
                yield from self._answer(
                    index, unpack_records(batch.filter(batch["asking"]), POSTING_DTYPE)
                )
        if is_self_join:
            index = PrefixIndex(np.concatenate(build_side), self.settings.fraction)
            yield from self._answer(index, index.postings)

    def _answer(
        self, index: PrefixIndex, probes: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        quota = _INITIAL_QUOTA * self.effort
        batch_size = max(1, _CANDIDATES_PER_BATCH // quota)
        for probe_batch in np.split(probes, range(batch_size, len(probes), batch_size)):
            later, earlier, has_more = index.search(probe_batch, quota)
            pending_probes = probe_batch[
                has_more | (self._slices_of(probe_batch["token"]) > self.effort)
            ]
            sides = [
                np.concatenate([side, pending_probes]) for side in (later, earlier)
            ]
            yield pa.record_batch(
                [side[name] for side in sides for name in _LINE_KEY],
                names=_LINE_KEY + _EARLIER_LINE_KEY,
            )

    def _slices_of(self, tokens: np.ndarray) -> np.ndarray:
        return self.slices.value[tokens % self.settings.counters].astype(np.int64)


def _find_candidates(
    sketches_df: DataFrame,
    pending_df: DataFrame | None,
    prefix_levels: np.ndarray,
    effort: int,
    settings: LineDedupSettings,
) -> DataFrame:
    """Return candidate pairs for the lines in ``pending_df``, or for all lines if it is None.

    A line whose search is incomplete is also paired with itself as a marker.
    """
    if pending_df is not None:
        prefix_levels = prefix_levels * (_count_prefix_levels(pending_df, settings) > 0)
    num_partitions, slice_counts = _plan_partitions(
        sketches_df.sparkSession, prefix_levels, settings
    )
    search = _CandidateSearch(
        settings,
        effort,
        num_partitions,
        broadcast_with_code(sketches_df.sparkSession, slice_counts),
    )
    postings_df = sketches_df.mapInArrow(
        partial(search.deal, 1), PACKED_RECORDS_SCHEMA
    ).withColumn("asking", F.lit(False))
    if pending_df is not None:
        probes_df = pending_df.mapInArrow(
            partial(search.deal, effort), PACKED_RECORDS_SCHEMA
        )
        postings_df = postings_df.union(probes_df.withColumn("asking", F.lit(True)))
    partitioned_df = postings_df.repartitionById(
        num_partitions, "bucket"
    ).sortWithinPartitions("asking")
    return partitioned_df.mapInArrow(
        partial(search.join, pending_df is None), _CANDIDATE_SCHEMA
    )


def _matched(
    pairs: DataFrame, texts: DataFrame, threshold: Fraction, of_all_lines: bool
) -> DataFrame:
    """Verify candidate pairs and return the distinct keys of the later lines that meet the similarity threshold.

    The first round (``of_all_lines``) uses a shuffle join. Later rounds need few lines, so Spark is left to broadcast
    their line numbers if they are small enough.
    """
    line_keys_df = pairs.select(*_LINE_KEY).union(pairs.select(*_EARLIER_LINE_KEY))
    line_numbers_df = materialize_and_clean_shuffle(
        line_keys_df.groupBy("doc_id").agg(
            F.collect_set("line_no").alias("line_numbers")
        )
    )

    def select_lines(lines: Column) -> Column:
        return F.transform(
            "line_numbers",
            lambda line_no: named_struct(line_no=line_no, line=F.get(lines, line_no)),
        )

    def verify(later: pa.Array, earlier: pa.Array) -> pa.Array:
        chunks = slice_by_size(byte_lengths(later) + byte_lengths(earlier), SLICE_BYTES)
        return pa.array(
            np.concatenate(
                [
                    are_similar(later[chunk], earlier[chunk], threshold)
                    for chunk in chunks
                ]
            )
        )

    joined_df = texts.join(
        prepare_shuffle_join(line_numbers_df) if of_all_lines else line_numbers_df,
        "doc_id",
    )
    lines_df = materialize_and_clean_shuffle(
        joined_df.select(
            "doc_id", F.inline(bind_once(split_lines(document_text()), select_lines))
        )
    )
    return (
        pairs.join(lines_df.toDF(*_EARLIER_LINE_KEY, "earlier_line"), _EARLIER_LINE_KEY)
        .join(lines_df, _LINE_KEY)
        .filter(F.arrow_udf(verify, "boolean")("line", "earlier_line"))
        .select(*_LINE_KEY)
        .distinct()
    )


@materialized
def find_original_lines(docs: DataFrame, settings: LineDedupSettings) -> DataFrame:
    """Return the ``line_numbers`` of each document's lines that contain words and match no earlier line, if any."""
    texts = docs.select(F.col("doc_id").cast("long"), "text").filter(
        "doc_id IS NOT NULL"
    )
    sketches_df = materialize_and_clean_shuffle(_sketch_distinct_lines(texts, settings))
    prefix_levels = _count_prefix_levels(sketches_df, settings)
    matched_dfs, pending_df, effort = [], None, 1
    while pending_df is None or pending_df.count():
        # Candidate selection depends on row arrival order, so materialize the result before any further shuffle.
        candidates_df = materialize_and_clean_shuffle(
            _find_candidates(sketches_df, pending_df, prefix_levels, effort, settings)
        )
        is_self_pair = F.expr("doc_id = earlier_doc_id AND line_no = earlier_line_no")
        pairs = materialize_and_clean_shuffle(
            candidates_df.filter(~is_self_pair).distinct()
        )
        matched_df = materialize_and_clean_shuffle(
            _matched(pairs, texts, settings.fraction, of_all_lines=pending_df is None)
        )
        matched_dfs.append(matched_df)
        pending_keys_df = materialize_and_clean_shuffle(
            candidates_df.filter(is_self_pair)
            .select(*_LINE_KEY)
            .distinct()
            .join(matched_df, _LINE_KEY, "left_anti")
        )
        pending_df = materialize_and_clean_shuffle(
            sketches_df.join(pending_keys_df, _LINE_KEY, "left_semi")
        )
        effort *= _EFFORT_GROWTH_FACTOR
    duplicates_df = reduce(DataFrame.union, matched_dfs).withColumnRenamed(
        "line_no", "later"
    )
    return (
        sketches_df.select(*_LINE_KEY)
        .unionByName(duplicates_df, allowMissingColumns=True)
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(
            F.array_except(F.collect_list("line_no"), F.collect_list("later")).alias(
                "line_numbers"
            )
        )
    )


def remove_similar_lines(
    docs: DataFrame, settings: LineDedupSettings = LineDedupSettings()
) -> DataFrame:
    """Remove each line of ``text`` that matches an earlier line, even if the earlier line is itself removed.

    Lines are ordered by ``doc_id`` and then by line number, so duplicates within a document are also removed. The
    threshold is inclusive. Lines with no words never match and are kept.

    Every input row is returned, with ``n_lines`` (the number of input lines containing words) and ``n_removed_lines``
    added. Null texts stay null. Rows with the same id are treated as one document and keep the same line numbers. Rows
    with a null id are excluded from matching and their text is unchanged.
    """
    joined_df, struct_col = join_as_struct(docs, find_original_lines(docs, settings))
    original_indices = F.coalesce(F.col(struct_col).line_numbers, F.array())

    def deduplicate_lines(lines: Column) -> Column:
        def build_result(blank_indices: Column, retained_indices: Column) -> Column:
            num_removed = F.when(F.col("doc_id").isNull(), 0).otherwise(
                F.size(lines) - F.size(retained_indices)
            )
            return named_struct(
                text=F.when(num_removed == 0, F.col("text")).otherwise(
                    join_lines(lines, retained_indices)
                ),
                n_lines=(F.size(lines) - F.size(blank_indices)).cast("long"),
                n_removed_lines=num_removed.cast("long"),
            )

        valid_indices = F.filter(
            original_indices, lambda line_no: line_no < F.size(lines)
        )
        return bind_once(
            F.filter(
                index_range(F.size(lines)), lambda line_no: ~has_word(lines[line_no])
            ),
            lambda blank_indices: bind_once(
                F.array_union(valid_indices, blank_indices),
                lambda retained_indices: build_result(blank_indices, retained_indices),
            ),
        )

    return expand_struct(
        joined_df, bind_once(split_lines(document_text()), deduplicate_lines)
    ).drop(struct_col)
