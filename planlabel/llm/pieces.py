"""Encode text as SentencePiece token ids and decode it back.

Rows are processed independently with no shuffle, so null ids and duplicate rows need no special handling. The compiled
model, whose size depends only on its vocabulary, is broadcast.
"""

import functools
import os
from collections.abc import Callable
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from planlabel.llm.batches import apply_in_chunks, slice_by_size
from planlabel.llm.frames import broadcast_with_code, expand_struct
from planlabel.llm.transducer import PieceTransducer

DEFAULT_MODEL = "piece_bpe_32k.model"

# Encode in large chunks: the larger the chunk, the higher its share of duplicate words.
_SLICE_BYTES = 4 << 20
_SLICE_TOKENS = 2 << 20

_compile_transducer = functools.lru_cache(maxsize=2)(PieceTransducer)


class Tokenizer:
    """A tokenizer backed by a SentencePiece model file, by default ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``.

    The model must be unigram or BPE, with byte fallback and no character map; other models are rejected. Ties between
    equal-cost unigram paths go to the one with the longer last piece.
    """

    def __init__(self, spark: SparkSession, model_path: str | None = None) -> None:
        path = (
            Path(model_path)
            if model_path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        )
        self._transducer = broadcast_with_code(
            spark, _compile_transducer(path.read_bytes())
        )

    def encode(self, docs: DataFrame, verify: bool = False) -> DataFrame:
        """Add ``token_ids`` and ``n_tokens``. Empty text has no tokens, and a literal ``<s>`` is treated as plain text.

        With ``verify``, also decode the ids and add ``round_trip``, which is true if the result equals the input. This
        holds unless normalization changed the text, as it does for the model's own whitespace marker, U+2581.
        """

        def encode_chunk(transducer: PieceTransducer, texts: pa.Array) -> pa.Array:
            token_ids = transducer.encode(texts)
            fields = {
                "token_ids": token_ids,
                "n_tokens": token_ids.value_lengths().cast(pa.int64()),
            }
            if verify:
                fields["round_trip"] = pc.equal(
                    transducer.decode(token_ids), texts.fill_null("")
                )
            return pa.record_batch(fields).to_struct_array()

        schema = "token_ids array<int>, n_tokens bigint" + (
            ", round_trip boolean" if verify else ""
        )
        return expand_struct(docs, self._of_text(encode_chunk, schema))

    def token_count(self) -> Column:
        """Return the token count of the ``text`` column. Only the count leaves the UDF, not the token ids."""
        return self._of_text(
            lambda transducer, texts: transducer.encode(texts).value_lengths(), "int"
        )

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Decode ``token_ids`` into a ``text`` column.

        A null list decodes to an empty string, and control pieces produce no output. Null or out-of-vocabulary ids map
        to the unknown piece. Invalid UTF-8 bytes become U+FFFD.
        """
        transducer = self._transducer

        def decode(token_ids: pa.Array) -> pa.Array:
            slices = slice_by_size(
                token_ids.value_lengths().fill_null(0).to_numpy(), _SLICE_TOKENS
            )
            return pa.concat_arrays(
                [transducer.value.decode(token_ids[rows]) for rows in slices]
            )

        return encoded.withColumn("text", F.arrow_udf(decode, "string")("token_ids"))

    def _of_text(
        self, func: Callable[[PieceTransducer, pa.Array], pa.Array], return_type: str
    ) -> Column:
        transducer = self._transducer

        def tokenize(texts: pa.Array) -> pa.Array:
            return apply_in_chunks(
                functools.partial(func, transducer.value), texts, _SLICE_BYTES
            )

        return F.arrow_udf(tokenize, return_type)("text")
