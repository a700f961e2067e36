"""Incrementally maintain token totals by source, language and tokenizer version.

All measures are additive, so cost scales with the batch of signed deltas and the corpus is never
recounted. An insert adds a document's counts, a delete subtracts them, and an update does both.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, raise_error, when
from pyspark.sql.types import StructType

from curbline.llm.batches import Batches, map_batches, text_or_empty, split_text_batches
from curbline.llm.tokenizing import Tokenizer
from curbline.sources import files
from curbline.sources.tables import (
    is_write_complete,
    read_table,
    create_local_dataframe,
    write_table,
)
from curbline.streaming.sinks import StreamingTable, Sink

KEYS = ("source", "lang", "tokenizer")
MEASURES = ("n_docs", "n_tokens", "n_bytes")
_COUNTS_SCHEMA = "source string, lang string, tokenizer string, n_docs long, n_tokens long, n_bytes long"


def count_tokens(documents: DataFrame, tokenizers: Sequence[Tokenizer]) -> DataFrame:
    """Return ``doc_id``, ``KEYS`` and ``MEASURES`` for each input row and tokenizer.

    The result can be used directly as insert deltas. Text is never truncated; null or empty text
    counts as a document with zero tokens. Rows are not deduplicated. Null ids, sources and languages
    are preserved, extra columns are ignored, and empty input yields empty output.
    """

    def count_batch_tokens(batches: Batches) -> Batches:
        encoders = {tokenizer.version: tokenizer.encoder() for tokenizer in tokenizers}
        for batch in split_text_batches(batches):
            for version, encode in encoders.items():
                yield pa.record_batch(
                    {
                        **{name: batch[name] for name in ("doc_id", "source", "lang")},
                        "tokenizer": pa.repeat(version, len(batch)),
                        "n_docs": np.ones(len(batch), np.int64),
                        "n_tokens": pc.list_value_length(encode(batch["text"])),
                        "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
                    }
                )

    texts = documents.select("doc_id", "source", "lang", text_or_empty("text"))
    typed_texts = texts.to(
        StructType.fromDDL("doc_id long, source string, lang string, text string")
    )
    return map_batches(
        typed_texts, count_batch_tokens, f"doc_id long, {_COUNTS_SCHEMA}"
    )


def deletion_deltas(counts: DataFrame) -> DataFrame:
    """Return deltas that delete documents by negating their originally inserted counts."""
    return counts.select(*KEYS, *[(-col(name)).alias(name) for name in MEASURES])


def update_deltas(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return deltas that replace documents' counts or move them to another source or language."""
    return deletion_deltas(before).unionByName(after.select(*KEYS, *MEASURES))


@dataclass(frozen=True)
class TokenRollup:
    """Token totals stored under ``path`` as one small snapshot per batch. Single writer only.

    A batch is committed once its snapshot is marked complete, so readers never see a partial batch
    and an interrupted commit can safely be retried.
    """

    spark: SparkSession
    path: str

    def commit(self, deltas: DataFrame, batch_id: int) -> bool:
        """Idempotently apply a batch of signed deltas; return False if it was already committed.

        Batch ids must be non-negative and increasing. Null keys form their own group, null measures
        count as zero, and an empty batch leaves the totals unchanged. Keys with no documents left
        are dropped. A batch that subtracts more than was added is rejected entirely.
        """
        if is_write_complete(self.spark, self._folder(batch_id)):
            return False
        latest_id = next(self._committed(), -1)
        if batch_id <= latest_id:
            raise ValueError(f"Batch {batch_id} cannot follow batch {latest_id}.")
        combined = self._read(latest_id).unionByName(deltas.select(*KEYS, *MEASURES))
        sums = [coalesce(F.sum(name), lit(0)).alias(name) for name in MEASURES]
        is_all_zero = (least(*MEASURES) == 0) & (greatest(*MEASURES) == 0)
        is_valid = (least(*MEASURES) >= 0) & (col("n_docs") > 0)
        validation_error = raise_error(
            f"Batch {batch_id} takes out counts that never went in."
        )
        should_keep = (
            when(is_all_zero, False).when(is_valid, True).otherwise(validation_error)
        )
        write_table(
            combined.groupBy(*KEYS).agg(*sums).filter(should_keep),
            self._folder(batch_id),
        )
        return True

    def totals(self, as_of: int | None = None) -> DataFrame:
        """Return ``MEASURES`` by ``KEYS`` from the latest snapshot, or as of batch ``as_of``."""
        batch_ids = (
            batch_id
            for batch_id in self._committed()
            if as_of is None or batch_id <= as_of
        )
        return self._read(next(batch_ids, -1))

    def _committed(self) -> Iterator[int]:
        """Yield committed batch ids, newest first."""
        exists = files.exists(self.spark, self.path)
        names = files.list_names(self.spark, self.path) if exists else []
        batch_ids = [
            int(match[1])
            for name in names
            if (match := re.fullmatch(r"batch-(\d+)", name))
        ]
        for batch_id in sorted(batch_ids, reverse=True):
            if is_write_complete(self.spark, self._folder(batch_id)):
                yield batch_id

    def _read(self, batch_id: int) -> DataFrame:
        if batch_id < 0:
            return create_local_dataframe(self.spark, [], _COUNTS_SCHEMA)
        return read_table(
            self.spark, self._folder(batch_id), StructType.fromDDL(_COUNTS_SCHEMA)
        )

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch-{batch_id}"


def maintain_token_totals(deltas: DataFrame, sink: Sink) -> StreamingTable:
    """Commit each micro-batch of a stream of signed deltas exactly once."""
    rollup = TokenRollup(deltas.sparkSession, sink.table)
    return StreamingTable(sink.for_each_batch(deltas, rollup.commit), rollup.totals)
