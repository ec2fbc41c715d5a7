"""Fit a classifier in a single Spark task on a bounded sample of labelled texts."""

import ctypes
import pickle
import platform
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brickledger.llm.corpus import text_or_empty
from brickledger.workspace import staged


@dataclass(frozen=True)
class SampleLimits:
    """Maximum row count and total text bytes for a training sample."""

    rows: int = 12_000
    text_bytes: int = 32 << 20


class Sample(NamedTuple):
    """Untruncated texts and their 0/1 labels, in an order independent of partitioning."""

    texts: pa.Array
    labels: np.ndarray


def fit_on_executor(sample: DataFrame, fit: Callable[[Sample], tuple]) -> tuple:
    """Run ``fit`` on a ``labelled_sample`` and return the parameters. Texts stay on the executors."""

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if all_batches := list(batches):
            serialized = zlib.compress(
                pickle.dumps(tuple(fit(_sample_from_batches(all_batches)))), 1
            )
            _release_memory()
            yield pa.record_batch({"parameters": [serialized]})

    if (
        results := sample.coalesce(1)
        .mapInArrow(fit_partition, "parameters binary")
        .collect()
    ):
        return pickle.loads(zlib.decompress(results[0].parameters))
    return fit(Sample(pa.array([], pa.string()), np.zeros(0, int)))


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, limits: SampleLimits
) -> DataFrame:
    """Sample labelled documents in hash order, up to ``limits``.

    ``labels`` must contain ``doc_id`` and ``label_col``. Null ids and labels are ignored, and an id
    with multiple labels gets the maximum. Only the sampled texts are shuffled.
    """
    sampled_labels = (
        labels.groupBy("doc_id")
        .agg(F.max((F.col(label_col).cast("int") > 0).cast("int")).alias("label"))
        .dropna()
        .join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(F.xxhash64("doc_id"))
        .limit(limits.rows)
    )
    candidates = staged(
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .select(F.xxhash64("doc_id", "text").alias("turn"), "text", "label")
        .filter(F.octet_length("text") <= limits.text_bytes)
        .dropDuplicates(["turn"])
    )
    sizes = (
        candidates.select("turn", F.octet_length("text"))
        .orderBy("turn")
        .limit(limits.rows)
        .toArrow()
    )
    sort_keys = sizes[0].to_numpy()[np.cumsum(sizes[1].to_numpy()) <= limits.text_bytes]
    return candidates.filter(
        F.col("turn") <= int(sort_keys[-1]) if len(sort_keys) else F.lit(False)
    )


def _sample_from_batches(batches: list[pa.RecordBatch]) -> Sample:
    sorted_batch = pa.concat_batches(batches).sort_by("turn")
    batches.clear()
    _release_memory()
    return Sample(sorted_batch["text"], sorted_batch["label"].to_numpy())


def _release_memory() -> None:
    """Return unused memory to the OS.

    Spark reuses workers, whose allocators would otherwise retain hundreds of megabytes after a fit.
    """
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)
