"""Running NumPy and Arrow code over batches of texts inside Spark tasks."""

from __future__ import annotations

import io
import weakref
import zipfile
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit

import stationflow
from stationflow.files import SharedPath
from stationflow.llm import ragged
from stationflow.scratch import new_scratch_path

# Working memory is a small multiple of this, or of one text where that is longer.
SLICE_BYTES = 1 << 20
# Spark's default of 64 MB would let each Python worker hold several hundred.
BATCH_BYTES = 4 << 20
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

_prepared_contexts = weakref.WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Make this library importable in all Python workers, and keep their batches small."""
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)
    package = Path(stationflow.__file__).parent
    if spark.sparkContext in _prepared_contexts or not package.is_dir():
        return
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in package.rglob("*.py"):
            archive.writestr(
                module.relative_to(package.parent).as_posix(), module.read_bytes()
            )
    location = f"{new_scratch_path(spark, 'library')}.zip"
    SharedPath(spark, location).write_bytes(content.getvalue())
    spark.sparkContext.addPyFile(location)
    _prepared_contexts.add(spark.sparkContext)


def utf8(text: Column | str) -> Column:
    """The bytes of a text; none for null."""
    text = col(text) if isinstance(text, str) else text
    return coalesce(text.cast("binary"), lit(b""))


def slice_by_bytes(
    texts: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.BinaryArray]:
    """Runs of whole texts that start within the same ``max_bytes``, in order."""
    texts = texts.cast(pa.binary())
    cuts = np.flatnonzero(np.diff(ragged.offsets(texts)[:-1] // max_bytes)) + 1
    for first, end in pairwise([0, *cuts.tolist(), len(texts)]):
        yield texts[first:end]


def make_arrow_udf(
    compute: Callable[..., pa.Array], result_type: str
) -> Callable[..., Column]:
    """Turn a function of Arrow arrays into a function of columns."""
    prepare_workers(SparkSession.active())

    def on_batch(*columns):
        return compute(*columns)

    on_batch.__name__ = getattr(compute, "func", compute).__name__.lstrip("_")
    return arrow_udf(on_batch, result_type)


def map_texts(
    compute: Callable[[pa.BinaryArray], pa.Array],
    result_type: str,
    text: Column | str,
    max_bytes: int = SLICE_BYTES,
) -> Column:
    """The column that ``compute`` derives from slices of UTF-8 texts, one value for each text."""

    def on_batch(texts):
        results = pa.concat_arrays(
            [compute(part) for part in slice_by_bytes(texts, max_bytes)]
        )
        # Workers are reused, and their allocators would keep the peaks of all earlier stages.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()
        return results

    on_batch.__name__ = getattr(compute, "func", compute).__name__
    return make_arrow_udf(on_batch, result_type)(utf8(text))
