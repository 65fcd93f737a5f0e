"""Run vectorised Python functions on the executors with bounded memory usage."""

import io
import zipfile
from collections.abc import Callable
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from churnworks.llm.columns import sanitize_text
from churnworks.sources.scratch import scratch_folder

# Target bytes of text that a worker processes at a time. A single larger text is not split.
SLICE_BYTES = 4 << 20

_LIBRARY_DIR = Path(__file__).parents[1]


def map_texts(
    spark: SparkSession,
    text: Column | str,
    function: Callable[[pa.Array], pa.Array],
    result_type: str,
) -> Column:
    """Apply `function` to batches of texts in an Arrow UDF. It must return one value per text."""
    distribute_library(spark)

    @F.arrow_udf(result_type)
    def apply_in_slices(texts: pa.Array) -> pa.Array:
        slice_ids = np.cumsum(pc.binary_length(texts).to_numpy()) // SLICE_BYTES
        bounds = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), len(texts)]
        values = pa.concat_arrays(
            [function(texts[start:end]) for start, end in pairwise(bounds)]
        )
        # Workers are reused across tasks, so an idle one would retain its largest slice's buffers.
        pa.default_memory_pool().release_unused()
        return values

    return apply_in_slices(sanitize_text(text))


def distribute_library(spark: SparkSession) -> None:
    """Zip this library and ship it to Python workers, unless already submitted as an archive."""
    zip_name = f"{_LIBRARY_DIR.name}.zip"
    if not _LIBRARY_DIR.is_dir() or any(
        path.endswith(zip_name) for path in spark.sparkContext.listFiles
    ):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in sorted(_LIBRARY_DIR.rglob("*.py")):
            archive.writestr(
                str(module.relative_to(_LIBRARY_DIR.parent)), module.read_bytes()
            )
    folder = scratch_folder(spark, "library").absolute()
    folder.write_file(zip_name, buffer.getvalue())
    spark.sparkContext.addPyFile((folder / zip_name).path)
