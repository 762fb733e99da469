"""Decode images on the executors and compute columns from their pixels."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

from wardflow.imaging.pixels import SampledImage
from wardflow.imaging.png import decode_grey
from wardflow.schemas import INT, TEXT, build_struct
from wardflow.storage.files import slice_batches

OK = "ok"
EMPTY = "empty"
UNDECODABLE = "undecodable"
TOO_SMALL = "too small"
MIN_SIDE = 32

# Each decoded image retains at most 200 KB, regardless of its original size.
_IMAGE_BATCH_SIZE = 512

MeasureFn = Callable[[SampledImage], Sequence]


def measure_images(
    files_df: DataFrame, measure: MeasureFn | None = None, **fields: DataType
) -> DataFrame:
    """Replace each file's `content` with `status`, `width`, `height` and `fields`. Invalid files never fail the job.

    `measure` is called on each valid image and returns the values for `fields`, which are null for invalid images.
    Pixel data leaves the task only if `measure` returns it.
    """
    added_schema = build_struct(status=TEXT, width=INT, height=INT, **fields)
    arrow_types = {field.name: to_arrow_type(field.dataType) for field in added_schema}

    def build_row(content: bytes | None, image: SampledImage | None) -> tuple:
        metadata = _inspect_image(content, image)
        return *metadata, *(
            measure(image) if measure and metadata[0] == OK else [None] * len(fields)
        )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _IMAGE_BATCH_SIZE):
            contents = batch["content"].to_pylist()
            rows = list(map(build_row, contents, decode_grey(contents, SampledImage)))
            batch = batch.drop_columns("content")
            for (name, arrow_type), values in zip(arrow_types.items(), zip(*rows)):
                batch = batch.append_column(name, pa.array(values, arrow_type))
            yield batch

    return files_df.mapInArrow(
        process_batches, StructType([*files_df.drop("content").schema, *added_schema])
    )


def _inspect_image(
    content: bytes | None, image: SampledImage | None
) -> tuple[str, int | None, int | None]:
    if image is None:
        return UNDECODABLE if content else EMPTY, None, None
    height, width = image.shape
    return TOO_SMALL if min(width, height) < MIN_SIDE else OK, width, height
