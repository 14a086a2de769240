"""How the operators add their results to a table, whatever other columns it has.

A result replaces an input column of the same name. Other input columns pass through untouched.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from tagtide.llm.cluster import prepare_session
from tagtide.operators.skew import get_shuffle_partitions

# Working arrays are some ten times as large as the text, so an Arrow batch is worked off in slices.
SLICE_BYTES = 1 << 20
# Work that is done once per distinct word gains from seeing more text at a time.
WIDE_SLICE_BYTES = 2 << 20

Batches = Iterable[pa.RecordBatch]


def map_batches(
    rows: DataFrame, work: Callable[[Batches], Iterable[Sequence[Any]]], schema: str
) -> DataFrame:
    """Run `work` over each partition's Arrow batches. It yields one sequence of values per column of `schema`."""
    prepare_session(rows.sparkSession)
    fields = StructType.fromDDL(schema)
    layout = to_arrow_schema(fields)

    def run(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in work(batches):
            yield pa.record_batch(_cast_to_schema(columns, layout), schema=layout)

    return rows.mapInArrow(run, fields)


def map_texts(
    docs: DataFrame,
    compute: Callable[..., Sequence[Any]],
    results: str,
    texts: Sequence[str] = ("text",),
    keep: Sequence[str] | None = None,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns `results` to the columns named in `keep` (by default all), without a shuffle.

    `compute` gets one binary array per column of `texts`, in which null is the empty text, and
    returns one sequence of values per result.
    """
    prepare_session(docs.sparkSession)
    added = StructType.fromDDL(results)
    layout = to_arrow_schema(added)
    names = docs.columns
    replaced = {name.lower() for name in added.names}
    kept = {
        f"_{number}": name
        for number, name in enumerate(names)
        if (keep is None or name in keep) and name.lower() not in replaced
    }
    read = [f"_{names.index(name)}" for name in texts]
    numbered = docs.toDF(*(f"_{number}" for number in range(len(names)))).select(
        *dict.fromkeys([*kept, *read])
    )

    def run(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [as_bytes(batch[name]) for name in read]
            for part in slice_by_size(
                sum(pc.binary_length(column).to_numpy() for column in columns),
                slice_bytes,
            ):
                computed = _cast_to_schema(
                    compute(*(column[part] for column in columns)), layout
                )
                yield pa.record_batch(
                    [*(batch[name][part] for name in kept), *computed],
                    [*kept, *layout.names],
                )

    schema = StructType(
        [*(StructField(name, numbered.schema[name].dataType) for name in kept), *added]
    )
    return numbered.mapInArrow(run, schema).toDF(*kept.values(), *added.names)


def map_groups(
    rows: DataFrame,
    key: str,
    work: Callable[[pa.RecordBatch, np.ndarray], Sequence[Any]],
    schema: str,
    bulk: str,
) -> DataFrame:
    """Shuffle rows by a number and call `work(rows, bounds)` on several whole groups at a time.

    Most groups are tiny, and a call for each would cost more than their work. The caller sees to it
    that no group is large. `bulk` names the column that makes up most of a row's bytes.
    """

    def chunks(batch: pa.RecordBatch) -> Iterator[Sequence[Any]]:
        bounds = run_offsets(batch[key])
        sizes = np.add.reduceat(
            pc.binary_length(batch[bulk]).to_numpy(), bounds[:-1], dtype=np.int64
        )
        for part in slice_by_size(sizes, SLICE_BYTES):
            inner = bounds[part.start : part.stop + 1]
            yield work(batch[inner[0] : inner[-1]], inner - inner[0])

    def run(batches: Batches) -> Iterator[Sequence[Any]]:
        unfinished: list[pa.RecordBatch] = []
        for arrived in filter(len, batches):
            batch = pa.concat_batches([*unfinished, arrived])
            last = run_offsets(batch[key])[-2]
            unfinished = [batch[last:]]
            if last:
                yield from chunks(batch[:last])
        for batch in unfinished:
            yield from chunks(batch)

    # Ranges are cut by rows, so several full groups do not meet in one task as they would by their hashes.
    return map_batches(
        rows.repartitionByRange(get_shuffle_partitions(rows), key).sortWithinPartitions(
            key
        ),
        run,
        schema,
    )


def run_offsets(values: pa.Array) -> np.ndarray:
    """The bounds of the runs of equal values in an array that is not empty and has no nulls."""
    return np.concatenate(
        [[0], np.flatnonzero(pc.not_equal(values[1:], values[:-1])) + 1, [len(values)]]
    )


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut rows of these sizes into runs that exceed the limit by less than their last row."""
    steps = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    starts = np.flatnonzero(np.diff(steps, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(sizes)]))


def as_bytes(texts: pa.Array) -> pa.BinaryArray:
    """Texts as UTF-8; null is the empty text."""
    return texts.cast(pa.binary()).fill_null(b"")


def _cast_to_schema(columns: Sequence[Any], layout: pa.Schema) -> list[pa.Array]:
    return [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for values, field in zip(columns, layout, strict=True)
    ]


def nest_columns(docs: DataFrame, **working: Column) -> DataFrame:
    """Put the input's columns out of the way, in the struct `row`, and set working columns beside it."""
    return docs.select(
        F.struct("*").alias("row"),
        *(value.alias(name) for name, value in working.items()),
    )


def unnest_columns(wrapped: DataFrame, **results: Column) -> DataFrame:
    """The columns that `wrap` put aside, followed by the results."""
    names = [
        name
        for name in wrapped.schema["row"].dataType.names
        if name.lower() not in results
    ]
    columns = {**{name: F.col("row")[name] for name in names}, **results}
    return wrapped.select(*(value.alias(name) for name, value in columns.items()))


def filter_kept_rows(
    docs: DataFrame, judge: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """The rows, with exactly their own columns, for which an operator on `text` and `lang` sets `kept`."""
    neutral = [
        name if name in ("text", "lang") else f"_{number}"
        for number, name in enumerate(docs.columns)
    ]
    return judge(docs.toDF(*neutral)).where("kept").select(*neutral).toDF(*docs.columns)
