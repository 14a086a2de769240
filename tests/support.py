"""Helpers for building small tables and comparing results."""

import json
import math
import os
import time
from collections import Counter
from collections.abc import Callable
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tagtide import schemas
from tagtide.functions.event_time import epoch_ms
from tagtide.sources.captures import stream_files
from tagtide.sources.topic import FileTopic

# The test session's time zone has a daylight saving transition on the Sunday after this Monday.
MONDAY = epoch_ms("2024-03-04")


def ms_to_utc(timestamp_ms: int) -> datetime:
    return datetime(1970, 1, 1) + timedelta(milliseconds=timestamp_ms)


def make_arrow_table(rows: list, schema: str) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    row_dicts = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def frame(spark: SparkSession, rows: list, schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def records(spark: SparkSession, rows: list) -> DataFrame:
    return frame(spark, rows, schemas.RECORD)


def post(
    post_id: int, tags: list | None, event_time_ms: int | str | None = 0, **columns
) -> dict:
    entities = {"hashtags": None if tags is None else [{"text": tag} for tag in tags]}
    timestamp_str = None if event_time_ms is None else str(event_time_ms)
    return {
        "post_id": post_id,
        "author_id": 1,
        "timestamp_ms": timestamp_str,
        "entities": entities,
        **columns,
    }


def message(event_time_ms: int | None, tags: list | None) -> bytes:
    return json.dumps(
        {
            "timestamp": None if event_time_ms is None else str(event_time_ms),
            "hashtags": tags,
        }
    ).encode()


def make_post_line(
    tags: list, event_time_ms: int | None = MONDAY, lang: str = "en", **extra_fields
) -> str:
    timestamp_field = (
        {} if event_time_ms is None else {"timestamp_ms": str(event_time_ms)}
    )
    return json.dumps(
        {
            "lang": lang,
            "entities": {"hashtags": [{"text": tag} for tag in tags]},
            **timestamp_field,
            **extra_fields,
        }
    )


class MicroBatchSource:
    """A streaming file source that tests append to while a job runs. Each `deliver` call adds one micro-batch."""

    def __init__(self, spark: SparkSession, folder: Path, schema: str) -> None:
        folder.mkdir()
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self._deliveries, self._opened = 0, time.time()

    def deliver(self, *rows) -> None:
        self._deliveries += 1
        staging_path = self.folder / "_draft"
        pq.write_table(make_arrow_table(list(rows), self.schema), staging_path)
        os.utime(staging_path, (self._opened + self._deliveries,) * 2)
        staging_path.rename(self.folder / f"{self._deliveries:04d}.parquet")

    def stream(self) -> DataFrame:
        return stream_files(
            self.spark, str(self.folder), self.schema, files_per_batch=1
        )


class FakeTopic(MicroBatchSource):
    """A file-backed topic that assigns sequential offsets per partition, like a broker."""

    def __init__(self, spark: SparkSession, folder: Path) -> None:
        super().__init__(spark, folder, schemas.TOPIC_MESSAGES)
        self.topic = FileTopic(str(folder), files_per_batch=1)
        self._next_offset = Counter()

    def send(self, *messages: tuple[int, bytes | None], partition: int = 0) -> None:
        """Publish (send time, value) pairs as one micro-batch."""
        start_offset = self._next_offset[partition]
        self._next_offset[partition] += len(messages)
        messages_with_offsets = enumerate(messages, start=start_offset)
        self.deliver(
            *(
                (partition, offset, ms_to_utc(send_time_ms), value, "tweets")
                for offset, (send_time_ms, value) in messages_with_offsets
            )
        )

    def send_on_time(self, *records: tuple[int, list | None]) -> None:
        self.send(
            *(
                (event_time_ms, message(event_time_ms, tags))
                for event_time_ms, tags in records
            )
        )

    def stream(self) -> DataFrame:
        return self.topic.subscribe(self.spark)


def crash_once_after(monkeypatch, target: type, method_name: str) -> None:
    """Patch a method so that its next call completes and then raises, simulating a process crash."""
    original = getattr(target, method_name)

    def call_then_crash(*args, **kwargs):
        monkeypatch.setattr(target, method_name, original)
        original(*args, **kwargs)
        raise ConnectionError("crash made up for the test")

    monkeypatch.setattr(target, method_name, call_then_crash)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def write_captures(folder: Path, **tables: list) -> str:
    """Write every capture table to `folder` as Parquet and return the path. Omitted tables are written empty."""
    for name, schema in schemas.CAPTURES.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def captured(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in schemas.CAPTURES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(query).to_arrow_table()


def collect_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def assert_rows_equal(actual: DataFrame | pa.Table, expected) -> None:
    """Assert that the rows are equal as multisets. Floats use a tolerance because summation order can vary."""

    def get_non_float_key(row: tuple) -> str:
        return repr([value for value in row if not isinstance(value, float)])

    actual_rows = sorted(collect_tuples(actual), key=get_non_float_key)
    expected_rows = sorted(map(tuple, expected), key=get_non_float_key)
    for row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    actual = df.toArrow()
    expected = run_sql(query, data_dir)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert_rows_equal(actual, collect_tuples(expected))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def measure_shuffle_bytes(df: DataFrame) -> int:
    """Execute the DataFrame and return its total uncompressed shuffle size in bytes."""

    def sum_shuffle_bytes(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_shuffle_bytes(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_bytes(node.plan())
        node_bytes = (
            node.metrics().apply("dataSize").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return node_bytes + sum(
            sum_shuffle_bytes(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return sum_shuffle_bytes(df._jdf.queryExecution().executedPlan())


def measure_job_shuffle_bytes(job: Callable[[], DataFrame]) -> int:
    """Run a job and sum `measure_shuffle_bytes` over its result and every intermediate DataFrame it writes."""
    shuffle_sizes = []
    original_write = ClassicDataFrame.write.fget

    def measure_and_write(df: DataFrame):
        shuffle_sizes.append(measure_shuffle_bytes(df))
        return original_write(df)

    with patch.object(ClassicDataFrame, "write", property(measure_and_write)):
        result_df = job()
    return sum(shuffle_sizes) + measure_shuffle_bytes(result_df)


def get_final_plan(df: DataFrame) -> str:
    """Return the executed plan without the initial plan sections that adaptive query execution (AQE) prints."""
    plan_lines, skip_indent = [], None
    for line in get_executed_plan(df).splitlines():
        indent = len(line) - len(line.lstrip(" :"))
        if skip_indent is not None and indent <= skip_indent:
            skip_indent = None
        if skip_indent is None and "== Initial Plan ==" in line:
            skip_indent = indent
        if skip_indent is None:
            plan_lines.append(line)
    return "\n".join(plan_lines)


def _values_equal(value, other) -> bool:
    if isinstance(value, float) and isinstance(other, float):
        return math.isclose(value, other, rel_tol=1e-9)
    return value == other


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(data_type: pa.DataType) -> str:
        return (
            f"list<{data_type.value_type}>"
            if pa.types.is_list(data_type)
            else str(data_type)
        )

    return [(field.name, format_type(field.type)) for field in table.schema]
