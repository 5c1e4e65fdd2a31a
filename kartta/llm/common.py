"""Helpers shared by the text operators: staged tables, batch annotation."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

from kartta.session import work_root


def read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def stage(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` to a new folder under the session's shared folder and reads it back.

    What follows reads the finished files, so a lost executor never sends Spark back past them.
    """
    spark = df.sparkSession
    path = f"{work_root(spark)}/kartta/llm/{uuid.uuid4().hex}/{name}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def fold(doc_id: str, folds: int):
    """Fold 0..folds-1 of a document, from the CRC-32 of its id written as text."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def annotate(df: DataFrame, column: str, fields: str, label: Callable[[pa.Array], list], leave_out=()) -> DataFrame:
    """Adds columns computed from the whole values of text column ``column``, batch by batch.

    ``label`` gets the column's values as an Arrow binary array (UTF-8) and returns one Arrow-convertible
    list per column of ``fields``. An input column named like a new one is replaced; columns in ``leave_out``
    are read but not returned.
    """
    added = _parse_datatype_string(fields)
    kept = [f for f in df.schema.fields if f.name not in (*added.names, *leave_out)]
    places = [i for i, f in enumerate(df.schema.fields) if f in kept]
    at = df.columns.index(column)
    arrow = [f.type for f in to_arrow_schema(added)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = label(batch.column(at).cast(pa.binary()))
            new = [pa.array(v, type=t) for v, t in zip(found, arrow)]
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in places), *new],
                                             names=[*(f.name for f in kept), *added.names])

    schema = StructType([*(StructField(f.name, f.dataType) for f in kept), *added.fields])
    return df.mapInArrow(run, schema)
