"""Persist results across runs, so that a model is trained once and a table is computed once per input version."""

import io
import json
from collections.abc import Callable
from dataclasses import fields
from functools import reduce
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64

from legwork.functions.columns import coalesce_zero
from legwork.sinks.versions import DataSet

Model = TypeVar("Model")

_PARAMETER_SCHEMA = pa.schema(
    {
        "kind": pa.string(),
        "name": pa.string(),
        "json": pa.string(),
        "array": pa.binary(),
    }
)


def _encode_parameter(value: Any) -> dict:
    if not isinstance(value, np.ndarray):
        return {"json": json.dumps(value, default=float)}
    buffer = io.BytesIO()
    np.save(buffer, value, allow_pickle=False)
    return {"array": buffer.getvalue()}


def _decode_parameter(parameter: Row) -> Any:
    return (
        json.loads(parameter.json)
        if parameter.array is None
        else np.load(io.BytesIO(parameter.array))
    )


def save_model(spark: SparkSession, model: Any, model_dir: str) -> None:
    """Save a quality, language or extraction model as the current version, with one Parquet row per parameter."""
    class_name = type(model).__name__
    rows = [
        {
            "kind": class_name,
            "name": field.name,
            **_encode_parameter(getattr(model, field.name)),
        }
        for field in fields(model)
    ]
    DataSet(spark, model_dir).replace(
        spark.createDataFrame(pa.Table.from_pylist(rows, _PARAMETER_SCHEMA)).coalesce(1)
    )


def load_model(spark: SparkSession, model_cls: type[Model], model_dir: str) -> Model:
    """Load the latest model saved in ``model_dir``. Nothing is unpickled, so a model file cannot execute code."""
    parameters = DataSet(spark, model_dir).read().take(len(fields(model_cls)))
    if {parameter.kind for parameter in parameters} != {model_cls.__name__}:
        raise ValueError(f"{model_dir} holds no {model_cls.__name__}.")
    return model_cls(
        **{parameter.name: _decode_parameter(parameter) for parameter in parameters}
    )


def load_or_train(
    spark: SparkSession,
    model_cls: type[Model],
    model_dir: str | None,
    train: Callable[[], Model],
) -> Model:
    """Load the saved model, training and saving it first if missing. Without ``model_dir``, train without saving."""
    if not model_dir:
        return train()
    if not DataSet(spark, model_dir).exists():
        save_model(spark, train(), model_dir)
    return load_model(spark, model_cls, model_dir)


def _file_stamps(table: DataFrame) -> DataFrame:
    metadata = table.metadataColumn("_metadata")
    return table.select(
        xxhash64(
            metadata["file_path"],
            metadata["file_size"],
            metadata["file_modification_time"],
        ).alias("stamp")
    )


def load_or_compute(
    cache_dir: str, inputs: list[DataFrame], compute: Callable[[], DataFrame]
) -> DataFrame:
    """Return the result cached under ``cache_dir``, calling ``compute`` unless a run on the same inputs has completed.

    ``inputs`` must be plain file scans. The cache key is derived from the paths, sizes and modification times of their
    files that contain rows, without reading any data columns. Results cached for other inputs are not evicted.
    """
    fingerprints_df = reduce(DataFrame.union, map(_file_stamps, inputs)).distinct()
    cache_key = fingerprints_df.agg(F.hex(coalesce_zero(bit_xor("stamp")))).first()[0]
    dataset = DataSet(fingerprints_df.sparkSession, f"{cache_dir}/from-{cache_key}")
    if not dataset.exists():
        dataset.replace(compute())
    return dataset.read()
