"""Base classes for defining Spark ML estimators and models as dataclasses.

The stages work inside ``pyspark.ml.Pipeline``, and fitted stages are saved and loaded like any Spark model:
``model.write().overwrite().save(path)`` and ``ModelClass.load(path)``.
"""

import base64
import importlib
import time
from dataclasses import dataclass, fields, is_dataclass
from typing import Any

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.ml.util import MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame, SparkSession

from clickwise.errors import InputError
from clickwise.sources.files import read_json_metadata, write_note

_METADATA_FILE = "metadata/part-00000"


@dataclass(eq=False)
class Stage(Estimator):
    """An estimator configured through its dataclass fields."""

    def __post_init__(self) -> None:
        Estimator.__init__(self)


@dataclass(eq=False)
class FittedStage(Model, MLWritable, MLReadable):
    """A model that stores its state in dataclass fields. DataFrames are saved as Parquet, other fields as JSON."""

    def __post_init__(self) -> None:
        Model.__init__(self)

    def write(self) -> MLWriter:
        return _StageWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _StageReader(cls)


def pack(value: Any, path: str) -> Any:
    """Serialize ``value`` to JSON-compatible data, writing any DataFrames as Parquet under ``path``."""
    if isinstance(value, DataFrame):
        value.write.parquet(path)
        return {"table": value.schema.toDDL()}
    if isinstance(value, np.ndarray):
        return {
            "array": base64.b64encode(value.tobytes()).decode(),
            "dtype": value.dtype.str,
            "shape": value.shape,
        }
    if is_dataclass(value):
        state = {
            field.name: pack(getattr(value, field.name), f"{path}/{field.name}")
            for field in fields(value)
        }
        return {"class": _get_class_name(type(value)), "fields": state}
    if isinstance(value, dict):
        return {"items": pack(list(value.items()), path)}
    if isinstance(value, (list, tuple)):
        return [pack(item, f"{path}/{index}") for index, item in enumerate(value)]
    return value


def deserialize(spark: SparkSession, data: Any, path: str) -> Any:
    """Deserialize the output of ``pack``. Sequences are returned as tuples."""
    if isinstance(data, list):
        return tuple(
            deserialize(spark, item, f"{path}/{index}")
            for index, item in enumerate(data)
        )
    if not isinstance(data, dict):
        return data
    if "table" in data:
        return spark.read.schema(data["table"]).parquet(path)
    if "array" in data:
        return (
            np.frombuffer(base64.b64decode(data["array"]), data["dtype"])
            .reshape(data["shape"])
            .copy()
        )
    if "items" in data:
        return dict(deserialize(spark, data["items"], path))
    state = {
        name: deserialize(spark, item, f"{path}/{name}")
        for name, item in data["fields"].items()
    }
    return _find_class(data["class"])(**state)


def _get_class_name(kind: type) -> str:
    return f"{kind.__module__}.{kind.__name__}"


def _find_class(qualified_name: str) -> type:
    module_name, _, class_name = qualified_name.rpartition(".")
    cls = (
        getattr(importlib.import_module(module_name), class_name, None)
        if module_name.startswith("clickwise.")
        else None
    )
    if not is_dataclass(cls):
        raise InputError(f"A saved model may not hold a {qualified_name}")
    return cls


class _StageWriter(MLWriter):
    def __init__(self, stage: FittedStage):
        super().__init__()
        self.stage = stage

    def saveImpl(self, path: str) -> None:
        metadata = {
            "class": _get_class_name(type(self.stage)),
            "uid": self.stage.uid,
            "timestamp": int(time.time() * 1000),
            "sparkVersion": self.sparkSession.version,
            "paramMap": {},
            "defaultParamMap": {},
            "state": pack(self.stage, f"{path}/data"),
        }
        write_note(self.sparkSession, f"{path}/{_METADATA_FILE}", metadata)


class _StageReader(MLReader):
    def __init__(self, kind: type):
        super().__init__()
        self.kind = kind

    def load(self, path: str) -> FittedStage:
        metadata = read_json_metadata(self.sparkSession, f"{path}/{_METADATA_FILE}")
        if metadata is None:
            raise InputError(f"There is no completely saved model at {path}")
        stage = deserialize(self.sparkSession, metadata["state"], f"{path}/data")
        if not isinstance(stage, self.kind):
            raise InputError(
                f"The model at {path} is a {type(stage).__name__}, not a {self.kind.__name__}"
            )
        return stage._resetUid(metadata["uid"])
