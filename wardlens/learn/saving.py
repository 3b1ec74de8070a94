"""Persist a model with its feature dictionary and settings, for scoring in a later process.

Models are stored as JSON, Parquet and Spark ML's native format rather than pickled, so loading one
executes no code from the file.
"""

from __future__ import annotations

import base64
import dataclasses
import importlib
import io
import time
import uuid
from dataclasses import dataclass
from typing import Any

import numpy as np
from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, SparkSession

from wardlens import storage
from wardlens.learn.base import Model
from wardlens.operators.matrix import Dictionary

_METADATA_FIELDS = ("task", "candidate", "width", "lags", "selection", "date_rule")
_TRUSTED_MODULES = ("wardlens.learn.", "pyspark.ml.")


def resolve_model_dir(
    spark: SparkSession, input_dir: str, model_dir: str | None, name: str
) -> str:
    """Return ``model_dir``, defaulting to the application's cache path for this input and model."""
    return model_dir or storage.get_cache_dir(spark, input_dir, f"{name}-model")


@dataclass(frozen=True)
class SavedModel:
    """A model and the metadata needed to encode new records the same way as in training.

    ``task`` identifies the input type. Dense input has no dictionary, and only yearly models have
    ``lags``. ``selection`` records how the model was selected, and is None if it wasn't compared
    with any other. ``date_rule`` names the function that assigned a yearly model's periods.
    """

    task: str
    candidate: str
    model: Model
    width: int
    dictionary: Dictionary | None = None
    lags: list[int] | None = None
    selection: dict[str, float] | None = None
    date_rule: str | None = None

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save this model as the latest version in ``model_dir``.

        Each save writes a new version that is committed only once complete. An interrupted save or
        a concurrent scoring job therefore never pairs a model with another version's dictionary.
        """
        version = (
            max([time.time_ns(), *storage.list_committed_versions(spark, model_dir)])
            + 1
        )
        version_dir = storage.get_version_dir(model_dir, version)
        if self.dictionary is not None:
            self.dictionary.save(version_dir)
        storage.write_json(
            spark,
            storage.join(version_dir, "model.json"),
            _encode(self.model, version_dir),
        )
        settings = {name: getattr(self, name) for name in _METADATA_FIELDS}
        storage.write_json(spark, storage.join(version_dir, "settings.json"), settings)
        storage.write_bytes(
            spark, storage.join(version_dir, storage.SUCCESS_MARKER), b""
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> SavedModel:
        if not cls.exists(spark, model_dir):
            raise FileNotFoundError(f"no model is saved in {model_dir}")
        version_dir = storage.get_version_dir(
            model_dir, max(storage.list_committed_versions(spark, model_dir))
        )
        model = _decode(
            storage.read_json(spark, storage.join(version_dir, "model.json")),
            spark,
            version_dir,
        )
        settings = storage.read_json(spark, storage.join(version_dir, "settings.json"))
        has_dictionary = storage.exists(
            spark, storage.join(version_dir, "dictionary.parquet")
        )
        dictionary = Dictionary.load(spark, version_dir) if has_dictionary else None
        return cls(model=model, dictionary=dictionary, **settings)

    @staticmethod
    def exists(spark: SparkSession, model_dir: str) -> bool:
        return bool(storage.list_committed_versions(spark, model_dir))


def load_dictionary(
    spark: SparkSession, model_dir: str
) -> tuple[Dictionary, str | None]:
    """Return the dictionary in ``model_dir`` and the task of the model saved with it, if any."""
    if not (versions := storage.list_committed_versions(spark, model_dir)):
        return Dictionary.load(spark, model_dir), None
    version_dir = storage.get_version_dir(model_dir, max(versions))
    settings = storage.read_json(spark, storage.join(version_dir, "settings.json"))
    return Dictionary.load(spark, version_dir), settings["task"]


def _encode(value: Any, version_dir: str) -> Any:
    """Encode ``value`` as JSON data, writing DataFrames and Spark ML models to ``version_dir``."""
    if isinstance(value, list):
        is_primitive = not value or isinstance(value[0], int | float)
        return value if is_primitive else [_encode(item, version_dir) for item in value]
    if isinstance(value, np.ndarray):
        buffer = io.BytesIO()
        np.save(buffer, value)
        return {"array": base64.b64encode(buffer.getvalue()).decode()}
    class_path = [type(value).__module__, type(value).__name__]
    part_name = f"part-{uuid.uuid4().hex}"
    if isinstance(value, DataFrame):
        value.write.parquet(storage.join(version_dir, part_name))
        return {"table": part_name}
    if isinstance(value, MLWritable):
        value.save(storage.join(version_dir, part_name))
        return {"class": class_path, "saved": part_name}
    if dataclasses.is_dataclass(value):
        keys = (field.name for field in dataclasses.fields(value))
        fields = {key: _encode(getattr(value, key), version_dir) for key in keys}
        return {"class": class_path, "fields": fields}
    return value


def _decode(data: Any, spark: SparkSession, version_dir: str) -> Any:
    match data:
        case [dict(), *_]:
            return [_decode(item, spark, version_dir) for item in data]
        case {"array": encoded}:
            return np.load(io.BytesIO(base64.b64decode(encoded)))
        case {"table": part_name}:
            return spark.read.parquet(storage.join(version_dir, part_name))
        case {"class": class_path, "saved": part_name}:
            return _find_class(*class_path).load(storage.join(version_dir, part_name))
        case {"class": class_path, "fields": fields}:
            decoded = {
                key: _decode(item, spark, version_dir) for key, item in fields.items()
            }
            return _find_class(*class_path)(**decoded)
    return data


def _find_class(module: str, name: str) -> type:
    if module.startswith(_TRUSTED_MODULES):
        cls = getattr(importlib.import_module(module), name)
        if isinstance(cls, type) and cls.__module__ == module:
            return cls
    raise ValueError(f"{module}.{name} is no part of a model")
