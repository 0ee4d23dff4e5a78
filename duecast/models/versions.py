"""Versioned model storage. Each version has its own subdirectory, and a pointer file identifies the live version.

Versions are immutable and the pointer is updated atomically, so an interrupted write can't leave an inconsistent model.
"""

import json
from abc import ABC, abstractmethod
from typing import ClassVar, Self

from pyspark.sql import SparkSession

from duecast.sources import files


def live_version(spark: SparkSession, model_dir: str) -> str:
    """Return the version that scoring runs load, or an empty string if there is none."""
    return files.read_text(spark, f"{model_dir}/live_version")


def set_live_version(spark: SparkSession, model_dir: str, version: str) -> None:
    """Promote a stored version to live so that subsequent scoring runs load it."""
    resolve_version(spark, model_dir, version)
    files.write_text_atomic(spark, f"{model_dir}/live_version", version)


def read_model_card(spark: SparkSession, version_dir: str) -> dict[str, str]:
    """Return a version's `kind` and `label`, or an empty dict if the version was not fully written."""
    return json.loads(files.read_text(spark, f"{version_dir}/model.json") or "{}")


def resolve_version(
    spark: SparkSession, model_dir: str, version: str | None = None
) -> tuple[str, dict[str, str]]:
    """Return the directory and model card (`kind` and `label`) of a version, defaulting to the live one."""
    version_dir = f"{model_dir}/versions/{version or live_version(spark, model_dir)}"
    model_card = read_model_card(spark, version_dir)
    if not model_card:
        raise FileNotFoundError(
            f"{model_dir} holds no stored model {version or ''}".strip()
        )
    return version_dir, model_card


class StoredModel(ABC):
    """Base class for models persisted in a model directory. `label` is the target column, with 1 as the positive class."""

    kind: ClassVar[str]
    label: str

    @abstractmethod
    def write(self, spark: SparkSession, place: str) -> None:
        """Write the model artifacts to the new directory `place`."""

    @classmethod
    @abstractmethod
    def read(cls, spark: SparkSession, place: str, label: str) -> Self:
        """Read a model from the artifacts that `write` saved in the directory `place`."""

    def store(self, spark: SparkSession, model_dir: str) -> str:
        """Store the model as a new version without promoting it to live, and return the version ID."""
        version = files.generate_sortable_id()
        version_dir = f"{model_dir}/versions/{version}"
        self.write(spark, version_dir)
        files.write_text_atomic(
            spark,
            f"{version_dir}/model.json",
            json.dumps({"kind": self.kind, "label": self.label}),
        )
        return version

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Store the model as a new version and promote it to live."""
        set_live_version(spark, model_dir, self.store(spark, model_dir))

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Self:
        """Load the live model. Raise ValueError if its `kind` does not match this class."""
        version_dir, model_card = resolve_version(spark, model_dir)
        if model_card["kind"] != cls.kind:
            raise ValueError(
                f"{model_dir} holds a model of the kind {model_card['kind']!r}, not {cls.kind!r}"
            )
        return cls.read(spark, version_dir, model_card["label"])
