"""Track which model a scheduled job scores with. All such jobs call `live_model`, so they switch models together.

A job's releases are a stack of locations, stored in a single warehouse note that is updated atomically. The top release
is live, and earlier ones are kept for rollback. If a location is a versioned model directory, the job follows its live
version, so a promotion there takes effect on the next run.
"""

import hashlib
import json
import logging
from dataclasses import dataclass
from typing import NamedTuple

from duecast.models.external import SavedClassifier
from duecast.models.loading import load_model
from duecast.models.scoring import Model
from duecast.models.trees import TreeModel
from duecast.models.versions import resolve_version, live_version, set_live_version
from duecast.sources.lake import Lake
from duecast.sources.manifests import Manifest
from duecast.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class Release(NamedTuple):
    """The name that a model's scores are recorded under, and its location (None for the lake's model)."""

    name: str
    location: str | None


class LiveModel(NamedTuple):
    """A loaded model, its release name, and its version if it comes from a versioned model directory.

    Names can be reused, so model-specific data is keyed by `identity`: the path to the model's files or, for the
    lake's model, which is overwritten in place, a hash of its trees.
    """

    model: Model
    name: str
    version: str | None
    identity: str


@dataclass(frozen=True)
class ReleaseRegistry:
    """The model release history of one job."""

    warehouse: Warehouse
    job_name: str

    @property
    def home(self) -> str:
        """The job's default model directory."""
        return self.warehouse.folder("models", self.job_name)

    def history(self) -> list[Release]:
        """Return the releases, the live one last. The first is the default: the model in `home`, or else the lake's."""
        default = Release(
            self.job_name,
            self.home if live_version(self.warehouse.spark, self.home) else None,
        )
        return [
            default,
            *(
                Release(*entry)
                for entry in json.loads(self.warehouse.note(self._note) or "[]")
            ),
        ]

    def go_live(
        self, location: str, name: str | None = None, version: str | None = None
    ) -> Release:
        """Release the model at `location` for all subsequent runs. Nothing changes if it fails to load.

        If `version` is given, it becomes the live version of that model directory.
        """
        location = location.rstrip("/")
        self._try_out(location, version)
        if version:
            set_live_version(self.warehouse.spark, location, version)
        release = Release(name or location.rpartition("/")[2], location)
        history = self.history()
        return self._keep(history if history[-1] == release else [*history, release])

    def roll_back(self, to: str | None = None) -> Release:
        """Roll back to the previous release, or to the most recent release named `to`.

        Nothing changes if that release doesn't exist or can no longer be loaded.
        """
        history = self.history()
        indices = (
            [i for i, release in enumerate(history) if release.name == to]
            if to
            else range(len(history) - 1)
        )
        if not indices:
            raise ValueError(
                f"{self.job_name} has no earlier release {to or ''}".strip()
            )
        if location := history[indices[-1]].location:
            self._try_out(location)
        return self._keep(history[: indices[-1] + 1])

    def _try_out(self, location: str, version: str | None = None) -> None:
        model = load_model(self.warehouse.spark, location, version)
        if isinstance(model, SavedClassifier):
            model.try_out(self.warehouse.spark)

    @property
    def _note(self) -> str:
        return f"releases_{self.job_name.lower()}"

    def _keep(self, history: list[Release]) -> Release:
        self.warehouse.leave_note(self._note, json.dumps(history[1:]))
        log.info("%s scores with %s", self.job_name, history[-1])
        return history[-1]


def live_model(
    lake: Lake, warehouse: Warehouse, job_name: str, manifest: Manifest | None = None
) -> LiveModel:
    """Load a job's live model. If that is the lake's model, `manifest` overrides the lake's manifest.

    Raises if the live release's files are missing. A job never falls back to another model automatically.
    """
    name, location = ReleaseRegistry(warehouse, job_name).history()[-1]
    if location is None:
        model = TreeModel.from_lake(lake, job_name, manifest)
        return LiveModel(
            model,
            name,
            None,
            hashlib.sha256(json.dumps(model.nodes).encode()).hexdigest(),
        )
    version = live_version(lake.spark, location) or None
    model_path = (
        resolve_version(lake.spark, location, version)[0] if version else location
    )
    return LiveModel(load_model(lake.spark, model_path), name, version, model_path)
