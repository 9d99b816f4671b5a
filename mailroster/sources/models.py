"""Trained models, stored alongside a job's tables. Saving a model never overwrites an earlier version."""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel

from mailroster.sources.commit_log import CommitLog
from mailroster.sources.versioned import OutputFolder


def save_model(out: OutputFolder, name: str, model: PipelineModel) -> None:
    """Save the model, then commit it as the latest version for ``load_model``."""
    commit_log = CommitLog(out.spark, f"{out.path}/{name}")
    folder = uuid.uuid4().hex[:12]
    model.save(f"{out.path}/{name}/{folder}")
    commit_log.add(commit_log.last_number() + 1, {"folder": folder})


def load_model(out: OutputFolder, name: str) -> PipelineModel:
    """Load the latest committed version of the model ``name``."""
    commit_log = CommitLog(out.spark, f"{out.path}/{name}")
    latest_version = commit_log.last_number()
    if not latest_version:
        raise FileNotFoundError(f"no model has been saved to {out.path}/{name}")
    return PipelineModel.load(
        f"{out.path}/{name}/{commit_log.read(latest_version)['folder']}"
    )
