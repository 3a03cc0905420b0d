"""Serialization of the user's after-predict step, so it can be saved with a run and restored in a later session.

MLlib transformers are saved in MLlib's format. Functions, ``functools.partial`` objects and callable dataclasses are
saved as an import path plus keyword arguments, which must be Python literals. No code is serialized. Other callables,
such as lambdas, work during training, but only their name is recorded, so they must be passed again for scoring.
"""

from __future__ import annotations

import ast
import pkgutil
from collections.abc import Callable, Mapping
from dataclasses import fields, is_dataclass
from functools import partial
from typing import Any

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame

from talentloom.sources.store import TableStore

# Takes the rows scored by one model and returns them with an updated ``prediction`` column.
PredictionHook = Callable[[DataFrame], DataFrame] | Transformer

_SAVED_STEP_NAME = "after_predict"


class StepNotRestoredError(RuntimeError):
    """Raised when a run's after-predict step is unavailable. Scoring without it would silently change the results."""


def _get_import_path(target: Any) -> str | None:
    """Return the import path that resolves to this exact function or class in another process, or None."""
    import_path = (
        f"{getattr(target, '__module__', None)}:{getattr(target, '__qualname__', None)}"
    )
    try:
        return (
            import_path
            if not import_path.startswith("__main__:")
            and pkgutil.resolve_name(import_path) is target
            else None
        )
    except (ImportError, AttributeError, ValueError):
        return None


def _is_literal(value: Any) -> bool:
    try:
        return ast.literal_eval(repr(value)) == value
    except (SyntaxError, ValueError):
        return False


def save_step(step: PredictionHook, store: TableStore) -> dict[str, Any]:
    """Return the metadata that :func:`restore_step` needs, and save the step to ``store`` if it is a transformer."""
    if isinstance(step, Transformer) and isinstance(step, MLWritable):
        with store.replacing(_SAVED_STEP_NAME) as path:
            PipelineModel([step]).save(path)
        return {"kind": "transformer", "name": type(step).__name__}
    if isinstance(step, partial) and not step.args:
        kind, target, kwargs = "function", step.func, step.keywords
    elif is_dataclass(step):
        kind, target, kwargs = (
            "object",
            type(step),
            {f.name: getattr(step, f.name) for f in fields(step) if f.init},
        )
    else:
        kind, target, kwargs = "function", step, {}
    if (import_path := _get_import_path(target)) and _is_literal(kwargs):
        return {
            "kind": kind,
            "name": import_path,
            "settings": {key: repr(value) for key, value in kwargs.items()},
        }
    return {
        "kind": "noted",
        "name": getattr(target, "__qualname__", type(target).__name__),
    }


def restore_step(
    metadata: Mapping[str, Any],
    store: TableStore,
    fallback: PredictionHook | None = None,
) -> Callable[[DataFrame], DataFrame]:
    """Restore a step from :func:`save_step` metadata. ``fallback`` is used only if the step was not serializable."""
    kind, name = metadata["kind"], metadata["name"]
    if kind == "noted":
        if fallback is None:
            raise StepNotRestoredError(
                f"The step {name} of {store.folder} could not be stored. Pass it again."
            )
        return fallback.transform if isinstance(fallback, Transformer) else fallback
    try:
        if kind == "transformer":
            return PipelineModel.load(store.path(_SAVED_STEP_NAME)).transform
        target = pkgutil.resolve_name(name)
        kwargs = {
            key: ast.literal_eval(value) for key, value in metadata["settings"].items()
        }
        return target(**kwargs) if kind == "object" else partial(target, **kwargs)
    except Exception as error:
        raise StepNotRestoredError(
            f"The step {name} of {store.folder} cannot be restored."
        ) from error
