"""Model persistence, so that a fitted model can be reviewed once and reused across corpus batches.

A model is stored as a directory containing one line of JSON, on any file system Spark supports. Its
size depends on its parameters, not on the corpus. Loading a model never executes code from the file.
"""

import json
from dataclasses import asdict
from typing import TypeVar

import pandas as pd
import pyarrow as pa
from pyspark.sql import SparkSession

from moodmill.llm.decision_lists import Condition, DecisionList
from moodmill.llm.secret_scan import SecretModel
from moodmill.llm.toxicity import ToxicityModel
from moodmill.models.classifiers import Forest
from moodmill.sources import folders

Model = TypeVar("Model", DecisionList, ToxicityModel, SecretModel)


def save_model(spark: SparkSession, model: Model, path: str) -> None:
    """Write quality rules, a toxicity model or a secret model to a new directory."""
    folders.require_absent(spark, path)
    payload = json.dumps({"kind": type(model).__name__, "model": _model_to_dict(model)})
    spark.createDataFrame(pa.table({"value": [payload]})).coalesce(1).write.text(path)


def load_model(spark: SparkSession, model_class: type[Model], path: str) -> Model:
    """Load a model written by ``save_model``, checking that its type is ``model_class``."""
    row = spark.read.text(path).first() if folders.exists(spark, path) else None
    if row is None:
        raise FileNotFoundError(f"there is no model at {path}")
    payload = json.loads(row.value)
    if payload["kind"] != model_class.__name__:
        raise ValueError(
            f"{path} holds a {payload['kind']}, not a {model_class.__name__}"
        )
    return _model_from_dict(model_class, payload["model"])


def _model_to_dict(model: Model) -> dict:
    if isinstance(model, SecretModel):
        nodes = model.forest.nodes.to_dict("list")
        return {
            "nodes": nodes,
            "threshold": model.forest.threshold,
            "dictionary": sorted(model.dictionary),
        }
    # Skip ``readings``: the grammar defines them and assigns their ids.
    return {name: value for name, value in asdict(model).items() if name != "readings"}


def _model_from_dict(model_class: type[Model], fields: dict) -> Model:
    if model_class is SecretModel:
        forest = Forest.from_nodes(pd.DataFrame(fields["nodes"]), fields["threshold"])
        return SecretModel(forest, frozenset(fields["dictionary"]))
    if model_class is ToxicityModel:
        return ToxicityModel(**fields | {"calibration": tuple(fields["calibration"])})
    return DecisionList(
        tuple(
            tuple(Condition(**condition) for condition in rule)
            for rule in fields["rules"]
        )
    )
