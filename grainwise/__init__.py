"""Validated loads and grain-safe analytics for relational data, built on PySpark."""

from grainwise.errors import (
    DeclarationError,
    ExtractError,
    GrainwiseError,
    IntegrityError,
    PublishError,
)
from grainwise.model import Control, Dataset, Field, Measure, Repeats, Table, View
from grainwise.plans.load import load_dataset, load_datasets, use_dataset
from grainwise.session import build_session
from grainwise.sources.tables import open_dataset

__all__ = [
    "Control",
    "Dataset",
    "DeclarationError",
    "ExtractError",
    "Field",
    "GrainwiseError",
    "IntegrityError",
    "Measure",
    "PublishError",
    "Repeats",
    "Table",
    "View",
    "build_session",
    "load_dataset",
    "load_datasets",
    "open_dataset",
    "use_dataset",
]
