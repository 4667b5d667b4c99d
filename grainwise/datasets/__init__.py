"""Definitions of the three built-in datasets."""

from grainwise.datasets.clinic import CLINIC
from grainwise.datasets.ledger import LEDGER
from grainwise.datasets.retail import RETAIL

DATASETS = (RETAIL, LEDGER, CLINIC)

__all__ = ["CLINIC", "DATASETS", "LEDGER", "RETAIL"]
