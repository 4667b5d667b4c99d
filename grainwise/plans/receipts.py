"""Checkpoint the tables that an unfinished load has already written, so that a restart can skip them."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable
from dataclasses import asdict

from grainwise import files
from grainwise.plans.screening import ValidationResult
from grainwise.sources.store import Release


class StagingCheckpoints:
    """Checkpoints of the tables staged for the release after `base`. Publishing any release invalidates them."""

    def __init__(self, base: Release) -> None:
        self._store = base.store
        self._spark = base.store.spark
        self._folder = f"{base.store.path}/pending/{base.number + 1}"
        self._present = set(files.list_directory(self._spark, self._folder))
        self._attempt = sum(name.endswith(".void") for name in self._present)

    @property
    def empty(self) -> bool:
        return not self._present

    def reuse_or_make(
        self, inputs: object, compute: Callable[[], ValidationResult]
    ) -> ValidationResult:
        """Return the checkpointed result for these exact inputs, or compute it if it is missing or has expired."""
        filename = (
            hashlib.sha256(json.dumps([self._attempt, inputs]).encode()).hexdigest()
            + ".json"
        )
        path = f"{self._folder}/{filename}"
        if filename not in self._present:
            result = compute()
            files.create_text_file(self._spark, path, json.dumps(asdict(result)))
            return result
        result = ValidationResult.from_dict(
            json.loads(files.read_text(self._spark, path))
        )
        all_parts_exist = all(
            files.exists(self._spark, self._store.location(part))
            for part in result.parts.values()
        )
        return result if all_parts_exist else compute()

    def void(self, reason: str) -> None:
        """Invalidate the checkpoints so that the next run starts from scratch."""
        files.create_text_file(
            self._spark, f"{self._folder}/{self._attempt}.void", reason
        )
