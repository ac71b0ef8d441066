"""A test warehouse that injects write failures and records commits."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, field

from starsmith.sources.parquet import ParquetTable, ParquetWarehouse


@dataclass(frozen=True)
class FaultyWarehouse(ParquetWarehouse):
    """Fails a set number of writes per table, just before (``failures``) or after (``late_failures``) the commit."""

    failures: Counter = field(default_factory=Counter)
    late_failures: Counter = field(default_factory=Counter)
    published: list[str] = field(default_factory=list)

    def table(self, name: str) -> ParquetTable:
        table = super().table(name)
        original_commit = table._commit

        def maybe_inject_failure(remaining_failures: Counter) -> None:
            if remaining_failures[name]:
                remaining_failures[name] -= 1
                raise OSError(f"storage lost while writing {name}")

        def commit_or_fail(*args: object) -> None:
            maybe_inject_failure(self.failures)
            original_commit(*args)
            self.published.append(name)
            maybe_inject_failure(self.late_failures)

        table._commit = commit_or_fail
        return table
