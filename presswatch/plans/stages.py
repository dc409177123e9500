"""Where jobs keep their stages, and how they save them."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from presswatch.sources.stages import stage_checkpoint


@dataclass(frozen=True)
class StageStore:
    """Saves named stages below ``root``; with ``reuse`` a complete saved stage
    of the same plan, parameters, code and input files is read back instead of
    recomputed, whichever job saved it."""

    root: str
    reuse: bool = True
    stages: dict[str, DataFrame] = field(default_factory=dict, compare=False)

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def save(self, name: str, df: DataFrame) -> DataFrame:
        self.stages[name] = stage_checkpoint(df, self.path(name), reuse=self.reuse)
        return self.stages[name]

    def saved(self, name: str) -> DataFrame:
        """The stage that this store has saved or read back under ``name``."""
        return self.stages[name]


def save(store: StageStore | None, name: str, df: DataFrame) -> DataFrame:
    """Save through ``store`` when one is given, else keep ``df`` lazy."""
    return store.save(name, df) if store is not None else df
