"""Pipelines: a source, ordered transform steps and a sink, run as one streaming query.

A step is any function from DataFrame to DataFrame, with optional keyword
parameters; built-in steps and caller-supplied ones are treated alike, and
``udf``, ``pandas_udf`` or ``udtf`` calls may be used inside a step. Several
pipelines run side by side, one streaming query each, and one can read the
archive another writes; ``spark.streams`` tracks them all.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

Step = Callable[..., DataFrame]


@dataclass
class Stage:
    """A transform step and its keyword parameters."""

    fn: Step
    params: dict[str, Any] = field(default_factory=dict)

    def __call__(self, df: DataFrame) -> DataFrame:
        return df.transform(self.fn, **self.params)


def stage(fn: Step, **params: Any) -> Stage:
    """A pipeline step: ``fn`` with keyword parameters bound."""
    return Stage(fn, params)


def custom_transform(df: DataFrame, fn: Step, **params: Any) -> DataFrame:
    """Run a caller-supplied whole-table function as one step; works on tables and streams."""
    return df.transform(fn, **params)


@dataclass
class Pipeline:
    """Source, steps in order, sink. Empty step lists are allowed."""

    name: str
    source: Callable[[], DataFrame]
    steps: Sequence[Stage | Step] = ()
    sink: Callable[[DataFrame], StreamingQuery] | None = None

    def build(self) -> DataFrame:
        df = self.source()
        for step in self.steps:
            df = step(df) if isinstance(step, Stage) else df.transform(step)
        return df

    def start(self) -> StreamingQuery:
        if self.sink is None:
            raise ValueError(f"Pipeline {self.name} has no sink.")
        return self.sink(self.build())
