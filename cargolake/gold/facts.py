"""The ``fact`` decorator and the inputs shared by fact table builders."""

from collections.abc import Callable, Collection, Mapping
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame

from cargolake.gold.dimensions import DIMENSIONS
from cargolake.gold.orders import OrderEnricher
from cargolake.operators.joins import with_known_size
from cargolake.session import ResultCache
from cargolake.sources.tables import Tables


class FactInputs:
    """Inputs to one build: ``silver`` tables as of ``today``, ``orders`` and dimensions."""

    def __init__(
        self,
        silver: Tables,
        today: date,
        dimensions: Mapping[str, DataFrame],
        many_facts: bool,
    ):
        self.silver = silver
        self.today = today
        self._many_facts = many_facts
        self.orders = OrderEnricher(
            silver,
            lambda: self.dimension("dim_veiculo"),
            self.common if many_facts else None,
        )
        self._given = dimensions
        self._built = ResultCache()

    def dimension(self, name: str) -> DataFrame:
        """Return the supplied dimension, or lazily build it once so all facts get the same keys."""
        if name in self._given:
            return self._given[name]
        return self._built.get(name, lambda: DIMENSIONS[name](self.silver))

    def common(self, name: str, builder: Callable[[], DataFrame]) -> DataFrame:
        """Return a shared intermediate DataFrame, computed once when building multiple facts."""
        if not self._many_facts:
            return builder()
        return self._built.get(name, lambda: with_known_size(builder()))


FactBuilder = Callable[[FactInputs, Collection[str]], DataFrame]


class Fact(NamedTuple):
    """A fact table's columns and a builder that runs only the joins the requested columns need."""

    columns: tuple[str, ...]
    build: FactBuilder


def fact(columns: str) -> Callable[[FactBuilder], Fact]:
    """Declare the decorated builder as a fact table with the whitespace-separated ``columns``."""
    return lambda builder: Fact(tuple(columns.split()), builder)
