"""Dashboard filters, applied through shared dimensions so they are consistent across facts."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_contains, col, lit, xxhash64

from cargolake.functions.dates import date_to_key
from cargolake.gold.dimensions import key_column
from cargolake.gold.facts import Fact
from cargolake.operators.joins import lookup_join, with_known_size
from cargolake.policy import CALENDAR_END, CALENDAR_START
from cargolake.sources.tables import Tables


@dataclass(frozen=True)
class Selection:
    """A set of filters combined with AND.

    Each filter lists the dimension members to keep; None keeps all, including unknown members.
    A fact that lacks a filter's dimension ignores that filter. ``since`` and ``until`` are
    inclusive bounds on the fact's date key in :data:`FACT_DATE_KEYS`, and ``years`` selects its
    ``ano`` partitions.
    """

    since: date | None = None
    until: date | None = None
    years: Collection[int] | None = None
    clients: Collection[int] | None = None
    warehouses: Collection[str] | None = None
    groups: Collection[str] | None = None
    subgroups: Collection[str] | None = None
    brands: Collection[str] | None = None
    states: Collection[str] | None = None
    towns: Collection[str] | None = None
    regions: Collection[str] | None = None
    modes: Collection[str] | None = None
    vehicles: Collection[str] | None = None
    carriers: Collection[str] | None = None
    suppliers: Collection[str] | None = None
    weight_bands: Collection[str] | None = None
    operations: Collection[str] | None = None


SELECT_ALL = Selection()

# Maps each Selection field to the dimension and attribute it filters on.
_FILTER_ATTRIBUTES = {
    "clients": ("dim_cliente", "sk_cliente"),
    "warehouses": ("dim_galpao", "codigo"),
    "groups": ("dim_item", "grupo"),
    "subgroups": ("dim_item", "subgrupo"),
    "brands": ("dim_item", "marca"),
    "states": ("dim_geografia", "uf"),
    "towns": ("dim_geografia", "cidade"),
    "regions": ("dim_geografia", "regiao_comercial"),
    "modes": ("dim_modalidade", "codigo"),
    "vehicles": ("dim_veiculo", "tipo_veiculo"),
    "carriers": ("dim_transportador", "codigo"),
    "suppliers": ("dim_fornecedor", "fornecedor"),
    "weight_bands": ("dim_faixa_peso", "faixa"),
    "operations": ("dim_tipo_operacao", "codigo"),
}

FACT_DATE_KEYS = {
    "ft_tracking": "sk_data_prazo_cliente",
    "ft_saida": "sk_data_saida",
    "ft_mc_operacao": "sk_competencia",
    "ft_frete": "sk_competencia",
    "ft_armazenagem_cobranca": "sk_competencia",
    "ft_recebimento": "sk_data_recebimento",
    "ft_agendamento": "sk_data_prevista",
    "ft_estoque_foto": "sk_data_foto",
    "ft_validade": "sk_data_validade",
    "ft_inventario": "sk_data_inicio",
}

# These facts are partitioned by the year of a different date, so a date range cannot prune them.
_PARTITIONED_BY_OTHER_DATE = ("ft_tracking", "ft_agendamento")


def filter_columns(name: str, fact: Fact, *selections: Selection) -> list[str]:
    """Return the fact columns required to evaluate ``selections``."""
    columns = {}
    for selection in selections:
        if selection.since or selection.until or selection.years is not None:
            columns |= dict.fromkeys([FACT_DATE_KEYS[name], "ano"])
        columns |= dict.fromkeys(
            _get_join_keys(dimension)[0]
            for dimension in _build_dimension_predicates(selection)
        )
    return [column for column in columns if column in fact.columns]


def prepare_selection_filters(
    df: DataFrame, name: str, star: Tables, selections: Mapping[str, Selection]
) -> tuple[DataFrame, dict[str, Column]]:
    """Join the fact ``name`` once to each filtered dimension and build a predicate per selection.

    ``df`` must include the columns returned by :func:`filter_columns`.
    """
    dim_predicates = {
        label: _build_dimension_predicates(selection)
        for label, selection in selections.items()
    }
    predicates = {
        label: _build_period_predicate(name, selection)
        for label, selection in selections.items()
    }
    joined = df = df.withColumn("_spread", xxhash64(*df.columns))
    for dimension in dict.fromkeys(
        dimension
        for by_dimension in dim_predicates.values()
        for dimension in by_dimension
    ):
        fact_key, dim_key = _get_join_keys(dimension)
        if fact_key not in df.columns:
            continue
        labels = [
            label for label in dim_predicates if dimension in dim_predicates[label]
        ]
        match_flags = array(
            *(dim_predicates[label][dimension] for label in labels)
        ).alias(dimension)
        members = star.read(dimension).select(col(dim_key).alias(fact_key), match_flags)
        members = with_known_size(
            members.filter(array_contains(dimension, True)).distinct()
        )
        joined = lookup_join(
            joined, members, fact_key, "left", spread_by="_spread", keys_from=df
        )
        for index, label in enumerate(labels):
            predicates[label] &= col(dimension)[index]
    return joined, predicates


def _get_join_keys(dimension: str) -> tuple[str, str]:
    """Return the join keys for ``dimension`` as (fact column, dimension column)."""
    if dimension == "dim_transportador":
        return "transportador", "codigo"
    return key_column(dimension), key_column(dimension)


def _build_dimension_predicates(selection: Selection) -> dict[str, Column]:
    predicates: dict[str, Column] = {}
    for field, (dimension, attribute) in _FILTER_ATTRIBUTES.items():
        if (values := getattr(selection, field)) is not None:
            predicates[dimension] = predicates.get(dimension, True) & col(
                attribute
            ).isin(list(values))
    return predicates


def _build_period_predicate(name: str, selection: Selection) -> Column:
    predicate = (
        lit(True) if selection.years is None else col("ano").isin(list(selection.years))
    )
    if selection.since or selection.until:
        since = max(selection.since or CALENDAR_START, CALENDAR_START)
        until = min(selection.until or CALENDAR_END, CALENDAR_END)
        predicate &= col(FACT_DATE_KEYS[name]).between(
            date_to_key(since), date_to_key(until)
        )
        if name not in _PARTITIONED_BY_OTHER_DATE:
            predicate &= col("ano").between(since.year, until.year)
    return predicate
