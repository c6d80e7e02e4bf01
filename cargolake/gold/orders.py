"""Order attributes shared by the facts, computed at order grain.

Lines, movements and invoices then need a single join, and every lookup runs on the smallest table.
"""

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_min, coalesce, col, greatest, lit, year

from cargolake.functions.business import is_on_time
from cargolake.functions.dates import date_key, days_between
from cargolake.functions.lists import holds
from cargolake.operators.joins import lookup_join
from cargolake.sources.tables import Tables

_Attributes = dict[str, Callable[[], Column]]
_CacheFn = Callable[[str, Callable[[], DataFrame]], DataFrame]

_ORDER_ATTRIBUTES: _Attributes = {
    "sk_cliente": lambda: col("organizacao_id"),
    "sk_modalidade": lambda: col("modalidade_id"),
    "sk_data_solicitacao": lambda: date_key("dt_solicitacao"),
    "dt_solicitacao": lambda: col("dt_solicitacao"),
    "ano": lambda: year("dt_solicitacao"),
    "tipo_destino": lambda: col("tipo_destino"),
    "valor_material": lambda: col("valor_orcamento"),
    # An order can have several shipping manifests; take the minimum to keep one row per order.
    "transportador": lambda: array_min("minutas.transportador"),
    "tipo_veiculo": lambda: array_min("minutas.tipo_veiculo"),
    "endereco_id": lambda: col("endereco_entrega_id"),
    "fl_ocorrencia": lambda: holds("ocorrencias.tipo", "OCORRENCIA"),
    "fl_reentrega": lambda: holds("ocorrencias.tipo", "REENTREGA"),
    "fl_devolucao": lambda: holds("ocorrencias.tipo", "DEVOLUCAO"),
    "fl_timeline_inconsistente": lambda: col("fl_timeline_inconsistente"),
}

_DELIVERY_ATTRIBUTES: _Attributes = {
    "sk_data_prazo_cliente": lambda: date_key("prazo_inicial_cliente"),
    "sk_data_prazo_interno": lambda: date_key("prazo_interno"),
    "sk_data_entrega": lambda: date_key("dt_entrega"),
    "sk_motivo_atraso": lambda: col("motivo_atraso_id"),
    "fl_entregue": lambda: col("dt_entrega").isNotNull(),
    "fl_no_prazo": is_on_time,
    "fl_data_entrega_invalida": lambda: coalesce(
        "fl_data_entrega_invalida", lit(False)
    ),
    "dias_atraso": lambda: greatest(
        days_between("prazo_inicial_cliente", "dt_entrega"), lit(0)
    ),
}

# Maps each looked-up surrogate key to the order attribute used as its join key.
_LOOKUP_JOIN_KEYS = {"sk_veiculo": "tipo_veiculo", "sk_geografia": "endereco_id"}

_ORDER_COLUMNS = (
    "ss",
    "organizacao_id",
    "modalidade_id",
    "dt_solicitacao",
    "tipo_destino",
    "valor_orcamento",
    "endereco_entrega_id",
    "minutas",
    "ocorrencias",
)
_DELIVERY_COLUMNS = (
    "ss",
    "prazo_inicial_cliente",
    "prazo_interno",
    "dt_entrega",
    "motivo_atraso_id",
    "fl_data_entrega_invalida",
)


class OrderEnricher:
    """Enriches orders with the requested columns, joining only the tables they require.

    With ``cache_fn``, which computes a named step once, the address and vehicle lookups run a
    single time for all orders. This is worthwhile when several facts need them.
    """

    def __init__(
        self,
        silver: Tables,
        vehicles: Callable[[], DataFrame],
        cache_fn: _CacheFn | None,
    ):
        self._silver = silver
        self._vehicles = vehicles
        self._keep = cache_fn

    def describe(self, columns: Collection[str]) -> DataFrame:
        """Return one row per order, with ``ss`` and the order-level attributes in ``columns``."""
        if self._keep and any(key in columns for key in _LOOKUP_JOIN_KEYS):
            orders = self._keep("placed orders", self._all_placed)
        else:
            orders = self._placed(columns)
        delivery_columns = _select_attributes(_DELIVERY_ATTRIBUTES, columns)
        if delivery_columns:
            orders = orders.join(
                self._silver.read("entrega", *_DELIVERY_COLUMNS), "ss", "left"
            )
        order_columns = (
            name for name in (*_ORDER_ATTRIBUTES, *_LOOKUP_JOIN_KEYS) if name in columns
        )
        return orders.select("ss", *order_columns, *delivery_columns)

    def _all_placed(self) -> DataFrame:
        return self._placed({*_ORDER_ATTRIBUTES, *_LOOKUP_JOIN_KEYS}).drop(
            *_LOOKUP_JOIN_KEYS.values()
        )

    def _placed(self, columns: Collection[str]) -> DataFrame:
        lookups = {
            key: join_key
            for key, join_key in _LOOKUP_JOIN_KEYS.items()
            if key in columns
        }
        timeline_flag = {"fl_timeline_inconsistente"} & set(columns)
        order_columns = _select_attributes(
            _ORDER_ATTRIBUTES, {*columns, *lookups.values()}
        )
        orders = base_orders = self._silver.read(
            "pedido", *_ORDER_COLUMNS, *timeline_flag
        ).select("ss", *order_columns)
        for key, join_key in lookups.items():
            lookup_df = self._lookup(key)
            orders = lookup_join(
                orders,
                lookup_df,
                join_key,
                "left",
                spread_by="ss",
                keys_from=base_orders,
            )
        return orders

    def _lookup(self, key: str) -> DataFrame:
        if key == "sk_veiculo":
            return self._vehicles()
        return self._silver.read("endereco", "id", "municipio_id").toDF(
            "endereco_id", key
        )


def _select_attributes(
    attributes: _Attributes, columns: Collection[str]
) -> list[Column]:
    return [
        build().alias(name) for name, build in attributes.items() if name in columns
    ]
