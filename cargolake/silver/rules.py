"""Catalogue of approved data cleaning rules.

A rule may null an invalid value while preserving the original in a separate column, add a flag,
or drop an all-null column. Rules never drop or merge rows and never impute values.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_if, lit

from cargolake.domain.stock import get_ledger_and_snapshot_balances
from cargolake.domain.timeline import find_invalid_timelines
from cargolake.functions.business import (
    has_implausible_expiry,
    has_out_of_range_month,
    is_nominal_freight,
)
from cargolake.functions.dates import is_in_calendar
from cargolake.operators.cleaning import flag_members, null_and_preserve
from cargolake.operators.joins import with_known_size
from cargolake.operators.profile import find_all_null_columns
from cargolake.sources.tables import Tables


class RuleContext:
    """Dataset-level lookups, computed once and shared by each rule and its measure."""

    def __init__(self, raw: Tables):
        self._raw = raw

    @cached_property
    def broken_orders(self) -> DataFrame:
        """The ``ss`` keys of orders whose phases are out of sequence."""
        return with_known_size(find_invalid_timelines(self._raw).select("ss"))

    @cached_property
    def unreconciled_items(self) -> DataFrame:
        """The ``item_id`` keys whose ledger and snapshot balances both exist but do not match."""
        is_mismatch = col("ledger_balance") != col("snapshot_balance")
        return with_known_size(
            get_ledger_and_snapshot_balances(self._raw)
            .filter(is_mismatch)
            .select("item_id")
        )

    @cached_property
    def dead_item_columns(self) -> list[str]:
        """The names of the all-null columns in the item table."""
        return find_all_null_columns(self._raw.read_as_found("item"))


@dataclass(frozen=True)
class Rule:
    """A cleaning rule for a single table.

    ``writes`` lists the columns the rule adds or modifies, starting with its flag column. The
    rule's measure is the number of flagged rows, unless ``measure`` overrides it.
    """

    code: str
    table: str
    writes: tuple[str, ...]
    apply: Callable[[DataFrame, RuleContext], DataFrame]
    measure: Callable[[RuleContext], int] | None = None


def _null_invalid_delivery_dates(deliveries: DataFrame, _: RuleContext) -> DataFrame:
    is_invalid = coalesce(~is_in_calendar("dt_entrega"), lit(False))
    return null_and_preserve(
        deliveries, ["dt_entrega"], is_invalid, "fl_data_entrega_invalida"
    )


def _null_invalid_expiry_dates(lots: DataFrame, _: RuleContext) -> DataFrame:
    return null_and_preserve(
        lots, ["dt_validade"], has_implausible_expiry(), "fl_validade_invalida"
    )


def _null_invalid_posting_months(postings: DataFrame, _: RuleContext) -> DataFrame:
    # Both dates derive from the same invalid delivery date, so neither is reliable.
    date_columns = ["competencia", "dt_lancamento"]
    return null_and_preserve(
        postings, date_columns, has_out_of_range_month(), "fl_competencia_invalida"
    )


def _flag_inconsistent_timelines(orders: DataFrame, evidence: RuleContext) -> DataFrame:
    return flag_members(
        orders, evidence.broken_orders, "fl_timeline_inconsistente", row_key="ss"
    )


def _flag_unreconciled(ledger: DataFrame, evidence: RuleContext) -> DataFrame:
    return flag_members(
        ledger, evidence.unreconciled_items, "fl_razao_nao_concilia", row_key="id"
    )


def _flag_unpriced(items: DataFrame, _: RuleContext) -> DataFrame:
    return items.withColumn("fl_sem_valor_unitario", col("valor_unitario").isNull())


def _flag_nominal_freight(postings: DataFrame, _: RuleContext) -> DataFrame:
    return postings.withColumn("fl_frete_simbolico", is_nominal_freight())


def _drop_all_null_columns(items: DataFrame, evidence: RuleContext) -> DataFrame:
    return items.drop(*evidence.dead_item_columns)


# Rules are applied in this order. Invalid values are nulled first so they cannot cause false
# positives in later rules. Flags are added next, and columns are dropped last.
RULES = (
    Rule(
        "PED-01",
        "entrega",
        ("fl_data_entrega_invalida", "dt_entrega", "dt_entrega_original"),
        _null_invalid_delivery_dates,
    ),
    Rule(
        "EST-01",
        "lote",
        ("fl_validade_invalida", "dt_validade", "dt_validade_original"),
        _null_invalid_expiry_dates,
    ),
    Rule(
        "FIN-03",
        "lancamento",
        (
            "fl_competencia_invalida",
            "competencia",
            "dt_lancamento",
            "competencia_original",
            "dt_lancamento_original",
        ),
        _null_invalid_posting_months,
    ),
    Rule(
        "PED-02",
        "pedido",
        ("fl_timeline_inconsistente",),
        _flag_inconsistent_timelines,
        measure=lambda evidence: evidence.broken_orders.count(),
    ),
    Rule(
        "EST-03",
        "movimento_estoque",
        ("fl_razao_nao_concilia",),
        _flag_unreconciled,
        measure=lambda evidence: evidence.unreconciled_items.count(),
    ),
    Rule("CAD-02", "item", ("fl_sem_valor_unitario",), _flag_unpriced),
    Rule("FIN-01", "lancamento", ("fl_frete_simbolico",), _flag_nominal_freight),
    Rule(
        "CAD-03",
        "item",
        (),
        _drop_all_null_columns,
        measure=lambda evidence: len(evidence.dead_item_columns),
    ),
)

# Baseline measure for each rule on the dataset the catalogue was approved for. Any other dataset
# needs its own approval and baselines.
APPROVED_MEASURES = {
    "CAD-02": 112,
    "CAD-03": 4,
    "PED-01": 5_126,
    "PED-02": 26_262,
    "EST-01": 47,
    "EST-03": 1_983,
    "FIN-01": 124_108,
    "FIN-03": 73,
}


def compute_rule_measures(
    table_name: str, df: DataFrame, evidence: RuleContext
) -> dict[str, int]:
    """Compute each rule's measure for a stored silver table, counting flags in a single pass."""
    rules = [rule for rule in RULES if rule.table == table_name]
    count_exprs = [
        count_if(rule.writes[0]).alias(rule.code) for rule in rules if not rule.measure
    ]
    flag_counts = df.agg(*count_exprs).first().asDict() if count_exprs else {}
    return flag_counts | {
        rule.code: rule.measure(evidence) for rule in rules if rule.measure
    }
