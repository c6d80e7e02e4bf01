"""The three raw data audits used to propose and approve cleaning rules.

Audits never modify the source data. Each writes its sections as tables in the ``report`` folder,
then summarizes them by finding code in a table that it also writes there and returns.
"""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from cargolake.domain.registry import read_code_lookup
from cargolake.functions.business import has_out_of_range_month
from cargolake.functions.numbers import total
from cargolake.operators.profile import find_all_null_columns
from cargolake.operators.reshape import measure, union_all
from cargolake.policy import SERVICE_COSTS
from cargolake.quality import finance, integrity, orders, overview, stock
from cargolake.session import run_concurrently
from cargolake.sources.lake import Layer, open_raw
from cargolake.sources.literals import literal_table
from cargolake.sources.scratch import new_scratch_folder

_Section = Callable[[SparkSession, str], DataFrame]

# Finding code -> (description of what is counted, proposed action).
FINDINGS = {
    "CAD-01": (
        "Freight targets on file",
        "If there are none, have the business supply them",
    ),
    "CAD-02": ("Items without a unit value", "Flag the item; do not invent a price"),
    "CAD-03": (
        "Item columns that were never filled",
        "Leave the columns out of silver",
    ),
    "PED-01": (
        "Deliveries on an impossible day",
        "Null the date, flag it, keep the original",
    ),
    "PED-02": (
        "Orders with phases out of order",
        "Flag the order and omit it from durations",
    ),
    "PED-03": (
        "Orders with phases out of order despite a credible delivery date",
        "Raise back-dated entries with operations",
    ),
    "EST-01": (
        "Lots with an absurd expiry date",
        "Null the date, flag it, keep the original",
    ),
    "EST-02": (
        "Items in stock that have an expired lot",
        "Keep as is and report as an indicator",
    ),
    "EST-03": (
        "Items whose movements sum to less than zero",
        "Take balances from the snapshot and flag the movements",
    ),
    "FIN-01": (
        "Freight invoices of a token amount",
        "Flag them and omit them from mean tickets",
    ),
    "FIN-02": (
        "Service cost categories without postings",
        "Say that margins omit these services",
    ),
    "FIN-03": (
        "Costs booked in a month outside the calendar",
        "Null both dates, flag them, keep the originals",
    ),
}


def audit_master_data(
    spark: SparkSession, source: str, report: str | None = None
) -> DataFrame:
    """Audit master data for completeness, validity, uniqueness and referential integrity.

    This covers code lookups, organizations, addresses and items.
    """
    tables = ("cadastro", "organizacao", "endereco", "item")
    sections = _write_sections(
        spark,
        source,
        report,
        {
            "row_counts": partial(overview.table_census, tables=tables),
            "item_profile": partial(overview.column_profile, tables=["item"]),
            "validity": partial(integrity.validity_checks, tables=tables),
            "repeated_keys": partial(integrity.uniqueness_checks, tables=tables),
            "orphans": partial(integrity.orphan_checks, tables=tables),
        },
    )
    raw = open_raw(spark, source)
    price_profile_df = sections.read("item_profile").filter(
        col("column_name") == "valor_unitario"
    )
    num_all_null_cols = len(find_all_null_columns(raw.read_as_found("item")))
    return _build_findings(
        sections,
        (read_code_lookup(raw, "meta_frete", "id"), {"CAD-01": count("*")}),
        (
            price_profile_df,
            {"CAD-02": total("null_count"), "CAD-03": lit(num_all_null_cols)},
        ),
    )


def audit_orders_deliveries(
    spark: SparkSession, source: str, report: str | None = None
) -> DataFrame:
    """Audit orders, phases and deliveries for invalid dates, out-of-order phases and missing data."""
    tables = ("pedido", "pedido_item", "pedido_fase", "entrega")
    sections = _write_sections(
        spark,
        source,
        report,
        {
            "row_counts": partial(overview.table_census, tables=tables),
            "impossible_dates": orders.impossible_delivery_dates,
            "phase_order": orders.phase_order_violations,
            "completeness": orders.delivery_completeness_checks,
            "order_flow": orders.order_flow_checks,
        },
    )
    return _build_findings(
        sections,
        (sections.read("impossible_dates"), {"PED-01": total("deliveries")}),
        (
            sections.read("phase_order").filter(col("codigo").isNull()),
            {
                "PED-02": total("affected_orders"),
                "PED-03": total("with_plausible_date"),
            },
        ),
    )


def audit_stock_finance(
    spark: SparkSession, source: str, report: str | None = None
) -> DataFrame:
    """Audit lots, the stock ledger, snapshots, invoices and costs."""
    tables = ("item", "movimento_estoque", "estoque_snapshot", "lancamento")
    sections = _write_sections(
        spark,
        source,
        report,
        {
            "row_counts": partial(overview.table_census, tables=tables),
            "snapshot_calendar": stock.snapshot_month_coverage,
            "suspect_lots": stock.suspect_lots,
            "ledger": stock.ledger_reconciliation,
            "freight_ticket": finance.freight_ticket,
            "cost_categories": finance.cost_category_map,
            "transport_margin": finance.transport_margin_by_year,
        },
    )
    services_in_use = count_if(col("categoria").isin(*SERVICE_COSTS))
    postings_df = open_raw(spark, source).read("lancamento")
    return _build_findings(
        sections,
        (
            sections.read("suspect_lots"),
            {"EST-01": total("absurd_lots"), "EST-02": count_if("fl_expired_in_stock")},
        ),
        (sections.read("ledger"), {"EST-03": count_if("fl_negative")}),
        (sections.read("freight_ticket"), {"FIN-01": total("token_invoices")}),
        (
            sections.read("cost_categories"),
            {"FIN-02": len(SERVICE_COSTS) - services_in_use},
        ),
        (postings_df, {"FIN-03": count_if(has_out_of_range_month())}),
    )


def _write_sections(
    spark: SparkSession,
    source: str,
    report: str | None,
    sections: Mapping[str, _Section],
) -> Layer:
    report_layer = Layer(spark, report or new_scratch_folder(spark, "audit"))

    def write_section(name: str) -> None:
        report_layer.write(name, sections[name](spark, source))

    run_concurrently(spark, write_section, sections)
    return report_layer


def _build_findings(
    report: Layer, *metric_specs: tuple[DataFrame, Mapping[str, Column]]
) -> DataFrame:
    metrics_df = union_all(
        measure(df, aggs, "measure", "code") for df, aggs in metric_specs
    )
    descriptions_df = literal_table(
        report.spark,
        "code string, finding string, proposed_action string",
        ((code, *details) for code, details in FINDINGS.items()),
    )
    findings_df = metrics_df.join(descriptions_df, "code").select(
        "code", "finding", "measure", "proposed_action"
    )
    report.write("findings", findings_df)
    return report.read("findings")
