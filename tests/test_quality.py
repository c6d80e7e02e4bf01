"""Tests for tolerance bands, audit findings, duplicate addresses and required-value checks."""

import re
import shutil
from collections import Counter
from itertools import combinations_with_replacement

import pytest

from cargolake.definitions import load_definition
from cargolake.operators.checks import Band
from cargolake.policy import FIRST_TRADING_YEAR, TODAY
from cargolake.quality import audits
from cargolake.quality.addresses import duplicate_address_groups
from cargolake.quality.bands import DEFAULT_BANDS, parse_bands
from cargolake.quality.gold_checks import (
    gold_checks_conservation,
    gold_checks_indicators,
)
from cargolake.quality.integrity import required_value_checks
from cargolake.quality.staging_checks import staging_checks_otif, staging_ruler
from cargolake.sources.lake import Layer
from tests.support.compare import sort_rows, to_sorted_rows, run_sql
from tests.support.graphs import find_connected_components


@pytest.mark.parametrize("document", [{"total_lines": [2, 1]}, {"totl_lines": [1, 2]}])
def test_parse_bands_rejects_inverted_bounds_and_unknown_names(document):
    with pytest.raises(ValueError):
        parse_bands(document)


@pytest.mark.parametrize("family", ["orders_per_month", "otif", "promise_otif"])
def test_every_trading_year_has_a_band(family):
    years = range(FIRST_TRADING_YEAR, TODAY.year + 1)
    assert {f"{family}_{year}" for year in years} <= DEFAULT_BANDS.keys()


def test_default_bands_expect_order_growth_and_higher_otif_after_2024():
    years = range(FIRST_TRADING_YEAR, TODAY.year + 1)
    lower_bounds = [DEFAULT_BANDS[f"orders_per_month_{year}"].lo for year in years]
    assert lower_bounds == sorted(set(lower_bounds))
    assert DEFAULT_BANDS["otif_2025"].lo > DEFAULT_BANDS["otif_2023"].hi


def test_staging_is_approved_when_all_checks_are_within_bands(spark, sample_data):
    wide_bands = dict.fromkeys(DEFAULT_BANDS, Band(-1e9, 1e9))
    report = staging_ruler(spark, sample_data("sf0.1"), wide_bands).collect()
    assert len(report) == 28
    assert all(row.approved for row in report)


def test_worst_client_otif_requires_at_least_100_deliveries(spark, staging):
    outcomes = (
        [(1, "2020-01-01")] * 50 + [(1, "2020-01-09")] * 50 + [(2, "2020-01-09")] * 99
    )
    source = staging(
        pedido=[
            {"organizacao_id": c, "dt_solicitacao": "2020-01-01"} for c, _ in outcomes
        ],
        entrega=[
            {"prazo_inicial_cliente": "2020-01-05", "dt_entrega": day}
            for _, day in outcomes
        ],
    )
    checks = staging_checks_otif(spark, source)
    worst_client_check = checks.filter("check_name = 'worst_client_otif_2020'").first()
    assert (worst_client_check.observed, worst_client_check.ok) == (0.5, True)


@pytest.mark.parametrize("data", ["messy", "empty"])
def test_audits_write_sections_and_match_reference_measures(
    spark, request, tmp_path, data
):
    source, findings = request.getfixturevalue(data), []
    section_counts = {
        audits.audit_master_data: 5,
        audits.audit_orders_deliveries: 5,
        audits.audit_stock_finance: 7,
    }
    for audit, expected in section_counts.items():
        report = Layer(spark, tmp_path / audit.__name__)
        findings += audit(spark, source, report.path).collect()
        assert len(set(report.names()) - {"findings"}) == expected
    measures = sort_rows((row.code, row.measure) for row in findings)
    assert measures == to_sorted_rows(
        run_sql(load_definition("audit_measures"), source)
    )
    assert all(row.finding and row.proposed_action for row in findings)


def test_nulls_in_required_columns_are_counted(spark, staging):
    source = staging(
        item=[{"descricao": None}, {"descricao": ""}], entrega=[{"fl_canhoto": None}]
    )
    checks = required_value_checks(spark, source)
    assert to_sorted_rows(checks.filter("violations > 0")) == [
        ("entrega.fl_canhoto", 1),
        ("item.descricao", 1),
    ]


def find_duplicate_groups_brute_force(source):
    def get_street_key(address):
        normalized = re.sub(" +", " ", address["logradouro"].lower().strip(" "))
        is_complete = normalized and address["numero"] is not None
        return is_complete and (address["municipio_id"], address["numero"], normalized)

    def is_match(a, b):
        same_tax_id = a["cnpj_local"] and a["cnpj_local"] == b["cnpj_local"]
        return (
            a is b
            or same_tax_id
            or (get_street_key(a) and get_street_key(a) == get_street_key(b))
        )

    addresses = run_sql("FROM endereco WHERE tipo = 'ENTREGA'", source).to_pylist()
    pairs = combinations_with_replacement(addresses, 2)
    group_by_id = find_connected_components(
        (a["id"], b["id"]) for a, b in pairs if is_match(a, b)
    )
    sizes = Counter(group_by_id.values())
    return sort_rows(
        (address_id, group, sizes[group], address_id != group)
        for address_id, group in group_by_id.items()
    )


def test_duplicate_addresses_match_brute_force(spark, sample_data, empty):
    for source in (sample_data("sf0.01"), empty):
        result = to_sorted_rows(duplicate_address_groups(spark, source))
        assert result == find_duplicate_groups_brute_force(source)


def test_messy_duplicate_addresses_match_brute_force_without_broadcasts(
    spark, messy, without_broadcasts
):
    assert to_sorted_rows(
        duplicate_address_groups(spark, messy)
    ) == find_duplicate_groups_brute_force(messy)


def test_address_matching_is_transitive_across_alternating_keys(spark, staging):
    addresses = [
        {
            "tipo": "ENTREGA",
            "cnpj_local": str(i // 2),
            "numero": str((i + 1) // 2),
            "logradouro": "Rua São João" if i % 2 else " RUA  SÃO JOÃO",
        }
        for i in range(40)
    ]
    groups = duplicate_address_groups(spark, staging(endereco=addresses))
    assert to_sorted_rows(groups.select("group_id", "group_size").distinct()) == [
        (1, 40)
    ]
