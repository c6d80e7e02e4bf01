"""Tests that each data quality check detects its seeded fault without false positives."""

from pyspark.sql import DataFrame

from cargolake.quality import audits, declared, integrity, orders, staging_checks
from cargolake.quality.gold_checks import gold_checks_keys
from cargolake.quality.overview import table_census
from tests.support.compare import assert_rows


def collect_by_check(report: DataFrame, column: str = "violations") -> dict:
    return dict(report.select(report.columns[0], column).collect())


def test_detects_format_range_and_domain_violations(spark, staging):
    valid_org = {"cnpj": "0" * 14, "otif_contratual": 1, "tipo_parceria": "BASE"}
    source = staging(
        organizacao=[valid_org, {"cnpj": "0" * 14 + "\n", "otif_contratual": "1.01"}],
        endereco=[{"cep": "01234567"}, {"cep": "01234-567"}, {}],
        item=[{"peso_kg": "0.001"}, {"altura_cm": 0}, {}],
        pedido=[{"origem": "API"}, {"origem": "api", "tipo_destino": "LOJA "}],
        movimento_estoque=[{"tipo": "SAIDA"}, {}],
        lancamento=[
            {"tipo": tipo, "categoria": "?"}
            for tipo in ("CUSTO", "FRETE", "ARMAZENAGEM")
        ],
    )
    assert (
        list(collect_by_check(integrity.validity_checks(spark, source)).values())
        == [1] * 11
    )


def test_detects_duplicate_business_keys(spark, staging):
    tables_with_duplicates = (
        "organizacao",
        "item",
        "pedido_item",
        "pedido_fase",
        "estoque_snapshot",
    )
    source = staging(
        **dict.fromkeys(tables_with_duplicates, [{}, {}]),
        endereco=[{"tipo": "ENTREGA"}, {"tipo": "SEDE"}] * 2,
        lancamento=[{"tipo": tipo} for tipo in ("FRETE", "ARMAZENAGEM", "CUSTO")] * 2,
    )
    assert_rows(
        integrity.uniqueness_checks(spark, source).drop("check_name"), *[(2, 1, 1)] * 9
    )


def test_detects_orphans_for_every_foreign_key(spark, staging):
    def make_orphan_keys(*columns):
        return dict.fromkeys(columns, 99)

    order = make_orphan_keys(
        "organizacao_id", "endereco_entrega_id", "fase_id", "modalidade_id"
    )
    source = staging(
        cadastro=[
            {"tabela": "galpao", **make_orphan_keys("organizacao_id", "endereco_id")},
            {"tabela": "municipio", "uf": "?", "regiao_id": 1},
            {"tabela": "meta_frete", "regiao_id": 1},
            {"tabela": "sla_transporte", "uf": "?"},
            {"tabela": "galpao", "organizacao_id": 1},
        ],
        organizacao=[
            {"tipo_parceria": "CLIENTE", "tarifas_frete": [{"uf": "?", "modal": "?"}]}
        ],
        endereco=[make_orphan_keys("organizacao_id", "municipio_id")],
        item=[{"organizacao_id": 98, "lotes": [{"codigo": "L1"}]}],
        pedido=[{**order, "minutas": [{"transportador": "?"}, {"numero": 1}, None]}],
        pedido_item=[make_orphan_keys("ss", "item_id")],
        pedido_fase=[make_orphan_keys("ss", "fase_id")],
        entrega=[make_orphan_keys("ss", "motivo_atraso_id")],
        agendamento=[
            {
                **make_orphan_keys("organizacao_id", "galpao_id"),
                "recebimentos": [{"cod_item": "x"}],
            }
        ],
        movimento_estoque=[
            {
                **make_orphan_keys("ss", "item_id", "galpao_id", "agendamento_id"),
                "lote": "L1",
            }
        ],
        estoque_snapshot=[make_orphan_keys("item_id", "galpao_id")],
        lancamento=[make_orphan_keys("ss", "organizacao_id")],
    )
    assert (
        list(collect_by_check(integrity.orphan_checks(spark, source)).values())
        == [1] * 13
    )
    assert (
        list(
            collect_by_check(declared.declared_reference_audit(spark, source)).values()
        )
        == [1] * 23
    )


def test_duplicate_parent_keys_do_not_cause_join_fan_out(spark, staging):
    source = staging(
        item=[{"lotes": [{"codigo": "L1"}] * 2}],
        movimento_estoque=[{"lote": lot} for lot in ("L1", "l1", "l1", "L2", None)],
    )
    audit = declared.declared_reference_audit(spark, source)
    assert_rows(
        audit.filter("check_name LIKE '%.lote'"), ("movimento_estoque.lote", 4, 3, 2)
    )


def test_detects_declared_domain_and_key_violations(spark, staging):
    effective_from = {"vigencia_inicio": "2024-01-01"}
    reference_rows = [
        {"tabela": "meta_frete", "codigo": "LOJA", "regiao_id": 1},
        {"tabela": "fase", "ordem": 1},
        {"tabela": "municipio", "nome": "A", "uf": "XA"},
        {"tabela": "municipio", "nome": "A"},
        {"tabela": "parametro", **effective_from},
        {"tabela": "regiao", "nome": "A"},
    ]
    warehouses = [
        {"tabela": "galpao", "codigo": code, "endereco_id": 1} for code in "xy"
    ]
    source = staging(
        cadastro=[
            *reference_rows,
            *reference_rows,
            *warehouses,
            {"tabela": "meta_frete"},
        ],
        organizacao=[
            {"porte": "micro", "tarifas_armazenagem": [effective_from, effective_from]},
            {},
        ],
        endereco=[{}, {"tipo": "SEDE"}],
        item=[{"lotes": [{"codigo": "L1"}] * 2}, {"lotes": [{"codigo": "L1"}, None]}],
        pedido=[{"minutas": [{"numero": 1}] * 2, "ocorrencias": [{"tipo": "?"}]}],
    )
    assert (
        list(
            collect_by_check(declared.declared_domain_key_audit(spark, source)).values()
        )
        == [1] * 14
    )


def test_detects_incomplete_deliveries_and_invalid_dates(spark, staging):
    deadline = {"prazo_inicial_cliente": "2024-05-05"}
    delay_reason = {"motivo_atraso_id": 1}
    source = staging(
        entrega=[
            {"dt_entrega": "2027-12-31 23:59"},
            {**deadline, "dt_entrega": "2024-05-06"},
            {**deadline, **delay_reason, "dt_entrega": "2024-05-05 23:59"},
            {**deadline, "dt_entrega": "2028-01-01"},
            {**delay_reason, "dt_entrega": "2028-01-01 12:00"},
            delay_reason,
        ]
    )
    assert (
        list(
            collect_by_check(
                orders.delivery_completeness_checks(spark, source)
            ).values()
        )
        == [1] * 4
    )
    assert_rows(orders.impossible_delivery_dates(spark, source), ("2028-01-01", 2, 40))
    table_stats = table_census(spark, source).filter("NOT is_empty")
    assert_rows(table_stats, ("entrega", 6, False, "2024-05-05", "2028-01-01"))


def test_detects_order_flow_violations(spark, staging):
    reference_codes = [
        ("modalidade", "RETIRA"),
        ("modalidade", "AEREO"),
        ("fase", "EC"),
    ]
    source = staging(
        cadastro=[{"tabela": table, "codigo": code} for table, code in reference_codes],
        pedido=[
            {
                "modalidade_id": 1,
                "minutas": [{"numero": 1}, {"numero": 2}],
                "notas": [None],
            },
            {"modalidade_id": 2, "notas": [{"numero": 1}]},
            {"fase_id": 3},
        ],
        entrega=[{}, {}, {"ss": 99}],
    )
    assert collect_by_check(orders.order_flow_checks(spark, source)) == {
        "finished_without_delivery": 1,
        "delivery_without_note": 2,
        "shipped_without_manifest": 1,
        "pickup_on_manifest": 2,
    }


def test_detects_invalid_timelines(spark, staging):
    entry_days_by_order = {1: (3, 2, 1), 2: (2, 1, 3), 3: (1, 1, 1)}
    source = staging(
        cadastro=[
            {"tabela": "fase", "codigo": code, "ordem": n}
            for n, code in enumerate("ABC")
        ],
        pedido_fase=[
            {"ss": ss, "fase_id": phase, "dt_entrada": f"2024-01-0{day}"}
            for ss, days in entry_days_by_order.items()
            for phase, day in enumerate(days, start=1)
        ],
        entrega=[{"dt_entrega": "1899-12-30"}, {"dt_entrega": "2024-01-05"}],
    )
    violations = orders.phase_order_violations(spark, source)
    assert_rows(violations, ("B", 2, 2, 1, 1), ("C", 1, 1, 1, 0), (None, 3, 2, 1, 1))
    findings = collect_by_check(
        audits.audit_orders_deliveries(spark, source), "measure"
    )
    assert findings == {"PED-01": 1, "PED-02": 2, "PED-03": 1}


def test_stock_finance_and_master_data_findings(spark, staging):
    lots = [{"dt_validade": day} for day in ("2040-01-01", "2040-01-02", "2026-08-31")]
    source = staging(
        item=[{"lotes": lots, "valor_unitario": 0}, {"lotes": lots}],
        estoque_snapshot=[{}],
        movimento_estoque=[{"quantidade": -1}, {"item_id": 2, "quantidade": 0}],
        lancamento=[
            *({"tipo": "FRETE", "valor": amount} for amount in ("0.05", "0.06")),
            {"tipo": "CUSTO", "categoria": "COLETA", "competencia": "2018-12-01"},
        ],
    )
    findings = collect_by_check(audits.audit_stock_finance(spark, source), "measure")
    assert [findings[code] for code in sorted(findings)] == [2, 1, 1, 1, 3, 1]
    findings = collect_by_check(audits.audit_master_data(spark, source), "measure")
    assert findings == {"CAD-01": 0, "CAD-02": 1, "CAD-03": 15}


def test_reports_volume_flow_and_unresolved_key_metrics(spark, staging):
    source = staging(
        cadastro=[{"tabela": "fase", "codigo": "EA"}],
        organizacao=[{"tipo_parceria": "CLIENTE"}],
        item=[{}],
        pedido=[{"organizacao_id": n} for n in range(1, 8)]
        + [{"dt_solicitacao": "2024-09-01"}],
        pedido_item=[{"ss": ss} for ss in (1, 1, 1, 2, 99, 99)],
        pedido_fase=[{"ss": ss} for ss in (1, 1, 99)],
    )
    volume = collect_by_check(
        staging_checks.staging_checks_volume(spark, source).dropna(), "observed"
    )
    assert volume == {
        "orders_per_month_2024": 4,
        "lines_per_order": 2,
        "total_lines": 6,
        "top5_client_share": 0.75,
    }
    assert collect_by_check(
        staging_checks.staging_checks_flow(spark, source).dropna(), "observed"
    ) == {
        "phase_ea": 0.25,
        "phase_dc": 0,
        "phase_ex": 0,
        "item_without_value": 1,
        "order_without_lines": 0.75,
    }
    unresolved = gold_checks_keys(spark, source).filter("unresolved > 0")
    assert_rows(unresolved, ("ft_tracking.sk_cliente", 4, 1, 0.75, False))
