"""Generate a small synthetic staging dataset with frequent data quality issues.

Every optional column, array, element and field is sometimes null. Foreign keys are orphaned or
reference the wrong record type, codes are duplicated, and values hit every rule's boundaries. Keys
are skewed: a third of each table's rows share one client, order or item.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

from cargolake.sources.schemas import STAGING_TABLES, staging_schema
from tests.support.staging import write_staging

PHASES = ["EA", "PC", "DC", "EX", "ME", "EC", "ME", "EC", "CE"]
MODES = ["RETIRA", "RODO_FRAC", "RODO_LOT", "AEREO", "FLUVIAL"]
STATES = ["XA", "XB", "XC", "xa"]
DESTINATIONS = ["LOJA", "BASE", "DISTRIBUIDOR", "REPS", "loja"]
VEHICLES = ["VUC", "vuc", "TOCO", "", " VUC", "ÔNIBUS"]
TEXTS = [
    "Água, sal",
    'O "Rei"',
    " Lua ",
    "",
    "a\nb",
    "c\r\nd",
    "007",
    "\\N",
    "ｚ",
    "😀",
    "Zé\\",
]
SENTINEL_DATES = ["0001-01-05", "1500-07-10", "1899-12-30", "2055-08-11", "9998-12-31"]
EDGE_CASE_DATES = [
    "2018-12-31",
    "2019-01-01",
    "2027-12-31",
    "2028-01-01",
    *SENTINEL_DATES,
]
START_DATES = ["2020-01-01", "2022-03-01", "2022-03-01", "2024-08-01", "2031-01-01"]
DOCK_DELAYS = range(-99, 400)
PARAMETERS = ["taxa_imposto_faturamento", "custo_m3_galpao", "aging_3_6m", "aging_12m"]

CLIENTS = 14
ADDRESSES = 150
ITEMS = 40
ORDERS = 700


class _MessyDataGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.ids: dict[str, list[int]] = {}
        self.requested = {order_id: self.moment() for order_id in range(1, ORDERS + 20)}

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def hot(self, num_keys: int) -> int:
        """Return hot key 1 a third of the time, otherwise a random key that may be orphaned."""
        return 1 if self.chance(1 / 3) else self.random.randint(1, num_keys + 2)

    def code_id(self, lookup: str) -> int:
        return (
            self.pick(self.ids[lookup])
            if self.chance(0.9)
            else self.random.randint(1, 130)
        )

    def amount(self, high: int, scale: int, low: int = 0) -> str:
        return f"{self.random.uniform(low, high):.{scale}f}"

    def moment(self) -> datetime:
        if self.chance(0.04):
            time_of_day = self.pick(["00:00", "23:59:59.999999"])
            return datetime.fromisoformat(f"{self.pick(EDGE_CASE_DATES)} {time_of_day}")
        return datetime(2020, 1, 1) + timedelta(
            seconds=self.random.uniform(0, 2445 * 86400)
        )

    def near(self, timestamp: datetime, max_hours: int, earliest: int = -3) -> datetime:
        return timestamp + timedelta(hours=self.random.randint(earliest, max_hours))

    def entries(self, max_count: int, factory) -> list:
        rows = [
            self.with_gaps(factory(), set())
            for _ in range(self.random.randint(0, max_count))
        ]
        duplicates = rows[:1] if self.chance(0.2) else []
        return [None if self.chance(0.15) else entry for entry in rows + duplicates]

    def with_gaps(self, row: dict, required: set[str]) -> dict:
        return {
            k: None if k not in required and self.chance(0.1) else v
            for k, v in row.items()
        }

    def cadastro(self) -> list[dict]:
        lookup_codes = {
            "regiao": [f"R{index}" for index in range(8)],
            "fase": PHASES,
            "modalidade": MODES,
            "uf": ["XA", "XB", "XA"],
            "municipio": ["M"] * 20,
            "transportador": ["T1", "T2"],
            "motivo_atraso": ["A", "B", "C"],
            "galpao": ["G"] * 6,
            "meta_frete": DESTINATIONS * 6,
            "sla_transporte": MODES * 4,
            "parametro": PARAMETERS * 4,
        }
        entries = [
            (lookup, code) for lookup, codes in lookup_codes.items() for code in codes
        ]
        self.random.shuffle(entries)
        for row_id, (lookup, _) in enumerate(entries, start=1):
            self.ids.setdefault(lookup, []).append(row_id)
        return [
            {
                "tabela": lookup,
                "codigo": code,
                "nome": self.pick(TEXTS),
                "uf": self.pick(STATES),
                "regiao_id": self.code_id("regiao"),
                "regiao_geografica": self.pick(TEXTS),
                "ordem": PHASES.index(code) // 2 if lookup == "fase" else 1,
                "fl_esporadica": self.chance(0.5),
                "horas_uteis_meta": self.random.randint(0, 9),
                "horas_uteis_limite": self.random.randint(5, 15),
                "valor": self.amount(9, 4) if self.chance(0.9) else 0,
                "vigencia_inicio": self.pick(START_DATES),
                "organizacao_id": self.hot(CLIENTS),
                "endereco_id": self.hot(ADDRESSES),
                "inventarios": self.entries(5, self.stock_take),
            }
            for lookup, code in entries
        ]

    def stock_take(self) -> dict:
        start = self.moment()
        status = self.pick(["CONCLUIDO", "EM_ANDAMENTO", "concluido"])
        end = self.near(start, 90)
        return {"numero": 7, "dt_inicio": start, "dt_termino": end, "status": status}

    def organizacao(self) -> list[dict]:
        def make_storage_tariff() -> dict:
            return {
                "vigencia_inicio": self.pick(START_DATES),
                "valor_m3": self.amount(40, 2),
                "aliquota_ad_valorem": self.amount(1, 5),
                "valor_minimo_mensal": self.amount(900, 2),
            }

        def make_freight_tariff() -> dict:
            return {
                "modal": self.pick(MODES[1:4]),
                "uf": self.pick(STATES[:2]),
                "faixa_peso_min": self.pick([0, 30]),
                "faixa_peso_max": self.pick([0, 100, 99999]),
                "preco_teorico": self.amount(9, 2),
                "vigencia_inicio": self.pick(START_DATES),
            }

        return [
            {
                "sigla": f"S{index}",
                "razao_social": self.pick(TEXTS),
                "nome_fantasia": self.pick(TEXTS),
                "cnpj": self.pick(["0" * 14, "0" * 14 + "\n", "٠" * 14, "12.345"]),
                "tipo_parceria": self.pick(
                    ["CLIENTE"] * 5 + ["BASE", "BASE", "MATRIZ", "cliente"]
                ),
                "porte": self.pick(["MICRO", "MEDIA", "MEGA", "mega", ""]),
                "segmento": self.pick(TEXTS),
                "fl_entrega_agendada": self.chance(0.5),
                "otif_contratual": self.pick(["0.5", "0.6", "1", "0", "95", "-0.1"]),
                "dt_inicio_contrato": self.moment(),
                "dt_cancelamento": self.moment(),
                "dias_pre_corte": self.random.randint(0, 3),
                "tarifas_armazenagem": self.entries(5, make_storage_tariff),
                "tarifas_frete": self.entries(40, make_freight_tariff),
            }
            for index in range(CLIENTS)
        ]

    def endereco(self) -> list[dict]:
        return [
            {
                "tipo": self.pick(["ENTREGA"] * 4 + ["SEDE"]),
                "cnpj_local": (
                    str(self.random.randint(1, 250)) if self.chance(0.8) else ""
                ),
                "logradouro": self.pick(
                    ["Rua É", "rua  é ", "RUA E", "  ", "Rua\tÉ", "Av. B"]
                ),
                "numero": self.pick(["1", "1 ", ""]),
                "municipio_id": self.code_id("municipio"),
                "cep": self.pick(["01234567", "1234567", "01234-567"]),
            }
            for _ in range(ADDRESSES)
        ]

    def item(self) -> list[dict]:
        dates = [
            "2026-08-31",
            "2026-09-01",
            "2026-10-01",
            "2026-10-02",
            "2026-11-30",
            "2026-12-01",
        ]
        dates += ["2040-01-01", "2040-01-02", "2021-05-05"]
        return [
            {
                "organizacao_id": self.hot(CLIENTS),
                "cod_item": self.pick("ABCDa"),
                "marca": self.pick(TEXTS),
                "altura_cm": self.amount(90, 2, low=-5),
                "largura_cm": self.amount(90, 2),
                "comprimento_cm": self.pick([0, "33.33", "0.05", "120"]),
                "peso_kg": self.amount(30, 3, low=-1),
                "valor_unitario": self.pick([0, self.amount(500, 2)]),
                "lotes": self.entries(
                    4, lambda: {"codigo": "L", "dt_validade": self.pick(dates)}
                ),
            }
            for _ in range(ITEMS)
        ]

    def pedido(self) -> list[dict]:
        def make_manifest() -> dict:
            carrier = self.pick(["T1", "T2", "t0"])
            return {"transportador": carrier, "tipo_veiculo": self.pick(VEHICLES)}

        incident_types = ["OCORRENCIA", "DEVOLUCAO", "REENTREGA", "AVARIA"]
        return [
            {
                "organizacao_id": self.hot(CLIENTS),
                "origem": self.pick(["API", "WEB", "GRADE", "api"]),
                "endereco_entrega_id": self.hot(ADDRESSES),
                "cidade": self.pick(TEXTS),
                "uf": self.pick([*STATES, "XZ"]),
                "modalidade_id": self.code_id("modalidade"),
                "tipo_destino": self.pick(DESTINATIONS),
                "valor_orcamento": self.amount(9000, 2),
                "dt_solicitacao": self.requested[order_id],
                "fase_id": self.code_id("fase"),
                "notas": self.entries(2, lambda: {"numero": 1}),
                "minutas": self.entries(3, make_manifest),
                "ocorrencias": self.entries(
                    3, lambda: {"tipo": self.pick(incident_types)}
                ),
                "_carregado_em": self.near(self.requested[order_id], 900),
            }
            for order_id in range(1, ORDERS + 1)
        ]

    def pedido_item(self) -> list[dict]:
        return [
            {
                "ss": order_id,
                "item_id": self.hot(ITEMS),
                "quantidade": self.random.randint(-1, 9),
                "valor_total": self.amount(900, 2),
                "_carregado_em": self.near(self.requested[order_id], 900),
            }
            for order_id in (self.hot(ORDERS) for _ in range(3 * ORDERS))
        ]

    def pedido_fase(self) -> list[dict]:
        rows = []
        for order_id in (self.hot(ORDERS) for _ in range(4 * ORDERS)):
            start = self.near(self.requested[order_id], 2, earliest=0)
            rows.append(
                {
                    "id": self.random.randint(1, 3),
                    "ss": order_id,
                    "fase_id": self.code_id("fase"),
                    "dt_entrada": start if self.chance(0.97) else self.moment(),
                    "dt_saida": self.near(start, 20)
                    + timedelta(microseconds=self.pick([0, 1])),
                    "usuario_id": self.random.randint(1, 3),
                    "_carregado_em": self.requested[order_id]
                    + timedelta(days=self.pick([1, 1, 200])),
                }
            )
        return rows

    def entrega(self) -> list[dict]:
        return [
            {
                "ss": order_id,
                "prazo_inicial_cliente": self.near(requested_at, 120),
                "prazo_interno": self.near(requested_at, 99),
                "dt_entrega": (
                    self.near(requested_at, 99) if self.chance(0.7) else self.moment()
                ),
                "motivo_atraso_id": self.pick([None, self.code_id("motivo_atraso")]),
                "_carregado_em": self.near(requested_at, 2000),
            }
            for order_id, requested_at in self.requested.items()
            if order_id == 1 or self.chance(0.9)
        ]

    def agendamento(self) -> list[dict]:
        def make_receipt_line() -> dict:
            shipped_at = self.moment()
            return {
                "ordem": self.random.randint(1, 50),
                "cod_item": self.pick("ABCDaZ"),
                "quantidade": self.random.randint(0, 99),
                "dt_transporte": shipped_at,
                "dt_recebimento": self.near(shipped_at, 99, earliest=-50),
                "dt_subida_cota": self.near(shipped_at, 200),
            }

        return [
            {
                "organizacao_id": self.hot(CLIENTS),
                "galpao_id": self.code_id("galpao"),
                "fornecedor": self.pick(TEXTS) + self.pick(["", "", str(due_at.year)]),
                "tipo_veiculo": self.pick([*VEHICLES, "CARRETA"]),
                "dt_cadastro": due_at,
                "dt_prevista_chegada": due_at,
                "dt_chegada": self.pick(
                    [None, due_at + timedelta(seconds=self.pick(DOCK_DELAYS))]
                ),
                "dt_cancelamento": self.pick([None, due_at]),
                "m3": self.amount(50, 3),
                "status": self.pick(["CONCLUIDO", "CANCELADO", "NO_SHOW", "no_show"]),
                "ocorrencias": self.entries(2, lambda: {"descricao": "x"}),
                "recebimentos": self.entries(6, make_receipt_line),
                "_carregado_em": due_at,
            }
            for due_at in (self.moment() for _ in range(200))
        ]

    def movimento_estoque(self) -> list[dict]:
        return [
            {
                "item_id": self.hot(ITEMS - 8),
                "posicao_id": self.random.randint(1, 900),
                "galpao_id": self.pick(self.ids["galpao"][1:]),
                "tipo": self.pick(["SAIDA", "SAIDA", "ENTRADA", "AJUSTE", "saida"]),
                "quantidade": self.pick([-1, 0, 0, 1]),
                "dt_movimento": moved_at,
                "ss": self.hot(ORDERS),
                "_carregado_em": self.near(moved_at, 70),
            }
            for moved_at in (self.moment() for _ in range(600))
        ]

    def estoque_snapshot(self) -> list[dict]:
        dates = [
            "2018-12-31",
            "2024-07-31",
            "2024-08-01",
            "2024-08-31",
            "2025-01-31",
            "2026-09-01",
        ]
        return [
            {
                "dt_foto": snapshot_date,
                "item_id": item_id,
                "galpao_id": warehouse_id,
                "qtde_saldo": self.pick([0, 0, 0, 1, 25, -25, 75]),
                "m3_ocupado": self.amount(30, 4),
                "valor_material": self.amount(900, 2),
                "valor_danificado": self.pick([0, 0, "0.01", "-3"]),
                "dias_sem_movimento": self.pick([-1, 0, 89, 90, 180, 359, 360, 999]),
            }
            for snapshot_date in dates
            for item_id in range(1, ITEMS + 3)
            for warehouse_id in self.ids["galpao"][:3]
            if self.chance(0.4)
        ]

    def lancamento(self) -> list[dict]:
        categories = [
            "CUSTO_FRETE",
            "CUSTO_FRETE",
            "DEV_REENTREGA",
            "DEV_REENTREGA",
            "COLETA",
            "",
        ]
        return [
            {
                "tipo": self.pick(
                    ["FRETE", "FRETE", "CUSTO", "CUSTO", "ARMAZENAGEM", "frete"]
                ),
                "organizacao_id": self.hot(CLIENTS),
                "ss": self.hot(ORDERS),
                "valor": self.pick(
                    ["0.05", "0.06", 0, "-7.5", *[self.amount(1500, 2)] * 6]
                ),
                "competencia": self.moment().replace(day=1),
                "dt_lancamento": self.moment(),
                "valor_frete": self.amount(900, 2),
                "peso_faturado": self.pick(
                    [-1, 0, "29.999", 30, 100, 300, 1000, "45.678"]
                ),
                "fl_dev_reentrega": self.chance(0.2),
                "m3_medio": self.amount(30, 3),
                "valor_material_medio": self.amount(900, 2),
                "categoria": self.pick(categories),
                "_carregado_em": self.moment(),
            }
            for _ in range(3 * ORDERS)
        ]


def write_messy_staging(output_dir: Path, seed: int) -> str:
    """Write all twelve staging tables. The rows are deterministic for a given seed."""
    generator, tables = _MessyDataGenerator(seed), {}
    for name in STAGING_TABLES:
        required = {field.name for field in staging_schema(name) if not field.nullable}
        tables[name] = [
            generator.with_gaps(row, required) for row in getattr(generator, name)()
        ]
    tables["pedido_fase"] += tables["pedido_fase"][::7]
    return write_staging(output_dir, **tables)
