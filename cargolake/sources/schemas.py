"""Schema definitions for the twelve staging tables."""

from functools import cache

from pyspark.sql.types import StructType

# Column names and types of the operational database, as exported to staging.
STAGING_DDL = {
    "cadastro": """
        id bigint NOT NULL, tabela string NOT NULL, codigo string NOT NULL, nome string, uf string,
        regiao_id bigint, regiao_geografica string, ordem int, fl_esporadica boolean,
        horas_uteis_meta int, horas_uteis_limite int, valor decimal(12,4), vigencia_inicio date,
        organizacao_id bigint, endereco_id bigint,
        inventarios array<struct<
            numero bigint, dt_inicio timestamp_ntz, dt_termino timestamp_ntz, status string>>
    """,
    "organizacao": """
        id bigint NOT NULL, sigla string NOT NULL, razao_social string NOT NULL,
        nome_fantasia string NOT NULL, cnpj string NOT NULL, tipo_parceria string NOT NULL,
        porte string, segmento string, fl_entrega_agendada boolean, otif_contratual decimal(4,2),
        dt_inicio_contrato date NOT NULL, dt_cancelamento date, ativo boolean NOT NULL,
        dias_pre_corte int,
        tarifas_armazenagem array<struct<
            vigencia_inicio date, valor_m3 decimal(10,2), aliquota_ad_valorem decimal(7,5),
            valor_minimo_mensal decimal(12,2)>>,
        tarifas_frete array<struct<
            modal string, uf string, faixa_peso_min decimal(10,2), faixa_peso_max decimal(10,2),
            preco_teorico decimal(12,2), vigencia_inicio date>>
    """,
    "endereco": """
        id bigint NOT NULL, organizacao_id bigint, tipo string NOT NULL, cnpj_local string,
        nome_local string, logradouro string NOT NULL, numero string, bairro string,
        municipio_id bigint NOT NULL, cep string, ativo boolean NOT NULL
    """,
    "item": """
        id bigint NOT NULL, organizacao_id bigint NOT NULL, cod_item string NOT NULL,
        cod_item_cliente string, descricao string NOT NULL, grupo string, subgrupo string,
        marca string, estrategia string, categoria string, material string, classe_anvisa string,
        altura_cm decimal(8,2), largura_cm decimal(8,2), comprimento_cm decimal(8,2),
        peso_kg decimal(10,3), multiplo_saida int, pcs_pallet int, valor_unitario decimal(12,2),
        url_foto string, ativo boolean NOT NULL,
        lotes array<struct<codigo string, dt_validade date>>
    """,
    "pedido": """
        ss bigint NOT NULL, organizacao_id bigint NOT NULL, origem string NOT NULL,
        endereco_entrega_id bigint, cidade string, uf string, cep string, modalidade_id bigint,
        tipo_destino string, fl_impreterivel boolean NOT NULL,
        fl_entrega_agendada boolean NOT NULL, valor_orcamento decimal(14,2),
        dt_solicitacao timestamp_ntz NOT NULL, fase_id bigint NOT NULL,
        notas array<struct<numero bigint, dt_emissao timestamp_ntz, valor decimal(14,2)>>,
        minutas array<struct<numero bigint, transportador string, tipo_veiculo string>>,
        ocorrencias array<struct<dt timestamp_ntz, tipo string, descricao string>>,
        _carregado_em timestamp_ntz NOT NULL
    """,
    "pedido_item": """
        id bigint NOT NULL, ss bigint NOT NULL, item_id bigint NOT NULL, descricao_item string,
        quantidade int NOT NULL, valor_unitario decimal(12,2), valor_total decimal(14,2),
        _carregado_em timestamp_ntz NOT NULL
    """,
    "pedido_fase": """
        id bigint NOT NULL, ss bigint NOT NULL, fase_id bigint NOT NULL,
        dt_entrada timestamp_ntz NOT NULL, dt_saida timestamp_ntz, usuario_id bigint,
        _carregado_em timestamp_ntz NOT NULL
    """,
    "entrega": """
        ss bigint NOT NULL, prazo_inicial_cliente date, prazo_interno date, dt_real_prevista date,
        dt_agendamento date, dt_entrega timestamp_ntz, recebedor string,
        fl_canhoto boolean NOT NULL, motivo_atraso_id bigint, _carregado_em timestamp_ntz NOT NULL
    """,
    "agendamento": """
        id bigint NOT NULL, organizacao_id bigint NOT NULL, galpao_id bigint, fornecedor string,
        tipo_veiculo string, dt_cadastro timestamp_ntz NOT NULL,
        dt_prevista_chegada timestamp_ntz, dt_chegada timestamp_ntz,
        dt_cancelamento timestamp_ntz, peso_geral decimal(12,3), peso_cubado decimal(12,3),
        qtde_volumes int, m3 decimal(12,3), nfs string, fl_agendamento_web boolean NOT NULL,
        status string, ocorrencias array<struct<dt timestamp_ntz, descricao string>>,
        recebimentos array<struct<
            ordem bigint, cod_item string, quantidade int, dt_transporte date,
            dt_recebimento date, dt_subida_cota date>>,
        _carregado_em timestamp_ntz NOT NULL
    """,
    "movimento_estoque": """
        id bigint NOT NULL, item_id bigint NOT NULL, lote string, posicao_id bigint,
        galpao_id bigint NOT NULL, tipo string NOT NULL, quantidade int NOT NULL,
        dt_movimento timestamp_ntz NOT NULL, ss bigint, agendamento_id bigint,
        _carregado_em timestamp_ntz NOT NULL
    """,
    "estoque_snapshot": """
        id bigint NOT NULL, dt_foto date NOT NULL, item_id bigint NOT NULL,
        galpao_id bigint NOT NULL, qtde_saldo int NOT NULL, m3_ocupado decimal(12,4) NOT NULL,
        valor_material decimal(14,2) NOT NULL, valor_danificado decimal(14,2) NOT NULL,
        dias_sem_movimento int, _carregado_em timestamp_ntz NOT NULL
    """,
    "lancamento": """
        id bigint NOT NULL, tipo string NOT NULL, organizacao_id bigint NOT NULL, ss bigint,
        valor decimal(14,2) NOT NULL, competencia date NOT NULL, dt_lancamento date NOT NULL,
        valor_frete decimal(14,2), peso_faturado decimal(12,3), fl_dev_reentrega boolean,
        m3_medio decimal(12,3), valor_material_medio decimal(16,2), categoria string,
        _carregado_em timestamp_ntz NOT NULL
    """,
}

STAGING_TABLES = tuple(STAGING_DDL)

# Tables delivered as nightly incremental loads; the rest are delivered as full snapshots.
LOADED_TABLES = tuple(
    name for name, ddl in STAGING_DDL.items() if "_carregado_em" in ddl
)


@cache
def staging_schema(table: str) -> StructType:
    """Return a staging table's declared schema, or an empty schema if it is undeclared."""
    return (
        StructType.fromDDL(STAGING_DDL[table]) if table in STAGING_DDL else StructType()
    )
