"""Layout of the work-order lake and the business domains.

Paths are relative to the project root as stored in the lake tables; they
are defaults of the jobs, and every job accepts its own value instead.
"""

from __future__ import annotations

LANDING_PREFIX = "datalake/00_landing/"
SILVER_PREFIX = "datalake/02_silver/"
GOLD_PREFIX = "datalake/03_gold/"

FORM_SHEET = "OSM"
CLASSIFIED_PATH = (
    "quality/AB02/manual-20220105_101500_000000/classificacao_setor_os_2022.xlsx"
)
CLASSIFIED_SHEET = "OS_2022"
LEGACY_PATH = "datalake/01_bronze_raw/A-OS_2022.xlsx"
LEGACY_SHEET = "Planilha1"

# Header of the extracted candidate table, in column order.
CANDIDATE_HEADER = (
    "mês", "formulário", "prestador solicitado", "tipo", "número de controle",
    "descrição do defeito", "área/equipamento", "local",
    "descrição do serviço realizado", "peças e equipamentos necessários",
    "qtd", "valor unit", "valor total",
)
# Header of the hand-classified sheet: the candidate header with setor
# added after área/equipamento.
CLASSIFIED_HEADER = (
    "mês", "formulário", "prestador solicitado", "tipo", "número de controle",
    "descrição do defeito", "área/equipamento", "setor", "local",
    "descrição do serviço realizado", "peças e equipamentos necessários",
    "qtd", "valor unit", "valor total",
)

# Fixed header cells of a form (sheet OSM).
FORM_HEADER_CELLS = {
    "prestador": ("A", 19),
    "defeito": ("C", 19),
    "equipamento": ("F", 19),
    "local": ("H", 19),
    "tipo": ("A", 24),
    "controle": ("A", 26),
    "servico": ("A", 31),
}
FORM_CODE_CELL = ("H", 2)
ITEM_FIRST_ROW = 36
ITEM_LAST_ROW = 60
# Item block columns: quantity, part, unit price, total.
ITEM_COLUMNS = {"qtd": "A", "part": "B", "unit": "H", "total": "J"}

# Sectors assigned by hand.
SECTORS = ("empanados", "pão de queijo", "geral")
# Order types seen in the forms.
TYPE_MAINTENANCE = "MANUTENÇÃO"
TYPE_DEVELOPMENT = "DESENVOLVIMENTO"
TYPE_ADAPTATION = "ADEQUAÇÃO"
ORDER_TYPES = (TYPE_MAINTENANCE, TYPE_DEVELOPMENT, TYPE_ADAPTATION)
REPORT_YEAR = 2022

# Documented maintenance cases, in precedence order, and the default class.
CASES = (
    "CALDEIRA_AJUSTE_NR_CONFIRMADO",
    "GONDOLA_REFORMA_CONJUNTO_CONFIRMADO",
    "CARRINHOS_CONGELAMENTO_CONJUNTO_40",
    "PICADOR_QUEIJO_QUEBRA_CONFIRMADA",
)
NO_CASE = "SEM_VINCULO_DOCUMENTADO"
# Assessed intervention natures, in precedence order, and the default class.
NATURES = (
    "CORRETIVA_CONFIRMADA",
    "PREVENTIVA_CONFIRMADA",
    "PREVENTIVA_PROVAVEL_NAO_CONFIRMADA",
)
NOT_ASSESSED = "NAO_AVALIADA"
ALL_SECTORS = "TODOS_OS_SETORES"

# Warehouse column widths, in characters.
TEXT_WIDTHS = {
    "formulario_os": 30,
    "mes": 20,
    "setor": 80,
    "tipo": 80,
    "local": 80,
    "numero_controle": 80,
    "prestador_solicitado": 200,
    "area_equipamento": 200,
    "descricao_defeito": 1000,
    "descricao_servico_realizado": 1000,
    "pecas_equipamentos_necessarios": 1000,
}

PASSED = "APROVADO"
FAILED = "REPROVADO"
