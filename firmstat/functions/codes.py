"""Code tables of the company register.

Labels stay in Portuguese because they are part of the published output.
"""

from __future__ import annotations

# Registration status codes and their labels; other codes pass through unchanged.
STATUS_LABELS = {
    "01": "Nula",
    "02": "Ativa",
    "03": "Suspensa",
    "04": "Inapta",
    "08": "Baixada",
}

ACTIVE = "Ativa"
CLOSED = "Baixada"
OTHER_BUCKET = "Outras"

# Company size codes and their labels; NULL or '' read as "Não informado".
SIZE_LABELS = {
    "00": "Não informado",
    "01": "Microempresa",
    "03": "Empresa de pequeno porte",
    "05": "Demais",
}
SIZE_BLANK = "Não informado"

# Economic sector by two-character activity division, compared as text, bounds inclusive.
SECTOR_RANGES = [
    ("01", "03", "Agropecuária"),
    ("05", "09", "Indústrias extrativas"),
    ("10", "33", "Indústria de transformação"),
    ("35", "35", "Eletricidade e gás"),
    ("36", "39", "Água, esgoto e resíduos"),
    ("41", "43", "Construção"),
    ("45", "47", "Comércio"),
    ("49", "53", "Transporte e correio"),
    ("55", "56", "Alojamento e alimentação"),
    ("58", "63", "Informação e comunicação"),
    ("64", "66", "Atividades financeiras"),
    ("68", "68", "Atividades imobiliárias"),
    ("69", "75", "Serviços profissionais e técnicos"),
    ("77", "82", "Serviços administrativos"),
    ("84", "84", "Administração pública"),
    ("85", "85", "Educação"),
    ("86", "88", "Saúde e assistência social"),
    ("90", "93", "Artes e recreação"),
    ("94", "96", "Outros serviços"),
    ("97", "97", "Serviços domésticos"),
    ("99", "99", "Organismos internacionais"),
]
SECTOR_FALLBACK = "Não classificado"
