"""Fixed value domains of the fuel registries: states, regions and status sets."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 27 federative units, grouped by region.
REGION_STATES = {
    "Norte": ("AC", "AM", "AP", "PA", "RO", "RR", "TO"),
    "Nordeste": ("AL", "BA", "CE", "MA", "PB", "PE", "PI", "RN", "SE"),
    "Sudeste": ("ES", "MG", "RJ", "SP"),
    "Sul": ("PR", "RS", "SC"),
    "Centro-Oeste": ("DF", "GO", "MS", "MT"),
}

STATE_CODES = tuple(sorted(chain.from_iterable(REGION_STATES.values())))

# Official state names, upper case without accents, as the population report names them.
STATE_NAMES = {
    "AC": "ACRE",
    "AL": "ALAGOAS",
    "AM": "AMAZONAS",
    "AP": "AMAPA",
    "BA": "BAHIA",
    "CE": "CEARA",
    "DF": "DISTRITO FEDERAL",
    "ES": "ESPIRITO SANTO",
    "GO": "GOIAS",
    "MA": "MARANHAO",
    "MG": "MINAS GERAIS",
    "MS": "MATO GROSSO DO SUL",
    "MT": "MATO GROSSO",
    "PA": "PARA",
    "PB": "PARAIBA",
    "PE": "PERNAMBUCO",
    "PI": "PIAUI",
    "PR": "PARANA",
    "RJ": "RIO DE JANEIRO",
    "RN": "RIO GRANDE DO NORTE",
    "RO": "RONDONIA",
    "RR": "RORAIMA",
    "RS": "RIO GRANDE DO SUL",
    "SC": "SANTA CATARINA",
    "SE": "SERGIPE",
    "SP": "SAO PAULO",
    "TO": "TOCANTINS",
}

# Distributor statuses that count as an active authorization (after folding).
ACTIVE_STATUSES = ("AUTORIZADA", "AUTORIZADA POR DECISAO JUDICIAL", "HABILITADA")

# Installation segments that belong to fuel distribution (after folding).
DISTRIBUTION_SEGMENTS = (
    "TERMINAL",
    "BASES DO RAMO DE COMBUSTIVEIS",
    "BASES DO RAMO DE TRR",
    "BASES DO RAMO DE AVIACAO",
    "BASES DO RAMO DE LIQUEFEITOS",
)


def _map_literal(pairs: dict[str, str]) -> Column:
    return F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in pairs.items()))


def region_of(uf: Column) -> Column:
    """Region name of a state code; null for null or unknown codes."""
    pairs = {code: region for region, codes in REGION_STATES.items() for code in codes}
    return F.try_element_at(_map_literal(pairs), uf)


def state_code_of_name(folded_name: Column) -> Column:
    """State code of a folded official state name; null when it names no state."""
    return F.try_element_at(_map_literal({v: k for k, v in STATE_NAMES.items()}), folded_name)


def is_valid_state(uf: Column) -> Column:
    """True for one of the 27 codes; null input gives null."""
    return uf.isin(*STATE_CODES)


def in_set(c: Column, values: tuple[str, ...]) -> Column:
    """Set membership where null input gives false."""
    return F.coalesce(c.isin(*values), F.lit(False))
