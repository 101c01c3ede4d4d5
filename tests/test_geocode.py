"""The address geocoder against a plain Python version on hand-built stations."""

from __future__ import annotations

from fuelgrid.plans.geo import geocode_station_addresses
from fuelgrid.schemas import DIM_STATIONS_COLUMNS


def _station(cnpj, endereco, cep, uf, municipio_norm, lat, lon):
    row = dict.fromkeys(DIM_STATIONS_COLUMNS)
    row.update(cnpj=cnpj, endereco=endereco, cep=cep, uf=uf, municipio=municipio_norm,
               municipio_norm=municipio_norm, latitude=lat, longitude=lon)
    return row


# Made-up stations: located ones form the lookup; the rest must be placed.
STATIONS = [
    _station("L1", "Rua das Flores, 10", "01001000", "SP", "SAO PAULO", -23.50, -46.60),
    _station("L2", "RUA DAS FLORES 10", "01001000", "SP", "SAO PAULO", -23.52, -46.62),
    _station("L3", "Av. Brasil, 500", "01001000", "SP", "SAO PAULO", -23.60, -46.70),
    _station("L4", "Rua Um, 1", "01002999", "SP", "SAO PAULO", -23.40, -46.50),
    _station("L5", "Rua Dois, 2", "20000000", "RJ", "RIO DE JANEIRO", -22.90, -43.20),
    _station("L6", "Rua Tres, 3", None, "MG", "BELO HORIZONTE", -19.90, -43.90),
    _station("X1", "Rua Longe, 9", "99999999", "SP", "SAO PAULO", 40.0, -3.0),  # outside the country
    _station("P1", "Rua das Flores,  10 ", "01001000", "SP", "SAO PAULO", None, None),
    _station("P2", "Rua Nova, 77", "01001000", "SP", "SAO PAULO", None, -46.6),
    _station("P3", "Rua Nova, 78", "01002000", "SP", "SAO PAULO", None, None),
    _station("P4", None, None, "RJ", "RIO DE JANEIRO", None, None),
    _station("P5", None, None, "AC", "RIO BRANCO", None, None),
    _station("P6", None, None, None, None, None, None),
    _station("X1b", "Rua Longe, 9", "99999999", "SP", "OUTRA", 40.0, -3.0),
]


def _expected():
    import re
    import unicodedata

    def addr(s):
        if s is None:
            return None
        s = unicodedata.normalize("NFKD", s).encode("ascii", "ignore").decode().upper()
        return re.sub(r"[^A-Z0-9]+", " ", s).strip()

    def own(s):
        return (s["latitude"] is not None and s["longitude"] is not None
                and -34 <= s["latitude"] <= 6 and -74 <= s["longitude"] <= -34)

    located = [s for s in STATIONS if own(s)]
    levels = [
        ("address", lambda s: (addr(s["endereco"]) or None, s["cep"])),
        ("postal_code", lambda s: (s["cep"],)),
        ("postal_area", lambda s: (s["cep"][:5] if s["cep"] else None,)),
        ("city", lambda s: (s["uf"], s["municipio_norm"])),
    ]
    out = {}
    for s in STATIONS:
        if own(s):
            continue
        result = (None, None, "none", 0)
        for name, key in levels:
            k = key(s)
            if any(v is None for v in k):
                continue
            hits = [t for t in located if key(t) == k]
            if hits:
                lat = sum(t["latitude"] for t in hits) / len(hits)
                lon = sum(t["longitude"] for t in hits) / len(hits)
                result = (round(lat, 9), round(lon, 9), name, len(hits))
                break
        out[s["cnpj"]] = result
    return out


def test_geocoder_matches_python_version(spark):
    df = spark.createDataFrame(STATIONS, ", ".join(
        f"{c} double" if c in ("latitude", "longitude") else
        f"{c} date" if c.startswith("data_") else f"{c} string" for c in DIM_STATIONS_COLUMNS
    ))
    rows = geocode_station_addresses(df).collect()
    got = {
        r.cnpj: (None if r.latitude is None else round(r.latitude, 9),
                 None if r.longitude is None else round(r.longitude, 9),
                 r.match_level, r.matched_stations)
        for r in rows
    }
    assert got == _expected()
    assert got["P1"][2] == "address" and got["P1"][3] == 2
    assert got["P3"][2] == "postal_area"
    assert got["P5"][2] == "none"
