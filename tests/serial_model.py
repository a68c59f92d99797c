"""A plain, one-request-at-a-time model of request settlement, used to check the
parallel Spark settlement. It reads the same Parquet tables with pandas."""

from __future__ import annotations

import re
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd

NUM = re.compile(r"^[+-]?[0-9]+(\.[0-9]+)?$")


def _read(d, name):
    return pd.read_parquet(f"{d}/{name}.parquet")


def _none(v):
    return None if v is None or (isinstance(v, float) and v != v) or v is pd.NA else v


class World:
    def __init__(self, d):
        bal = _read(d, "balances").drop_duplicates()
        self.bal = {(r.codigo_partida, int(r.id_pais), int(r.id_recurso)): int(r.cantidad) for r in bal.itertuples()}
        self.stored_accounts = set(self.bal)
        cat = _read(d, "resource_catalog").drop_duplicates(["id_recurso", "codigo_partida"])
        self.cap = {(r.codigo_partida, int(r.id_recurso)): 3 * int(r.limite_produccion) for r in cat.itertuples()}
        self.catalog = set(self.cap)
        self.lines = _read(d, "building_lines").drop_duplicates()
        self.owned = {(r.codigo_partida, int(r.id_pais), int(r.id_construccion_tipo)) for r in self.lines.itertuples()}
        self.transports = {int(r.id_medio_transporte): int(r.capacidad_carga_maxima)
                           for r in _read(d, "transports").itertuples()}
        c = _read(d, "countries")
        self.countries = {(r.codigo_partida, int(r.id_pais)) for r in c.itertuples()}
        a = _read(d, "achievements")
        self.held = {(int(r.id_logro), int(r.id_pais), r.codigo_partida) for r in a.itertuples()}
        m = _read(d, "memberships")
        self.seated = m.groupby(["codigo_partida", "id_pais"])["alias"].nunique().to_dict()
        self.requests = _read(d, "game_requests").drop_duplicates(["seq"]).sort_values("seq")

    def change(self, acc, delta):
        if acc not in self.bal:
            self.bal[acc] = delta
            return
        v = self.bal[acc] + delta
        cap = self.cap.get((acc[0], acc[2]))
        if cap is not None and v > cap:
            v = cap
        self.bal[acc] = v

    def build(self, r):
        g, p, ty = r.codigo_partida, _none(r.id_pais), _none(r.id_construccion_tipo)
        of_type = self.lines[(self.lines.codigo_partida == g) & (self.lines.id_construccion_tipo == ty)]
        costs = []
        if len(of_type):
            ref = of_type.id_construccion.min()
            cl = self.lines[(self.lines.id_construccion == ref) & (self.lines.tipo_linea == "costo_inicial")]
            # A cost line without a quantity charges nothing; one without a resource has no account.
            costs = [(None if _none(x.id_recurso) is None else int(x.id_recurso),
                      0 if _none(x.cantidad) is None else int(x.cantidad))
                     for x in cl[["id_recurso", "cantidad"]].drop_duplicates().itertuples()]
        if not costs:
            return "-20013"
        if p is None:
            return "-20012" if any(c > 0 for _, c in costs) else None
        if any(c > self.bal.get((g, int(p), res), 0) for res, c in costs):
            return "-20012"
        if (g, int(p), int(ty)) in self.owned:
            return "-20032"
        for res, c in costs:
            if (g, int(p), res) in self.bal:
                self.change((g, int(p), res), -c)
        self.owned.add((g, int(p), int(ty)))
        return None

    def barter(self, r):
        g = r.codigo_partida
        o, d, t, k = (_none(x) for x in (r.id_pais_origen, r.id_pais_destino, r.id_medio_transporte, r.id_pais_responsable))
        ro, qo, rd, qd = (_none(x) for x in (r.recurso_origen, r.cantidad_origen, r.recurso_destino, r.cantidad_destino))
        if qo is None or qd is None or qo < 0 or qd < 0:
            return "CONSTRAINT"
        if t is None or int(t) not in self.transports:
            return "NOT_FOUND"
        cap = self.transports[int(t)]
        if qo + qd > cap:
            return "-20001"
        a1 = (g, o, ro) if o is not None and ro is not None else None
        a4 = (g, d, rd) if d is not None and rd is not None else None
        a1 = (g, int(o), int(ro)) if a1 else None
        a4 = (g, int(d), int(rd)) if a4 else None
        if a1 not in self.bal:
            return "NOT_FOUND"
        if self.bal[a1] < qo:
            return "-20002"
        if a4 not in self.bal:
            return "NOT_FOUND"
        if self.bal[a4] < qd:
            return "-20003"
        if o == d or k is None or (g, int(k)) not in self.countries:
            return "CONSTRAINT"
        if 2 * (qo + qd) > cap:
            return "-20040"
        if ro == rd:
            return "CONSTRAINT"
        a2, a3 = (g, int(d), int(ro)), (g, int(o), int(rd))
        if (a2 not in self.bal and (g, int(ro)) not in self.catalog) or (a3 not in self.bal and (g, int(rd)) not in self.catalog):
            return "NOT_FOUND"
        self.change(a1, -int(qo)); self.change(a2, int(qo)); self.change(a4, -int(qd)); self.change(a3, int(qd))
        return None

    @staticmethod
    def items(text):
        out = []
        for piece in text.replace(" ", "").split(","):
            if ":" not in piece:
                continue
            left, right = piece.split(":", 1)
            num = lambda s: int(Decimal(s).quantize(Decimal(1), rounding=ROUND_HALF_UP)) if NUM.match(s) else None
            out.append((num(left), num(right)))
        return out

    def award(self, r):
        g, p, lg, text = r.codigo_partida, _none(r.id_pais), _none(r.id_logro), _none(r.recompensa)
        key = (int(lg) if lg is not None else None, int(p) if p is not None else None, g)
        if key in self.held:
            return "-20010"
        n = self.seated.get((g, p), 0) if p is not None else 0
        if n == 0:
            return "NOT_FOUND"
        if n > 1:
            return "AMBIGUOUS"
        if (g, int(p)) not in self.countries:
            return "-20060"
        if text is None or text.strip() == "":
            return "-20061"
        items = self.items(text)
        if any(a is None or b is None for a, b in items):
            return "BAD_REWARD"
        if any((g, int(p), a) not in self.bal and (g, a) not in self.catalog for a, _ in items):
            return "NOT_FOUND"
        self.held.add(key)
        for a, b in items:
            self.change((g, int(p), a), b)
        return None

    def settle(self, kinds):
        decisions = {}
        for r in self.requests.itertuples():
            kind = r.tipo_solicitud
            if kind not in kinds:
                continue
            fn = {"construccion": self.build, "trueque": self.barter, "logro": self.award}[kind]
            decisions[int(r.seq)] = fn(r)
        return decisions
