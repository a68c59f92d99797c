"""Settlement of build, barter and achievement requests in arrival order.

Each request is accepted or refused as a whole; a refusal carries the code of the
first failing check and changes nothing. Decisions equal deciding the requests one
at a time in ascending ``seq``, each seeing the effects of earlier accepted ones.

Each kind of request becomes rows of three tables: the request with the checks that
need no stock, the balances it needs, and the changes it makes. ``operators.settlement``
settles these for all games at once, one kind alone or all kinds together. Claims alone
interact only through "already held or accepted earlier", which is one aggregate.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.balances import storage_cap
from ledgerlens.operators.settlement import ACCOUNT, apply_changes, settle
from ledgerlens.plans.production import reference_buildings, reward_items
from ledgerlens.operators.tables import materialize

ACCEPTED, REJECTED = "ACCEPTED", "REJECTED"
# Refusal codes.
BARTER_OVER_CAPACITY = "-20001"
ORIGIN_SHORT = "-20002"
DESTINATION_SHORT = "-20003"
ALREADY_HELD = "-20010"
BUILD_UNAFFORDABLE = "-20012"
BUILD_NO_COSTS = "-20013"
TYPE_ALREADY_OWNED = "-20032"
LEGS_OVER_CAPACITY = "-20040"
UNKNOWN_COUNTRY = "-20060"
BLANK_REWARD = "-20061"
NOT_FOUND, AMBIGUOUS, CONSTRAINT, BAD_REWARD = "NOT_FOUND", "AMBIGUOUS", "CONSTRAINT", "BAD_REWARD"

DECISION_COLUMNS = ["seq", "codigo_partida", "id_pais", "tipo_solicitud", "status", "error_code"]


class Ledgers:
    """The stored tables a settlement reads, with repeated rows collapsed."""

    def __init__(self, requests, balances, catalog, building_lines=None, transports=None,
                 countries=None, achievements=None, memberships=None):
        self.requests = requests.dropDuplicates(["seq"])
        self.balances = balances.select(*ACCOUNT, "cantidad").dropDuplicates(ACCOUNT)
        self.catalog = catalog.dropDuplicates(["id_recurso", "codigo_partida"])
        self.building_lines = building_lines.distinct() if building_lines is not None else None
        self.transports = transports
        self.countries = countries.dropDuplicates(["codigo_partida", "id_pais"]) if countries is not None else None
        self.achievements = achievements
        self.memberships = memberships

    def caps(self) -> DataFrame:
        return self.catalog.select("id_recurso", "codigo_partida",
                                   storage_cap(F.col("limite_produccion")).alias("cap"))

    def in_catalog(self) -> DataFrame:
        return self.catalog.select("id_recurso", "codigo_partida").withColumn("_cat", F.lit(True))


def _decision(status_code: F.Column) -> list[F.Column]:
    return [F.when(status_code.isNull(), F.lit(ACCEPTED)).otherwise(F.lit(REJECTED)).alias("status"),
            status_code.alias("error_code")]


def _first_code(*checks: tuple[F.Column, str]) -> F.Column:
    expr = None
    for cond, code in reversed(checks):
        expr = F.when(F.coalesce(cond, F.lit(False)), F.lit(code)).otherwise(
            expr if expr is not None else F.lit(None).cast("string"))
    return expr


class Settlement(NamedTuple):
    """Everything that settling requests gives: decisions, the new balances, and the records
    of accepted builds, claims and barters."""

    decisions: DataFrame
    balances: DataFrame
    buildings: DataFrame
    achievements: DataFrame
    trades: DataFrame
    legs: DataFrame


class Demands(NamedTuple):
    """One kind of request as the tables that ``operators.settlement.settle`` takes."""

    requests: DataFrame
    reads: DataFrame
    changes: DataFrame


def _token(kind: str, *parts: str) -> F.Column:
    """Text for something that only one accepted request can have; null if a part is null."""
    return F.concat(F.lit(kind), *[x for part in parts for x in (F.lit("|"), F.col(part).cast("string"))])


def _request(country: str, early, late, token, taken, taken_code: str | None) -> list:
    none = F.lit(None).cast("string")
    return ["seq", "codigo_partida", F.col(country).alias("id_pais"), "tipo_solicitud",
            *[(none if c is None else c).alias(n) for c, n in ((early, "early_code"), (late, "late_code"), (token, "token"))],
            (F.lit(False) if taken is None else taken).alias("taken"), F.lit(taken_code).cast("string").alias("taken_code")]


def _persist(df: DataFrame) -> DataFrame:
    """A step's rows, written to the shared work folder so that later steps plan afresh."""
    return materialize(df, "settlement-step")


# ---------------------------------------------------------------- achievement claims

def award_claims(t: Ledgers) -> DataFrame:
    """Achievement claims with every check that does not depend on earlier claims.

    Reward accounts for resources outside the catalog can never be opened by a
    settlement, so "absent account and unknown resource" is decided from stored
    balances alone."""
    r = t.requests.filter(F.col("tipo_solicitud") == "logro").select(
        "seq", "codigo_partida", "id_pais", "id_logro", "nombre", "descripcion", "recompensa",
        "fecha_solicitud", "tipo_solicitud")
    seats = t.memberships.select("codigo_partida", "id_pais", "alias").distinct().groupBy(
        "codigo_partida", "id_pais").agg(F.count("*").alias("_seated"))
    known = t.countries.select("codigo_partida", "id_pais").withColumn("_country", F.lit(True))
    items = reward_items(r.select("seq", "codigo_partida", "id_pais", "recompensa"))
    items = items.join(t.in_catalog(), ["id_recurso", "codigo_partida"], "left").join(
        t.balances.select(*ACCOUNT).withColumn("_acc", F.lit(True)), ACCOUNT, "left")
    item_flags = items.groupBy("seq").agg(
        F.bool_or(~F.col("valido")).alias("_bad"),
        F.bool_or(F.col("valido") & F.col("_acc").isNull() & F.col("_cat").isNull()).alias("_unknown"))
    r = r.join(seats, ["codigo_partida", "id_pais"], "left").join(known, ["codigo_partida", "id_pais"], "left")
    r = r.join(item_flags, "seq", "left")
    static = _first_code(
        (F.coalesce("_seated", F.lit(0)) == 0, NOT_FOUND), (F.col("_seated") > 1, AMBIGUOUS),
        (F.col("_country").isNull(), UNKNOWN_COUNTRY),
        (F.col("recompensa").isNull() | (F.trim("recompensa") == ""), BLANK_REWARD),
        (F.col("_bad"), BAD_REWARD), (F.col("_unknown"), NOT_FOUND))
    held = t.achievements.select("id_logro", "id_pais", "codigo_partida").distinct().withColumn("_held", F.lit(True))
    return r.withColumn("static_code", static).join(held, ["id_logro", "id_pais", "codigo_partida"], "left") \
        .drop("_seated", "_country", "_bad", "_unknown")


def award_credits(accepted: DataFrame) -> DataFrame:
    """Stock changes of accepted claims: one per reward item, in item order."""
    items = reward_items(accepted.select("seq", "codigo_partida", "id_pais", "recompensa"))
    return items.select(*ACCOUNT, "seq", F.col("posicion").alias("pos"), F.col("cantidad").alias("delta"))


def award_demands(t: Ledgers) -> Demands:
    """Claims need no stock; each achievement goes to a country once."""
    claims = _persist(award_claims(t))
    held = F.col("_held").isNotNull()
    none = claims.limit(0)
    reads = none.select("seq", *[F.lit(None).cast(c).alias(n) for n, c in READ.items()])
    return Demands(
        claims.select(*_request("id_pais", None, F.col("static_code"), _token("claim", "codigo_partida", "id_pais", "id_logro"),
                                held, ALREADY_HELD)),
        reads, award_credits(claims.where(F.col("static_code").isNull() & ~held)).withColumn("opens", F.lit(True)))


def achievement_records(accepted: DataFrame) -> DataFrame:
    return accepted.select("id_logro", "id_pais", "codigo_partida", "nombre", "descripcion", "recompensa",
                           F.col("fecha_solicitud").alias("fecha_logro_completado"))


def settle_award_requests(t: Ledgers) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Decide every achievement claim; returns (decisions, new balances, new achievements)."""
    claims = award_claims(t)
    key = ["id_logro", "id_pais", "codigo_partida"]
    first_ok = claims.filter(F.col("static_code").isNull() & F.col("_held").isNull()).groupBy(*key).agg(
        F.min("seq").alias("_winner"))
    c = claims.join(first_ok, key, "left")
    code = F.when(F.col("_held").isNotNull() | F.coalesce(F.col("seq") > F.col("_winner"), F.lit(False)),
                  F.lit(ALREADY_HELD)).otherwise(F.col("static_code"))
    # Decisions feed three outputs (decisions, balances, achievements); store them once.
    decided = _persist(c.withColumn("error_code", code).drop("_held", "_winner", "static_code"))
    decisions = decided.select("seq", "codigo_partida", "id_pais", "tipo_solicitud", *_decision(F.col("error_code")))
    accepted = decided.filter(F.col("error_code").isNull())
    balances = apply_changes(t.balances, award_credits(accepted), t.caps())
    return decisions, balances, achievement_records(accepted)


# ---------------------------------------------------------------- builds

def build_requests(t: Ledgers) -> tuple[DataFrame, DataFrame]:
    """Build requests with their reference building, and their cost lines."""
    r = t.requests.filter(F.col("tipo_solicitud") == "construccion").select(
        "seq", "codigo_partida", "id_pais", "id_construccion_tipo", "tipo_solicitud", "fecha_solicitud")
    ref = reference_buildings(t.building_lines).withColumnRenamed("id_construccion", "ref_building")
    r = r.join(ref, ["codigo_partida", "id_construccion_tipo"], "left")
    costs = t.building_lines.filter(F.col("tipo_linea") == "costo_inicial").select(
        F.col("id_construccion").alias("ref_building"), "id_recurso", "cantidad").distinct()
    lines = r.select("seq", "codigo_partida", "id_pais", "ref_building").join(costs, "ref_building").drop("ref_building")
    has_costs = lines.select("seq").distinct().withColumn("_has_costs", F.lit(True))
    return r.join(has_costs, "seq", "left"), lines


def build_demands(t: Ledgers) -> Demands:
    """Every cost is checked against the whole stock of its resource. A cost on an absent
    account, which must then be 0, opens nothing."""
    builds, lines = build_requests(t)
    owned = t.building_lines.select("codigo_partida", "id_pais", "id_construccion_tipo").distinct().withColumn("_owned", F.lit(True))
    builds = builds.join(owned, ["codigo_partida", "id_pais", "id_construccion_tipo"], "left")
    lines = _persist(lines)
    cost = F.coalesce("cantidad", F.lit(0)).cast("long")
    return Demands(
        builds.select(*_request("id_pais", F.when(F.col("_has_costs").isNull(), F.lit(BUILD_NO_COSTS)), None,
                                _token("build", "codigo_partida", "id_pais", "id_construccion_tipo"),
                                F.col("_owned").isNotNull(), TYPE_ALREADY_OWNED)),
        lines.select("seq", *ACCOUNT, F.lit(0).alias("slot"), cost.alias("need"),
                     F.when(cost > 0, F.lit(BUILD_UNAFFORDABLE)).alias("missing_code"), F.lit(BUILD_UNAFFORDABLE).alias("short_code")),
        lines.select("seq", *ACCOUNT, F.lit(0).alias("pos"), (-cost).alias("delta"), F.lit(False).alias("opens")))


def building_records(t: Ledgers, accepted: DataFrame) -> DataFrame:
    """One new building per accepted build, of its type's category in that game."""
    kinds = t.building_lines.groupBy("codigo_partida", "id_construccion_tipo").agg(F.max("categoria").alias("categoria"))
    return accepted.join(kinds, ["codigo_partida", "id_construccion_tipo"], "left").select(
        "seq", "codigo_partida", "id_pais", "id_construccion_tipo", "categoria")


# ---------------------------------------------------------------- barters

# Short names for the two sides: the origin gives ``qo`` of ``ro``, the destination ``qd`` of ``rd``.
SIDES = {"id_pais_origen": "o", "id_pais_destino": "d", "id_medio_transporte": "transporte", "id_pais_responsable": "carrier",
         "recurso_origen": "ro", "cantidad_origen": "qo", "recurso_destino": "rd", "cantidad_destino": "qd"}


def _sides(requests: DataFrame) -> DataFrame:
    return requests.where(F.col("tipo_solicitud") == "trueque").select(
        "seq", "codigo_partida", "tipo_solicitud", "fecha_solicitud", *[F.col(name).alias(short) for name, short in SIDES.items()])


def barter_requests(t: Ledgers) -> DataFrame:
    """Barters with the checks that do not depend on earlier requests: ``early_code``
    (checks before the stock checks) and ``late_code`` (checks after them)."""
    r = _sides(t.requests)
    tr = t.transports.select(F.col("id_medio_transporte").alias("transporte"),
                             F.col("capacidad_carga_maxima").alias("capacity")).dropDuplicates(["transporte"])
    r = r.join(tr, "transporte", "left")
    carriers = t.countries.select("codigo_partida", F.col("id_pais").alias("carrier")).withColumn("_carrier", F.lit(True))
    r = r.join(carriers, ["codigo_partida", "carrier"], "left")
    stored = t.balances.select(*ACCOUNT).withColumn("_acc", F.lit(True))
    cat = t.in_catalog()
    for who, res, tag in (("d", "ro", "_a2"), ("o", "rd", "_a3")):
        acc = stored.select(F.col("codigo_partida"), F.col("id_pais").alias(who), F.col("id_recurso").alias(res),
                            F.col("_acc").alias(f"{tag}_acc"))
        r = r.join(acc, ["codigo_partida", who, res], "left")
        r = r.join(cat.select("codigo_partida", F.col("id_recurso").alias(res), F.col("_cat").alias(f"{tag}_cat")),
                   ["codigo_partida", res], "left")
    total = F.col("qo") + F.col("qd")
    early = _first_code(
        (F.col("qo").isNull() | F.col("qd").isNull() | (F.col("qo") < 0) | (F.col("qd") < 0), CONSTRAINT),
        (F.col("capacity").isNull(), NOT_FOUND), (total > F.col("capacity"), BARTER_OVER_CAPACITY))
    late = _first_code(
        ((F.col("o") == F.col("d")) | F.col("_carrier").isNull(), CONSTRAINT),
        (2 * total > F.col("capacity"), LEGS_OVER_CAPACITY),
        (F.col("ro") == F.col("rd"), CONSTRAINT),
        ((F.col("_a2_acc").isNull() & F.col("_a2_cat").isNull())
         | (F.col("_a3_acc").isNull() & F.col("_a3_cat").isNull()), NOT_FOUND))
    return r.withColumn("early_code", early).withColumn("late_code", late).select(
        "seq", "codigo_partida", "tipo_solicitud", "fecha_solicitud", "o", "d", "transporte", "carrier",
        "ro", "qo", "rd", "qd", "early_code", "late_code")


def barter_moves(accepted: DataFrame) -> DataFrame:
    """Four stock changes per accepted barter (origin gives, destination receives, and back)."""
    moves = F.array(
        F.struct(F.col("o").alias("id_pais"), F.col("ro").alias("id_recurso"), F.lit(1).alias("pos"), (-F.col("qo")).alias("delta")),
        F.struct(F.col("d").alias("id_pais"), F.col("ro").alias("id_recurso"), F.lit(2).alias("pos"), F.col("qo").alias("delta")),
        F.struct(F.col("d").alias("id_pais"), F.col("rd").alias("id_recurso"), F.lit(3).alias("pos"), (-F.col("qd")).alias("delta")),
        F.struct(F.col("o").alias("id_pais"), F.col("rd").alias("id_recurso"), F.lit(4).alias("pos"), F.col("qd").alias("delta")))
    return accepted.select("seq", "codigo_partida", F.inline(moves)).select(*ACCOUNT, "seq", "pos", "delta")


def trade_records(accepted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A TRUEQUE header and four legs (ENVIO and RECEPCION of each resource) per barter.

    Trade ids follow arrival order (``seq``)."""
    headers = accepted.select(
        F.col("seq").alias("id_comercio"), "codigo_partida", F.lit("TRUEQUE").alias("tipo_comercio"),
        F.col("o").alias("id_pais_origen"), F.col("d").alias("id_pais_destino"),
        F.col("transporte").alias("id_medio_transporte"), F.col("carrier").alias("id_pais_responsable"),
        F.col("fecha_solicitud").alias("fecha"))
    legs = accepted.select(F.col("seq").alias("id_comercio"), "codigo_partida", F.inline(F.array(
        F.struct(F.col("ro").alias("id_recurso"), F.col("o").alias("id_pais"), F.lit("ENVIO").alias("tipo"), F.col("qo").alias("cantidad")),
        F.struct(F.col("ro").alias("id_recurso"), F.col("d").alias("id_pais"), F.lit("RECEPCION").alias("tipo"), F.col("qo").alias("cantidad")),
        F.struct(F.col("rd").alias("id_recurso"), F.col("d").alias("id_pais"), F.lit("ENVIO").alias("tipo"), F.col("qd").alias("cantidad")),
        F.struct(F.col("rd").alias("id_recurso"), F.col("o").alias("id_pais"), F.lit("RECEPCION").alias("tipo"), F.col("qd").alias("cantidad")))))
    return headers, legs


def barter_demands(t: Ledgers) -> Demands:
    """Both sides must hold what they give; the receiving accounts open as needed."""
    b = _persist(barter_requests(t))
    gives = F.array(*[F.struct(F.lit(i).alias("slot"), F.col(country).alias("id_pais"), F.col(resource).alias("id_recurso"),
                               F.col(amount).alias("need"), F.lit(NOT_FOUND).alias("missing_code"), F.lit(code).alias("short_code"))
                      for i, country, resource, amount, code in ((1, "o", "ro", "qo", ORIGIN_SHORT), (2, "d", "rd", "qd", DESTINATION_SHORT))])
    valid = F.col("early_code").isNull()
    return Demands(
        b.select(*_request("o", F.col("early_code"), F.col("late_code"), None, None, None)),
        b.where(valid).select("seq", "codigo_partida", F.inline(gives)),
        barter_moves(b.where(valid & F.col("late_code").isNull())).withColumn("opens", F.lit(True)))


# ---------------------------------------------------------------- settlement

DEMANDS = {"construccion": build_demands, "trueque": barter_demands, "logro": award_demands}
READ = {"codigo_partida": "string", "id_pais": "long", "id_recurso": "long", "slot": "int", "need": "long",
        "missing_code": "string", "short_code": "string"}


def settle_requests(t: Ledgers, kinds: tuple[str, ...] = tuple(DEMANDS)) -> Settlement:
    """Decide all requests of the given ``kinds`` in one arrival order, on the same stock."""
    demands = [DEMANDS[kind](t) for kind in kinds]
    requests, reads, changes = (reduce(DataFrame.unionByName, parts) for parts in zip(*demands))
    decided, balances = settle(requests, reads, changes, t.balances, t.caps())
    decisions = decided.select("seq", "codigo_partida", "id_pais", "tipo_solicitud", *_decision(F.col("error_code")))
    accepted = decisions.where(F.col("error_code").isNull()).select("seq")
    granted = t.requests.join(accepted, "seq", "left_semi")
    builds, claims = (granted.where(F.col("tipo_solicitud") == kind) for kind in ("construccion", "logro"))
    headers, legs = trade_records(_sides(granted))
    return Settlement(decisions, balances, building_records(t, builds) if t.building_lines is not None else builds,
                      achievement_records(claims), headers, legs)


def settle_build_requests(t: Ledgers) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Decide every build request; returns (decisions, new balances, new buildings)."""
    done = settle_requests(t, ("construccion",))
    return done.decisions, done.balances, done.buildings


def settle_barter_requests(t: Ledgers) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Decide every barter; returns (decisions, new balances, trade headers, legs)."""
    done = settle_requests(t, ("trueque",))
    return done.decisions, done.balances, done.trades, done.legs


def settle_all_requests(t: Ledgers) -> tuple[DataFrame, DataFrame]:
    """Decide requests of every kind together; returns (decisions, new balances)."""
    done = settle_requests(t)
    return done.decisions, done.balances


def trade_flows(legs: DataFrame) -> DataFrame:
    """Who gives what to whom: per game, giving and receiving country and resource, the barters
    settled and the units that were sent."""
    sent = legs.where("tipo = 'ENVIO'").select("id_comercio", "codigo_partida", "id_recurso", F.col("id_pais").alias("id_pais_envia"),
                                               "cantidad")
    received = legs.where("tipo = 'RECEPCION'").select("id_comercio", "id_recurso", F.col("id_pais").alias("id_pais_recibe"))
    return sent.join(received, ["id_comercio", "id_recurso"]).groupBy(
        "codigo_partida", "id_pais_envia", "id_pais_recibe", "id_recurso").agg(
        F.count("*").alias("trueques"), F.sum("cantidad").alias("unidades"))


def request_outcome_summary(*decisions: DataFrame) -> DataFrame:
    """Per game, kind, status and code: number of decided requests."""
    d = reduce(DataFrame.unionByName, [x.select("seq", "codigo_partida", "tipo_solicitud", "status", "error_code")
                                       for x in decisions])
    return d.groupBy("codigo_partida", "tipo_solicitud", "status", "error_code").agg(
        F.countDistinct("seq").alias("solicitudes"))
