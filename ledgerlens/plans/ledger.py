"""Ledger analytics over checkpoints: consumption windows, shortfall debts, debt
streaks, compounding debt, counters and eliminations.

A *checkpoint* of a game is a round number n > 0 divisible by 10 that is the number
of one of its rounds; its window is rounds n-9..n. Ledger entries reach a round
number through ``(id_ronda, codigo_partida)`` in ``rounds``. Every job here works on
all games at once; windows are partitioned by account or country, never by game.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import checkpoint_of, is_checkpoint
from ledgerlens.operators.scans import prefix_max_before
from ledgerlens.operators.tables import spread

ACCOUNT = ["codigo_partida", "id_pais", "id_recurso"]
COUNTRY = ["codigo_partida", "id_pais"]

# Minimum units to consume per ten-round window, and the debt rate on the gap.
PBN_MINIMUM = 2000
FOOD_MINIMUM = 5000
ENERGY_MINIMUM = 3000
DEBT_RATE = Decimal("1.5")
# Name fragments (upper-cased) that mark a consumable as food and as energy.
FOOD_PATTERN = "ALI"
ENERGY_PATTERN = "ENERG"


def unique_entries(ledger: DataFrame, *columns: str) -> DataFrame:
    """One row per entry id with the given columns.

    Repeated entries are exact copies, so distinct projected rows are one per id;
    projecting first keeps long remarks out of the shuffle, and ``distinct`` runs as
    a hash aggregation (``dropDuplicates`` would buffer text columns and sort)."""
    cols = list(dict.fromkeys(["id_consumo_registro", *columns]))
    return ledger.select(*cols).distinct()


def numbered_entries(ledger: DataFrame, rounds: DataFrame, *columns: str) -> DataFrame:
    """Distinct ledger entries (id, game, round and ``columns``) with the round
    ``numero`` they belong to; entries matching no round or a null number are dropped."""
    r = rounds.select("id_ronda", "codigo_partida", "numero").filter(F.col("numero").isNotNull())
    e = unique_entries(ledger, "codigo_partida", "id_ronda", *columns)
    return e.join(r, ["id_ronda", "codigo_partida"])


def round_totals(ledger: DataFrame, *kinds: str) -> DataFrame:
    """The ledger in brief: a row for each account and round, with the units consumed and the
    largest debt. Entries of ``kinds`` stay apart by kind and origin; other rows have neither.

    Every row keeps the lowest id of its entries, so this can stand in for the ledger where only
    these values count. Repeated entries count once."""
    place = [*ACCOUNT, "id_ronda"]
    apart = F.col("tipo_registro").isin(*kinds)
    e = ledger.select("id_consumo_registro", *place, "unidades_consumidas", "deuda_generada",
                      *[F.when(apart, F.col(c)).alias(c) for c in ("tipo_registro", "id_origen")])
    return spread(e, *place).distinct().groupBy(*place, "tipo_registro", "id_origen").agg(
        F.min("id_consumo_registro").alias("id_consumo_registro"),
        F.sum("unidades_consumidas").alias("unidades_consumidas"), F.max("deuda_generada").alias("deuda_generada"))


def checkpoints(rounds: DataFrame) -> DataFrame:
    """``codigo_partida, checkpoint``: the checkpoints of every game."""
    return (rounds.filter(is_checkpoint("numero"))
            .select("codigo_partida", F.col("numero").alias("checkpoint")).distinct())


def debt_of_gap(minimum: int, consumed, rate: Decimal = DEBT_RATE):
    """(minimum - consumed) x rate, rounded half away from zero, as a long."""
    gap = (F.lit(minimum) - consumed).cast("decimal(30,0)")
    return F.round(gap * F.lit(rate), 0).cast("long")


def window_totals(ledger: DataFrame, rounds: DataFrame) -> DataFrame:
    """Units consumed per account and checkpoint window (only windows with entries)."""
    e = numbered_entries(ledger.filter(F.col("id_recurso").isNotNull()), rounds, "id_pais", "id_recurso",
                         "unidades_consumidas")
    e = e.withColumn("checkpoint", checkpoint_of("numero")).filter(F.col("checkpoint") > 0)
    return e.groupBy(*ACCOUNT, "checkpoint").agg(
        F.sum("unidades_consumidas").cast("long").alias("consumo"))


def window_consumption(ledger: DataFrame, rounds: DataFrame, balances: DataFrame) -> DataFrame:
    """Per account of ``balances`` and checkpoint of its game: units consumed in the
    ten rounds ending there, 0 when none."""
    accounts = balances.select(*ACCOUNT).distinct()
    grid = accounts.join(checkpoints(rounds), "codigo_partida")
    totals = window_totals(ledger, rounds)
    out = grid.join(totals, [*ACCOUNT, "checkpoint"], "left")
    return out.select("codigo_partida", "id_pais", "id_recurso", "checkpoint",
                      F.coalesce("consumo", F.lit(0)).cast("long").alias("consumo_total"))


def _shortfall(grid: DataFrame, ledger: DataFrame, rounds: DataFrame, balances: DataFrame,
               resource_col: str) -> DataFrame:
    """Attach the country's account of ``resource_col`` (null when absent) and its
    consumption over the checkpoint window (0 when absent)."""
    accounts = balances.select(*ACCOUNT).distinct().withColumn("_has", F.lit(True))
    g = grid.join(accounts.withColumnRenamed("id_recurso", resource_col),
                  [*COUNTRY, resource_col], "left")
    g = g.withColumn("id_recurso", F.when(F.col("_has"), F.col(resource_col)))
    totals = window_totals(ledger, rounds)
    g = g.join(totals, [*ACCOUNT, "checkpoint"], "left")
    return g.withColumn("consumo", F.when(F.col("id_recurso").isNull(), F.lit(0)).otherwise(
        F.coalesce("consumo", F.lit(0))).cast("long")).drop("_has")


def pbn_shortfall(ledger: DataFrame, rounds: DataFrame, balances: DataFrame, countries: DataFrame,
                  catalog: DataFrame, minimum: int = PBN_MINIMUM, rate: Decimal = DEBT_RATE) -> DataFrame:
    """Debt per checkpoint, country and PBN resource consumed below ``minimum``."""
    pbn = catalog.filter(F.col("tipo_recurso") == "pbn").select(
        "codigo_partida", F.col("id_recurso").alias("recurso_pbn")).distinct()
    grid = (countries.select(*COUNTRY).distinct().join(pbn, "codigo_partida")
            .join(checkpoints(rounds), "codigo_partida"))
    g = _shortfall(grid, ledger, rounds, balances, "recurso_pbn").filter(F.col("consumo") < minimum)
    return g.select("codigo_partida", F.col("checkpoint").cast("int"), "id_pais", "recurso_pbn",
                    "id_recurso", "consumo", debt_of_gap(minimum, F.col("consumo"), rate).alias("deuda"))


def classify_staples(catalog: DataFrame) -> DataFrame:
    """Per game, the lowest-id consumable whose upper-cased name contains 'ALI' (food)
    and the one containing 'ENERG' (energy)."""
    name = F.upper("nombre")
    cons = F.col("tipo_recurso") == "consumo"
    return catalog.groupBy("codigo_partida").agg(
        F.min(F.when(cons & name.contains(FOOD_PATTERN), F.col("id_recurso"))).alias("alimento"),
        F.min(F.when(cons & name.contains(ENERGY_PATTERN), F.col("id_recurso"))).alias("energia"))


def staple_shortfall(ledger: DataFrame, rounds: DataFrame, balances: DataFrame, countries: DataFrame,
                     catalog: DataFrame, food: int = FOOD_MINIMUM, energy: int = ENERGY_MINIMUM,
                     rate: Decimal = DEBT_RATE) -> DataFrame:
    """Debt per checkpoint, country and staple (food, energy) consumed below its minimum."""
    staples = classify_staples(catalog).select(
        "codigo_partida",
        F.explode(F.array(
            F.struct(F.lit("alimento").alias("staple"), F.col("alimento").alias("recurso"),
                     F.lit(food).alias("minimo")),
            F.struct(F.lit("energia").alias("staple"), F.col("energia").alias("recurso"),
                     F.lit(energy).alias("minimo")))).alias("s")).select("codigo_partida", "s.*")
    grid = (countries.select(*COUNTRY).distinct()
            .join(checkpoints(rounds), "codigo_partida").join(staples, "codigo_partida"))
    g = _shortfall(grid, ledger, rounds, balances, "recurso").filter(F.col("consumo") < F.col("minimo"))
    gap = (F.col("minimo") - F.col("consumo")).cast("decimal(30,0)")
    return g.select("codigo_partida", F.col("checkpoint").cast("int"), "id_pais", "staple",
                    "id_recurso", "consumo", F.round(gap * F.lit(rate), 0).cast("long").alias("deuda"))


def staple_minimums(catalog: DataFrame) -> DataFrame:
    """Per game, the resources of which each account must consume a minimum in ten rounds:
    ``concepto`` ('pbn', 'alimento' or 'energia'), ``id_recurso`` and ``minimo``."""
    pbn = catalog.where("tipo_recurso = 'pbn'").select(
        "codigo_partida", F.lit("pbn").alias("concepto"), "id_recurso", F.lit(PBN_MINIMUM).alias("minimo")).distinct()
    staples = classify_staples(catalog)
    for name, minimum in (("alimento", FOOD_MINIMUM), ("energia", ENERGY_MINIMUM)):
        pbn = pbn.unionByName(staples.where(F.col(name).isNotNull()).select(
            "codigo_partida", F.lit(name).alias("concepto"), F.col(name).alias("id_recurso"), F.lit(minimum).alias("minimo")))
    return pbn


def first_later_entries(ledger: DataFrame, rounds: DataFrame) -> DataFrame:
    """Per game and checkpoint n, the lowest id among entries of rounds after n: whatever has a
    higher id arrived when n had closed. Null where no later round has entries."""
    numbers = rounds.where("numero > 0").select("id_ronda", "codigo_partida", checkpoint_of("numero").alias("checkpoint"))
    first = (ledger.select("codigo_partida", "id_ronda", "id_consumo_registro").join(numbers, ["id_ronda", "codigo_partida"])
             .groupBy("codigo_partida", "checkpoint").agg(F.min("id_consumo_registro").alias("first")))
    later = Window.partitionBy("codigo_partida").orderBy("checkpoint").rowsBetween(1, Window.unboundedFollowing)
    return first.select("codigo_partida", "checkpoint", F.min("first").over(later).alias("closed_by"))


def debt_restatements(ledger: DataFrame, rounds: DataFrame, balances: DataFrame, countries: DataFrame,
                      catalog: DataFrame, rate: Decimal = DEBT_RATE) -> DataFrame:
    """Shortfall debts that changed because consumption arrived after their checkpoint closed:
    the debt as it stood then, as it is now, and the units that came late.

    Only late consumption can change a debt, so accounts are looked up for the few windows
    that have some, not for every country and checkpoint."""
    entries = numbered_entries(ledger.where("id_recurso is not null"), rounds, "id_pais", "id_recurso", "unidades_consumidas")
    late = F.when(F.col("id_consumo_registro") > F.col("closed_by"), F.col("unidades_consumidas")).otherwise(0)
    windows = (entries.where("numero > 0").withColumn("checkpoint", checkpoint_of("numero"))
               .join(first_later_entries(ledger, rounds), ["codigo_partida", "checkpoint"])
               .groupBy(*ACCOUNT, "checkpoint")
               .agg(F.sum("unidades_consumidas").alias("ahora"), F.sum(late).alias("unidades_tardias"))
               .where("unidades_tardias != 0"))

    def debt(consumed):
        gap = F.greatest(F.col("minimo") - consumed, F.lit(0)).cast("decimal(30,0)")
        return F.round(gap * F.lit(rate), 0).cast("long")

    return (windows.join(staple_minimums(catalog), ["codigo_partida", "id_recurso"])
            .join(checkpoints(rounds), ["codigo_partida", "checkpoint"], "left_semi")
            .join(balances, ACCOUNT, "left_semi").join(countries, COUNTRY, "left_semi")
            .select("codigo_partida", F.col("checkpoint").cast("int"), "id_pais", "concepto", "id_recurso",
                    F.col("unidades_tardias").cast("long"), debt(F.col("ahora") - F.col("unidades_tardias")).alias("deuda_cierre"),
                    debt(F.col("ahora")).alias("deuda_actual"))
            .where("deuda_cierre != deuda_actual"))


def checkpoint_values(entries: DataFrame) -> DataFrame:
    """Per account and checkpoint with entries: the largest debt logged there."""
    e = entries.filter(F.col("id_recurso").isNotNull() & is_checkpoint("numero"))
    return e.groupBy(*ACCOUNT, F.col("numero").alias("checkpoint")).agg(
        F.max("deuda_generada").alias("valor"))


def streaks(values: DataFrame) -> DataFrame:
    """Consecutive checkpoints in debt up to each checkpoint, per account.

    A checkpoint with value 0 ends the run; checkpoints without entries are not
    rows, so they are skipped. ``racha`` = positive values since the last clean one.
    """
    w = Window.partitionBy(*ACCOUNT).orderBy("checkpoint").rowsBetween(Window.unboundedPreceding, 0)
    v = values.withColumn("_cleans", F.sum(F.when(F.col("valor") == 0, 1).otherwise(0)).over(w))
    run = Window.partitionBy(*ACCOUNT, "_cleans").orderBy("checkpoint").rowsBetween(
        Window.unboundedPreceding, 0)
    v = v.withColumn("racha", F.sum(F.when(F.col("valor") > 0, 1).otherwise(0)).over(run))
    return v.select(*ACCOUNT, F.col("checkpoint").cast("int"), F.col("racha").cast("int"))


def debt_streak(ledger: DataFrame, rounds: DataFrame) -> DataFrame:
    return streaks(checkpoint_values(numbered_entries(ledger, rounds, "id_pais", "id_recurso", "deuda_generada")))


def long_streaks(ledger: DataFrame, rounds: DataFrame, balances: DataFrame,
                 countries: DataFrame, catalog: DataFrame, limit: int = 2) -> DataFrame:
    """Countries and the checkpoints at which one of their staples has been in debt for
    more than ``limit`` consecutive checkpoints."""
    short = staple_shortfall(ledger, rounds, balances, countries, catalog).filter(
        F.col("id_recurso").isNotNull())
    synthetic = short.select(*ACCOUNT, F.col("checkpoint").alias("numero"),
                             F.col("deuda").alias("deuda_generada"))
    logged = numbered_entries(ledger, rounds, "id_pais", "id_recurso", "deuda_generada").select(
        *ACCOUNT, "numero", "deuda_generada")
    s = streaks(checkpoint_values(logged.unionByName(synthetic)))
    return short.select(*ACCOUNT, "checkpoint").join(s, [*ACCOUNT, "checkpoint"]).filter(
        F.col("racha") > limit).select(*COUNTRY, "checkpoint").distinct()


def streak_elimination(ledger: DataFrame, rounds: DataFrame, balances: DataFrame,
                       countries: DataFrame, catalog: DataFrame, memberships: DataFrame,
                       limit: int = 2) -> DataFrame:
    """Countries eliminated because a staple stayed in debt for more than ``limit``
    consecutive checkpoints; the earliest such checkpoint and seated players."""
    hit = long_streaks(ledger, rounds, balances, countries, catalog, limit)
    first = hit.groupBy(*COUNTRY).agg(F.min("checkpoint").alias("checkpoint"))
    seated = memberships.select(*COUNTRY, "alias").distinct().groupBy(*COUNTRY).agg(
        F.count("*").alias("miembros"))
    out = first.join(seated, COUNTRY, "left")
    return out.select(*COUNTRY, F.col("checkpoint").cast("int"),
                      F.coalesce("miembros", F.lit(0)).cast("long").alias("miembros"))


# Compounding: D(n) = gap(n) + 1.5 * D(n-10), rounded half away from zero. For
# non-negative integers, round(x + 1.5*d) = x + d + (d + 1) div 2, so the fold stays
# in exact integer arithmetic.
_CARRY_FOLD = """
aggregate(
  hist,
  named_struct('cp', CAST(-1000 AS INT), 'd', CAST(0 AS BIGINT),
               'out', CAST(array() AS ARRAY<STRUCT<checkpoint: INT, gap: BIGINT, deuda_acumulada: BIGINT>>)),
  (acc, x) -> named_struct(
      'cp', x.checkpoint,
      'd', CASE WHEN x.gap > 0 THEN x.gap + (CASE WHEN acc.cp = x.checkpoint - 10 THEN acc.d + (acc.d + 1) div 2 ELSE 0 END)
                ELSE CAST(0 AS BIGINT) END,
      'out', array_append(acc.out, named_struct(
          'checkpoint', x.checkpoint, 'gap', x.gap,
          'deuda_acumulada', CASE WHEN x.gap > 0 THEN x.gap + (CASE WHEN acc.cp = x.checkpoint - 10 THEN acc.d + (acc.d + 1) div 2 ELSE 0 END)
                                  ELSE CAST(0 AS BIGINT) END))),
  acc -> acc.out)
"""


def debt_carry_history(ledger: DataFrame, rounds: DataFrame) -> DataFrame:
    """Compounding debt per account over all its checkpoints (an ordered fold per
    account; one account's checkpoints are few, so its history fits one row)."""
    e = numbered_entries(ledger.filter(F.col("id_recurso").isNotNull()), rounds, "id_pais", "id_recurso",
                         "deuda_generada")
    e = e.filter(is_checkpoint("numero"))
    gaps = e.groupBy(*ACCOUNT, F.col("numero").cast("int").alias("checkpoint")).agg(
        F.sum("deuda_generada").cast("long").alias("gap"))
    hist = gaps.groupBy(*ACCOUNT).agg(F.array_sort(F.collect_list(F.struct("checkpoint", "gap"))).alias("hist"))
    folded = hist.select(*ACCOUNT, F.explode(F.expr(_CARRY_FOLD)).alias("h"))
    return folded.select(*ACCOUNT, "h.checkpoint", "h.gap", "h.deuda_acumulada")


SETTLEMENT_KINDS = ("consumo", "consumo_pbn")


def debt_counter(countries: DataFrame, ledger: DataFrame, rounds: DataFrame) -> DataFrame:
    """Each country's debt counter after the settlements of its game's latest
    checkpoint: each settlement in debt adds one, a clean one resets it."""
    e = numbered_entries(ledger.filter(F.col("tipo_registro").isin(*SETTLEMENT_KINDS)), rounds, "id_pais",
                         "id_recurso", "deuda_generada", "tipo_registro", "id_origen")
    latest = checkpoints(rounds).groupBy("codigo_partida").agg(F.max("checkpoint").alias("numero"))
    e = e.join(latest, ["codigo_partida", "numero"])
    order = [F.when(F.col("tipo_registro") == "consumo", 0).otherwise(1),
             F.col("id_origen").asc_nulls_last(), F.col("id_recurso").asc_nulls_last(),
             F.col("id_consumo_registro")]
    e = e.withColumn("_pos", F.row_number().over(Window.partitionBy(*COUNTRY).orderBy(*order)))
    clean = F.col("deuda_generada") == 0
    per_country = e.groupBy(*COUNTRY).agg(
        F.count("*").alias("_n"),
        F.max(F.when(clean, F.col("_pos"))).alias("_last_clean"))
    after = e.join(per_country, COUNTRY).filter(
        ~clean & (F.col("_last_clean").isNull() | (F.col("_pos") > F.col("_last_clean"))))
    debts_after = after.groupBy(*COUNTRY).agg(F.count("*").alias("_after"))
    c = countries.select(*COUNTRY, "contador_rondas_deuda").dropDuplicates(COUNTRY)
    c = c.join(per_country, COUNTRY, "left").join(debts_after, COUNTRY, "left")
    contador = (F.when(F.col("_n").isNull(), F.col("contador_rondas_deuda"))
                .when(F.col("_last_clean").isNull(), F.col("contador_rondas_deuda") + F.col("_n"))
                .otherwise(F.coalesce("_after", F.lit(0))))
    return c.select(*COUNTRY, contador.cast("int").alias("contador"))


def counter_elimination(countries: DataFrame, limit: int = 3) -> DataFrame:
    """Active countries whose debt counter reached ``limit`` become eliminated."""
    c = countries.dropDuplicates(COUNTRY)
    hit = (F.col("estado") == "ACTIVO") & (F.col("contador_rondas_deuda") >= limit)
    hit = F.coalesce(hit, F.lit(False))
    return c.select(*COUNTRY, F.when(hit, F.lit("ELIMINADO")).otherwise(F.col("estado")).alias("estado"),
                    hit.alias("cambiado"))


def latest_rounds(rounds: DataFrame) -> DataFrame:
    """Per game, its round with the highest id: ``codigo_partida, id_ronda, numero``."""
    best = rounds.groupBy("codigo_partida").agg(F.max(F.struct("id_ronda", "numero")).alias("r"))
    return best.select("codigo_partida", "r.id_ronda", "r.numero")


def suspended_resources(ledger: DataFrame, rounds: DataFrame) -> DataFrame:
    """Accounts flagged 'S' for suspended production in each game's latest round."""
    latest = latest_rounds(rounds).select("codigo_partida", "id_ronda")
    e = ledger.filter((F.col("produccion_suspendida") == "S") & F.col("id_recurso").isNotNull())
    return e.join(latest, ["codigo_partida", "id_ronda"]).select(
        "codigo_partida", "id_ronda", "id_recurso", "id_pais").distinct()


def round_resource_summary(ledger: DataFrame, rounds: DataFrame) -> DataFrame:
    """Per game, round number and resource: produced, consumed, owed, entries,
    countries and suspended entries."""
    r = rounds.select("id_ronda", "codigo_partida", "numero")
    e = unique_entries(ledger, "codigo_partida", "id_ronda", "id_recurso", "id_pais", "unidades_producidas",
                       "unidades_consumidas", "deuda_generada", "produccion_suspendida")
    e = e.join(r, ["id_ronda", "codigo_partida"])
    per_country = e.groupBy("codigo_partida", "numero", "id_recurso", "id_pais").agg(
        F.sum("unidades_producidas").alias("p"), F.sum("unidades_consumidas").alias("c"),
        F.sum("deuda_generada").alias("d"), F.count("*").alias("n"),
        F.count(F.when(F.col("produccion_suspendida") == "S", 1)).alias("s"))
    return per_country.groupBy("codigo_partida", "numero", "id_recurso").agg(
        F.sum("p").cast("long").alias("producidas"), F.sum("c").cast("long").alias("consumidas"),
        F.sum("d").cast("long").alias("deuda"), F.sum("n").cast("long").alias("entradas"),
        F.count("id_pais").alias("paises"), F.sum("s").cast("long").alias("suspendidas"))


def late_ledger_entries(ledger: DataFrame, rounds: DataFrame) -> DataFrame:
    """Entries recorded after a later round of the same game had been recorded.

    The running maximum of round numbers by entry id is a chunked prefix scan, so the
    busiest game is not sorted in a single task."""
    e = numbered_entries(ledger, rounds).select("id_consumo_registro", "codigo_partida", "numero")
    e = prefix_max_before(e, ["codigo_partida"], "id_consumo_registro", "numero", "numero_visto")
    late = e.filter(F.col("numero_visto") > F.col("numero"))
    return late.select("id_consumo_registro", "codigo_partida", F.col("numero").cast("int"),
                       F.col("numero_visto").cast("int"),
                       (F.col("numero_visto") - F.col("numero")).cast("int").alias("rondas_tarde"))


def checkpoint_debt_report(ledger: DataFrame, rounds: DataFrame) -> DataFrame:
    """Per game and checkpoint: total debt and countries and accounts owing."""
    e = numbered_entries(ledger, rounds, "id_pais", "id_recurso", "deuda_generada").filter(is_checkpoint("numero"))
    owing = F.col("deuda_generada") > 0
    per_account = e.groupBy("codigo_partida", "numero", "id_pais", "id_recurso").agg(
        F.sum("deuda_generada").alias("d"), F.max(owing.cast("int")).alias("owes"))
    per_country = per_account.groupBy("codigo_partida", "numero", "id_pais").agg(
        F.sum("d").alias("d"), F.sum("owes").alias("accounts"), F.max("owes").alias("owes"))
    per_cp = per_country.groupBy("codigo_partida", F.col("numero").alias("checkpoint")).agg(
        F.sum("d").alias("deuda_total"), F.sum("owes").alias("paises_con_deuda"),
        F.sum("accounts").alias("cuentas_con_deuda"))
    out = checkpoints(rounds).join(per_cp, ["codigo_partida", "checkpoint"], "left")
    z = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
    return out.select("codigo_partida", F.col("checkpoint").cast("int"), z("deuda_total"),
                      z("paises_con_deuda"), z("cuentas_con_deuda"))
