"""Runnable jobs: each takes a Spark session and a data folder holding the stored
tables (``<name>.parquet``) and returns the job's result DataFrame.

Jobs that change tables write their outputs under the session's shared work folder
(``spark.checkpoint.dir``) unless an output folder is given.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.ids import assign_ids
from ledgerlens.operators.settlement import apply_changes
from ledgerlens.operators.tables import append_rows, keyed_delete, materialize, output_folder, write_table
from ledgerlens.plans import chats as chat_plans
from ledgerlens.plans import (approx, conduct, ingest, ledger, negotiation, people, production, replay, reports, requests,
                              risk, rounds, validation)
from ledgerlens.streaming import jobs as stream_jobs
from ledgerlens.plans import messages as msg_plans
from ledgerlens.sources import Tables
from ledgerlens.sources.schemas import TABLE_SCHEMAS
from ledgerlens.sources.state import versions, write_version
from ledgerlens.sources.tables import read_table


# ---------------------------------------------------------------- chat messages

def public_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return msg_plans.public_feed(Tables(spark, data_dir).raw("messages"))


def top_sender_per_chat(spark: SparkSession, data_dir: str) -> DataFrame:
    return msg_plans.top_sender_per_chat(Tables(spark, data_dir).raw("messages"))


def private_thread(spark: SparkSession, data_dir: str) -> DataFrame:
    return msg_plans.private_thread(Tables(spark, data_dir).raw("messages"))


def chat_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return msg_plans.chat_timeline(Tables(spark, data_dir).raw("messages"))


def private_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    return msg_plans.private_pair(Tables(spark, data_dir).raw("messages"))


def sent_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return msg_plans.sent_by_user(Tables(spark, data_dir).raw("messages"))


def received_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return msg_plans.received_by_user(Tables(spark, data_dir).raw("messages"))


def sender_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return msg_plans.sender_counts(Tables(spark, data_dir).raw("messages"))


def private_inbox(spark: SparkSession, data_dir: str) -> DataFrame:
    return msg_plans.private_inbox(Tables(spark, data_dir).raw("messages"))


def messages_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return msg_plans.messages_by_state(Tables(spark, data_dir).raw("messages"))


def messages_by_content_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return msg_plans.messages_by_content_type(Tables(spark, data_dir).raw("messages"))


def chat_activity_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return msg_plans.chat_activity_daily(Tables(spark, data_dir).raw("messages"))


def abuse_report_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return msg_plans.abuse_report_summary(Tables(spark, data_dir).raw("messages"))


def moderation_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    return msg_plans.moderation_queue(Tables(spark, data_dir).raw("messages"))


def trade_proposal_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return msg_plans.trade_proposal_items(Tables(spark, data_dir).raw("messages"))


def top_liked_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return msg_plans.top_liked_messages(Tables(spark, data_dir).raw("messages"))


def like_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return msg_plans.like_pairs(Tables(spark, data_dir).raw("messages"))


def emoji_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return msg_plans.emoji_usage(Tables(spark, data_dir).raw("messages"))


def reconcile_chat_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return msg_plans.reconcile_chat_counters(t.chats(), t.raw("messages"))


# ---------------------------------------------------------------- chat documents

def chats_by_creation(spark: SparkSession, data_dir: str) -> DataFrame:
    return chat_plans.chats_by_creation(Tables(spark, data_dir).chats())


def chats_by_last_message(spark: SparkSession, data_dir: str) -> DataFrame:
    return chat_plans.chats_by_last_message(Tables(spark, data_dir).chats())


def active_participants(spark: SparkSession, data_dir: str) -> DataFrame:
    return chat_plans.active_participants(Tables(spark, data_dir).chats())


def check_unique_participants(spark: SparkSession, data_dir: str) -> DataFrame:
    return chat_plans.check_unique_participants(Tables(spark, data_dir).chats())


# ---------------------------------------------------------------- table checks

def _relational(t: Tables) -> dict[str, DataFrame]:
    names = ["resource_catalog", "rounds", "countries", "balances", "memberships", "achievements",
             "building_lines", "transports", "resource_ledger", "game_requests", "messages", "chats"]
    return {n: t.raw(n) for n in names}


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.check_primary_keys(_relational(Tables(spark, data_dir)))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.check_foreign_keys(_relational(Tables(spark, data_dir)))


def check_enums(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.check_enums(_relational(Tables(spark, data_dir)))


def check_required_and_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.check_required_and_lengths(_relational(Tables(spark, data_dir)))


def check_unique_and_row_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return validation.check_unique_and_row_rules(t.raw("countries"), t.raw("rounds"))


def validate_relational_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.validate_relational_tables(_relational(Tables(spark, data_dir)))


# ---------------------------------------------------------------- ledger analytics

def window_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ledger.window_consumption(t.raw("resource_ledger"), t.rounds(), t.balances())


def pbn_shortfall(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ledger.pbn_shortfall(t.raw("resource_ledger"), t.rounds(), t.balances(), t.countries(), t.catalog())


def classify_staples(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.classify_staples(Tables(spark, data_dir).catalog())


def staple_shortfall(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ledger.staple_shortfall(t.raw("resource_ledger"), t.rounds(), t.balances(), t.countries(), t.catalog())


def debt_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ledger.debt_restatements(t.raw("resource_ledger"), t.rounds(), t.balances(), t.countries(), t.catalog())


def debt_streak(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ledger.debt_streak(t.raw("resource_ledger"), t.rounds())


def streak_elimination(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ledger.streak_elimination(t.raw("resource_ledger"), t.rounds(), t.balances(), t.countries(),
                                     t.catalog(), t.memberships())


def debt_carry_history(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ledger.debt_carry_history(t.raw("resource_ledger"), t.rounds())


def debt_counter(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ledger.debt_counter(t.countries(), t.raw("resource_ledger"), t.rounds())


def counter_elimination(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.counter_elimination(Tables(spark, data_dir).countries())


def suspended_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ledger.suspended_resources(t.raw("resource_ledger"), t.rounds())


def round_resource_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ledger.round_resource_summary(t.raw("resource_ledger"), t.rounds())


def late_ledger_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ledger.late_ledger_entries(t.raw("resource_ledger"), t.rounds())


def checkpoint_debt_report(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ledger.checkpoint_debt_report(t.raw("resource_ledger"), t.rounds())


# ---------------------------------------------------------------- production and stock

def base_production(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return production.base_production(t.balances(), t.catalog(), t.countries())


def charge_upkeep(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return production.charge_upkeep(t.building_lines(), t.balances(), t.catalog())


def active_production(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return production.active_production(t.building_lines(), t.balances(), t.catalog())


def building_production(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return production.building_production(t.building_lines(), t.balances(), t.raw("resource_ledger"), t.rounds())


def periodic_grant(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return production.periodic_grant(t.balances(), t.catalog(), t.raw("resource_ledger"), t.rounds())


def settle_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return production.settle_consumption(t.balances(), t.catalog(), t.countries())


def cap_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return production.cap_balances(t.balances(), t.raw("resource_ledger"), t.rounds(), t.catalog())


def flag_overproduction(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return production.flag_overproduction(t.raw("resource_ledger"), t.balances(), t.catalog())


def explode_rewards(spark: SparkSession, data_dir: str) -> DataFrame:
    return production.explode_rewards(Tables(spark, data_dir).achievements())


def admit_cost_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return production.admit_cost_lines(t.building_lines(), t.balances(), t.catalog())


def build_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return production.build_quotes(t.raw("game_requests"), t.building_lines(), t.balances())


# ---------------------------------------------------------------- reports

def medals_per_player(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return reports.medals_per_player(t.raw("memberships"), t.raw("countries"), t.raw("achievements"))


def players_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return reports.players_per_country(t.raw("countries"), t.raw("memberships"))


def country_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return reports.country_standings(t.raw("countries"), t.raw("balances"))


def building_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.building_inventory(Tables(spark, data_dir).raw("building_lines"))


def game_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return reports.game_overview(t.raw("countries"), t.raw("rounds"), t.raw("memberships"), t.raw("messages"))


def chat_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return conduct.chat_rule_violations(t.raw("messages"), t.raw("chats"))


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return people.linked_accounts(t.raw("user_rows"), t.memberships())


def proposal_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return negotiation.proposal_outcomes(t.raw("messages"), t.memberships(), t.raw("game_requests"), t.rounds())


def player_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return reports.player_activity(t.raw("memberships"), t.raw("messages"), t.raw("countries"),
                                   t.raw("achievements"))


# ---------------------------------------------------------------- request settlement

def _ledgers(t: Tables) -> requests.Ledgers:
    return requests.Ledgers(
        requests=t.raw("game_requests"), balances=t.raw("balances"), catalog=t.raw("resource_catalog"),
        building_lines=t.raw("building_lines"), transports=t.raw("transports"), countries=t.raw("countries"),
        achievements=t.raw("achievements"), memberships=t.raw("memberships"))


def _new_buildings(accepted: DataFrame, t: Tables) -> DataFrame:
    """Accepted builds as rows of the buildings table, under new ids and without lines."""
    numbered = assign_ids(accepted, t.raw("building_lines"), "id_construccion", ["codigo_partida"], ["seq"])
    return numbered.select(
        "id_construccion", "codigo_partida", "id_pais", "id_construccion_tipo", "categoria",
        F.lit(None).cast("string").alias("tipo_linea"), F.lit(None).cast("long").alias("id_recurso"),
        F.lit(None).cast("long").alias("cantidad"))


def settle_build_requests(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Settle builds; writes decisions, new balances and new buildings."""
    t = Tables(spark, data_dir)
    decisions, balances, new_buildings = requests.settle_build_requests(_ledgers(t))
    out = output_folder(spark, out_dir, "settle_build_requests")
    decided = write_table(decisions, f"{out}/decisions")
    write_table(balances, f"{out}/balances")
    write_table(_new_buildings(new_buildings, t), f"{out}/building_lines_new")
    return decided.select("seq", "codigo_partida", "id_pais", "status", "error_code")


def settle_barter_requests(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Settle barters; writes decisions, new balances, trade headers and legs."""
    t = Tables(spark, data_dir)
    decisions, balances, headers, legs = requests.settle_barter_requests(_ledgers(t))
    out = output_folder(spark, out_dir, "settle_barter_requests")
    decided = write_table(decisions, f"{out}/decisions")
    write_table(balances, f"{out}/balances")
    write_table(headers, f"{out}/trades")
    write_table(legs, f"{out}/trade_legs")
    return decided.select("seq", "codigo_partida", "status", "error_code")


def settle_award_requests(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Settle achievement claims; writes decisions, new balances and new achievements."""
    t = Tables(spark, data_dir)
    decisions, balances, achieved = requests.settle_award_requests(_ledgers(t))
    out = output_folder(spark, out_dir, "settle_award_requests")
    decided = write_table(decisions, f"{out}/decisions")
    write_table(balances, f"{out}/balances")
    write_table(achieved, f"{out}/achievements_new")
    return decided.select("seq", "codigo_partida", "id_pais", "status", "error_code")


def settle_all_requests(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Settle every kind of request in one arrival order; writes decisions, new balances, new
    buildings and achievements, trade headers and legs."""
    t = Tables(spark, data_dir)
    done = requests.settle_requests(_ledgers(t))
    out = output_folder(spark, out_dir, "settle_all_requests")
    decided = write_table(done.decisions, f"{out}/decisions")
    write_table(done.balances, f"{out}/balances")
    write_table(_new_buildings(done.buildings, t), f"{out}/building_lines_new")
    write_table(done.achievements, f"{out}/achievements_new")
    write_table(done.trades, f"{out}/trades")
    write_table(done.legs, f"{out}/trade_legs")
    return decided


def trade_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Barters and units per game, giving country, receiving country and resource."""
    return requests.trade_flows(requests.settle_requests(_ledgers(Tables(spark, data_dir))).legs)


def request_outcome_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted and refused requests per game, kind and code, each kind settled alone."""
    ledgers = _ledgers(Tables(spark, data_dir))
    builds = requests.settle_build_requests(ledgers)[0]
    barters = requests.settle_barter_requests(ledgers)[0]
    awards = requests.settle_award_requests(ledgers)[0]
    return requests.request_outcome_summary(builds, barters, awards)


# ---------------------------------------------------------------- ingestion

def ingest_resource_ledger(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the clean ledger and the quarantined entries with their reason."""
    t = Tables(spark, data_dir)
    checked = ingest.ledger_checks(t.raw("resource_ledger"), t.raw("rounds"), t.raw("balances"))
    out = output_folder(spark, out_dir, "ingest_resource_ledger")
    checked = write_table(checked, f"{out}/_checked")
    write_table(checked.filter(F.col("motivo").isNotNull()), f"{out}/quarantine")
    clean = write_table(checked.filter(F.col("motivo").isNull()).drop("motivo"), f"{out}/resource_ledger")
    return clean


def ingest_messages(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the typed message table (all nested fields, by UTC day) and the quarantine."""
    m = Tables(spark, data_dir).raw("messages").dropDuplicates(["_id"])
    out = output_folder(spark, out_dir, "ingest_messages")
    ok = ingest.valid_message()
    write_table(m.filter(~ok), f"{out}/quarantine")
    typed = write_table(m.filter(ok).withColumn("dia", F.to_date("timestamp")), f"{out}/messages", ["dia"])
    return ingest.message_columns(typed)


def ingest_message_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write exported JSON messages as a typed message table, and unreadable texts with their
    line to the quarantine."""
    found, unreadable = ingest.exported_messages(Tables(spark, data_dir).raw("message_export"))
    out = output_folder(spark, out_dir, "ingest_message_export")
    write_table(unreadable, f"{out}/quarantine")
    typed = write_table(found, f"{out}/messages")
    return ingest.message_columns(typed, F.col("contenido.texto").alias("mensaje"))


def ingest_users(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                 now: str = "2027-01-01 00:00:00") -> DataFrame:
    """Write users, players and administrators from registrations that arrived as text, and the
    refused lines with their reason. ``now`` is the date of registrations without one."""
    admitted, refused = ingest.admitted_users(Tables(spark, data_dir).raw("user_rows"), F.lit(now))
    out = output_folder(spark, out_dir, "ingest_users")
    write_table(refused, f"{out}/quarantine")
    users = write_table(admitted, f"{out}/_admitted").select(*TABLE_SCHEMAS["user_rows"].names)
    write_table(users.drop("linea", "rol"), f"{out}/users")
    write_table(users.where("rol = 'jugador'").select("alias"), f"{out}/players")
    write_table(users.where("rol = 'administrador'").select("alias"), f"{out}/administrators")
    return users


def ingest_chats(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the typed chat table and return chats with participant counts."""
    chats = Tables(spark, data_dir).raw("chats")
    out = output_folder(spark, out_dir, "ingest_chats")
    return ingest.ingest_chats_summary(write_table(chats, f"{out}/chats"))


# ---------------------------------------------------------------- streaming

def stream_ingest_messages(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = output_folder(spark, out_dir, "stream_ingest_messages")
    src = stream_jobs.message_stream(spark, stream_jobs.table_path(data_dir, "messages"))
    stream_jobs.stream_ingest_messages(src, out)
    return stream_jobs.ingested_messages(spark, out)


def stream_chat_counters(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = output_folder(spark, out_dir, "stream_chat_counters")
    stream_jobs.stream_chat_counters(stream_jobs.message_stream(spark, stream_jobs.table_path(data_dir, "messages")), out)
    return stream_jobs.current_table(spark, out, ["chat_id"]).select(
        "chat_id", "mensajes", "publicos", "privados", "likes", "denuncias", "ultimo")


def stream_top_senders(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = output_folder(spark, out_dir, "stream_top_senders")
    stream_jobs.stream_top_senders(stream_jobs.message_stream(spark, stream_jobs.table_path(data_dir, "messages")), out)
    return stream_jobs.current_table(spark, f"{out}/leaders", ["chat_id"]).select(
        "chat_id", "alias", "mensajes_enviados")


def stream_ledger_debt_totals(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = output_folder(spark, out_dir, "stream_ledger_debt_totals")
    src = stream_jobs.ledger_stream(spark, stream_jobs.table_path(data_dir, "resource_ledger"))
    stream_jobs.stream_ledger_debt_totals(src, out)
    return stream_jobs.current_table(spark, out, ["codigo_partida", "id_pais"]).select(
        "codigo_partida", "id_pais", "deuda", "consumidas", "producidas", "entradas")


def stream_hourly_activity(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = output_folder(spark, out_dir, "stream_hourly_activity")
    stream_jobs.stream_hourly_activity(stream_jobs.message_stream(spark, stream_jobs.table_path(data_dir, "messages")), out)
    return stream_jobs.current_table(spark, out, ["chat_id", "hora"]).select("chat_id", "hora", "mensajes", "remitentes")


# ---------------------------------------------------------------- approximate and learned

def approx_daily_active_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_daily_active_senders(Tables(spark, data_dir).raw("messages"))


def approx_top_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_top_senders(Tables(spark, data_dir).raw("messages"))


def approx_balance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return approx.approx_balance_quantiles(t.raw("balances"), t.raw("resource_catalog"))


def moderation_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.moderation_risk_scores(Tables(spark, data_dir).raw("messages"))[0]


# ---------------------------------------------------------------- writes of single-step jobs

def _caps(t: Tables) -> DataFrame:
    return t.catalog().select("id_recurso", "codigo_partida", (F.col("limite_produccion") * 3).alias("cap"))


def _appended(like: DataFrame, path: str) -> DataFrame:
    """Rows that earlier runs appended at ``path``, with the columns of ``like``; none
    before the first run."""
    spark = like.sparkSession
    try:
        return spark.read.schema(like.schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], like.schema)


def _ledger_so_far(t: Tables, out: str) -> DataFrame:
    """The stored ledger plus entries a previous run appended under ``out``."""
    stored = t.raw("resource_ledger")
    return stored.unionByName(_appended(stored, f"{out}/resource_ledger_new")).dropDuplicates(["id_consumo_registro"])


def _log_once(t: Tables, new: DataFrame, out: str) -> DataFrame:
    """Append ledger entries, except those that an earlier run under ``out`` logged for the
    same account, round, kind and origin. Returns all entries appended so far."""
    path, stored = f"{out}/resource_ledger_new", t.raw("resource_ledger")
    done = _appended(stored, path)
    same = [new[c].eqNullSafe(done[c]) for c in
            ("codigo_partida", "id_pais", "id_recurso", "id_ronda", "tipo_registro", "id_origen")]
    append_rows(rounds.number_entries(new.join(done, same, "left_anti"), stored.unionByName(done)), path)
    return _appended(stored, path)


def _credit_and_log(t: Tables, rows: DataFrame, kind: str, out: str, origin=None) -> None:
    """Log one entry per produced amount, then write the opening balances credited, up to
    the storage cap, with every entry logged under ``out``. A second run logs nothing and
    keeps the credits, and it completes a run that broke off in between."""
    logged = _log_once(t, rounds.entries(rows, kind, produced=F.col("unidades_producidas"), origin=origin), out)
    credits = logged.filter(F.col("tipo_registro") == kind).select(
        *rounds.ACCOUNT, F.col("id_ronda").alias("seq"), F.coalesce("id_origen", F.lit(0)).cast("long").alias("pos"),
        F.col("unidades_producidas").cast("long").alias("delta"))
    write_table(apply_changes(t.balances(), credits, _caps(t)), f"{out}/balances")


def _log_debts(t: Tables, rows: DataFrame, kind: str, out: str) -> None:
    """Log one debt entry per shortfall row at its checkpoint round. The units consumed are
    in the ledger already, so these entries repeat none."""
    at = t.rounds().filter(F.col("numero").isNotNull()).groupBy("codigo_partida", F.col("numero").alias("checkpoint")).agg(
        F.max("id_ronda").alias("id_ronda"))
    r = rows.join(at, ["codigo_partida", "checkpoint"])
    _log_once(t, rounds.entries(r, rounds.debt_kind(kind), debt=F.col("deuda")), out)


def building_production_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Credit and log production-building yields of each game's latest round."""
    t = Tables(spark, data_dir)
    out = output_folder(spark, out_dir, "building_production")
    rows = production.building_production(t.building_lines(), t.balances(), _ledger_so_far(t, out), t.rounds())
    rows = write_table(rows, f"{out}/_rows")
    _credit_and_log(t, rows, "produccion_construccion", out, F.col("id_construccion"))
    return rows


def periodic_grant_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Grant and log the checkpoint PBN allowance once per account and round."""
    t = Tables(spark, data_dir)
    out = output_folder(spark, out_dir, "periodic_grant")
    rows = production.periodic_grant(t.balances(), t.catalog(), _ledger_so_far(t, out), t.rounds())
    rows = write_table(rows, f"{out}/_rows")
    _credit_and_log(t, rows, "pbn", out)
    return rows


def pbn_shortfall_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """PBN shortfall debts, appended to the ledger at their checkpoint rounds."""
    t = Tables(spark, data_dir)
    out = output_folder(spark, out_dir, "pbn_shortfall")
    rows = write_table(ledger.pbn_shortfall(t.ledger(), t.rounds(), t.balances(), t.countries(), t.catalog()),
                       f"{out}/_rows")
    _log_debts(t, rows, "consumo_pbn", out)
    return rows


def staple_shortfall_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Food and energy shortfall debts, appended to the ledger at their checkpoint rounds."""
    t = Tables(spark, data_dir)
    out = output_folder(spark, out_dir, "staple_shortfall")
    rows = write_table(ledger.staple_shortfall(t.ledger(), t.rounds(), t.balances(), t.countries(), t.catalog()),
                       f"{out}/_rows")
    _log_debts(t, rows, "consumo", out)
    return rows


def streak_elimination_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Eliminate countries on long staple-debt streaks: drop their seats, log the removal."""
    t = Tables(spark, data_dir)
    out = output_folder(spark, out_dir, "streak_elimination")
    rows = write_table(ledger.streak_elimination(t.ledger(), t.rounds(), t.balances(), t.countries(),
                                                 t.catalog(), t.memberships()), f"{out}/_rows")
    write_table(t.raw("memberships").join(rows.select("codigo_partida", "id_pais"), ["codigo_partida", "id_pais"],
                                          "left_anti"), f"{out}/memberships")
    at = t.rounds().filter(F.col("numero").isNotNull()).groupBy("codigo_partida", F.col("numero").alias("checkpoint")).agg(
        F.max("id_ronda").alias("id_ronda"))
    removed = rows.join(at, ["codigo_partida", "checkpoint"]).withColumn("id_recurso", F.lit(None).cast("long"))
    _log_once(t, rounds.entries(removed, "eliminacion"), out)
    return rows


def _rewrite_countries(t: Tables, updates: DataFrame, column: str, out: str) -> None:
    c = t.raw("countries").join(updates.select("codigo_partida", "id_pais", F.col(column).alias("_v")),
                                ["codigo_partida", "id_pais"], "left")
    c = c.withColumn(column, F.coalesce("_v", F.col(column))).drop("_v")
    write_table(c.select(*t.raw("countries").columns), f"{out}/countries")


def debt_counter_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """New debt counters, written into the countries table."""
    t = Tables(spark, data_dir)
    out = output_folder(spark, out_dir, "debt_counter")
    rows = write_table(ledger.debt_counter(t.countries(), t.ledger(), t.rounds()), f"{out}/_rows")
    _rewrite_countries(t, rows.withColumnRenamed("contador", "contador_rondas_deuda"), "contador_rondas_deuda", out)
    return rows


def counter_elimination_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """New country states, written into the countries table."""
    t = Tables(spark, data_dir)
    out = output_folder(spark, out_dir, "counter_elimination")
    rows = write_table(ledger.counter_elimination(t.countries()), f"{out}/_rows")
    _rewrite_countries(t, rows, "estado", out)
    return rows


def charge_upkeep_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Upkeep decisions per building; paid upkeep is debited from balances."""
    t = Tables(spark, data_dir)
    out = output_folder(spark, out_dir, "charge_upkeep")
    rows = write_table(production.charge_upkeep(t.building_lines(), t.balances(), t.catalog()), f"{out}/_rows")
    debits = production.upkeep_debits(t.building_lines(), t.balances(), t.catalog())
    write_table(apply_changes(t.balances(), rounds.changes_of(debits, -F.col("debito"), 1, F.col("id_construccion")),
                              _caps(t)),
                f"{out}/balances")
    return rows


def settle_consumption_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One consumption pass: new balances written, one ledger entry per account."""
    t = Tables(spark, data_dir)
    out = output_folder(spark, out_dir, "settle_consumption")
    rows = write_table(production.settle_consumption(t.balances(), t.catalog(), t.countries()), f"{out}/_rows")
    new_bal = t.balances().join(rows.select(*ledger.ACCOUNT), ledger.ACCOUNT, "left_anti").unionByName(
        rows.select(*ledger.ACCOUNT, F.col("saldo_nuevo").alias("cantidad")))
    write_table(new_bal, f"{out}/balances")
    latest = ledger.latest_rounds(t.rounds()).select("codigo_partida", "id_ronda")
    logged = rounds.entries(rows.join(latest, "codigo_partida"), "consumo", consumed=F.col("usado"),
                            debt=F.col("deuda"), origin=F.lit(1))
    _log_once(t, logged, out)
    return rows


# ---------------------------------------------------------------- round lifecycle

def close_round_stock(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stock-style close of every game's latest round; returns the new ledger entries."""
    t = Tables(spark, data_dir)
    stock, new_entries, countries = rounds.close_round_stock(
        t.balances(), t.catalog(), t.countries(), t.building_lines(), t.rounds(), t.ledger())
    out = output_folder(spark, out_dir, "close_round_stock")
    write_table(stock, f"{out}/balances")
    write_table(countries, f"{out}/countries")
    write_table(rounds.set_turns(t.raw("games"), rounds.closed_turns(t.rounds())), f"{out}/games")
    return write_table(new_entries, f"{out}/resource_ledger_new")


def close_round_audit(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Audit-style close of every game's latest round; returns the new ledger entries."""
    t = Tables(spark, data_dir)
    stock, new_entries, stamped, seated = rounds.close_round_audit(
        t.balances(), t.catalog(), t.countries(), t.building_lines(), t.rounds(), t.raw("resource_ledger"), t.memberships())
    out = output_folder(spark, out_dir, "close_round_audit")
    write_table(stock, f"{out}/balances")
    write_table(stamped, f"{out}/rounds")
    write_table(seated, f"{out}/memberships")
    games = t.raw("games")
    write_table(rounds.set_turns(games, rounds.following_turns(games, t.rounds())), f"{out}/games")
    return write_table(new_entries, f"{out}/resource_ledger_new")


def open_next_round(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Open every game's next round (appended to rounds) and report suspended accounts."""
    t = Tables(spark, data_dir)
    out = output_folder(spark, out_dir, "open_next_round")
    opened = t.rounds().unionByName(_appended(t.rounds(), f"{out}/rounds_new"))
    new = write_table(rounds.open_next_round(opened), f"{out}/_new_rounds")
    append_rows(new, f"{out}/rounds_new")
    write_table(ledger.suspended_resources(t.ledger(), t.rounds()), f"{out}/suspended_resources")
    return new


def play_round(spark: SparkSession, data_dir: str, out_dir: str | None = None, run_key: str | None = None) -> DataFrame:
    """Play one turn of every game: settle its requests, close the latest round with the
    stock-style close and open the next one. Returns what happened in each game.

    ``out_dir`` holds the game state (see ``sources.state``). A run goes on from the latest
    version there, or from the tables in ``data_dir`` if there is none, and adds one version
    with all changed tables. Any job can read it by taking ``out_dir`` as its data folder.
    Requests that ``data_dir`` received since then are settled with those still open; decided
    ones never are again. A scheduler passes a ``run_key`` per turn: when a run is repeated
    with the same key, it returns the stored result and changes nothing."""
    out = output_folder(spark, out_dir, "play_round")
    key = run_key or uuid.uuid4().hex
    played = [version for version in versions(spark, out) if version.run_key == key]
    if played:
        return read_table(spark, played[0].tables["played_rounds"], "played_rounds")
    arrived = Tables(spark, data_dir)
    t = Tables(spark, out) if versions(spark, out) else arrived
    ledgers = _ledgers(t)
    if t is not arrived:
        waiting = ledgers.requests.unionByName(arrived.requests()).dropDuplicates(["seq"])
        ledgers.requests = keyed_delete(waiting, t.raw("request_decisions"), ["seq"])
    done = requests.settle_requests(ledgers)
    decisions, stock = materialize(done.decisions, "played-decisions"), materialize(done.balances, "played-stock")
    stock, entries, countries = rounds.close_round_stock(
        stock, t.catalog(), t.countries(), t.building_lines(), t.rounds(), t.ledger())
    stock, entries, countries = (materialize(x, "played-close") for x in (stock, entries, countries))
    opened = materialize(rounds.open_next_round(t.rounds()), "played-opening")
    version = write_version(
        spark, out, t.version, key,
        changed={"balances": _like(stock, "balances"), "countries": _like(countries, "countries"),
                 "games": rounds.set_turns(t.raw("games"), rounds.closed_turns(t.rounds())),
                 "game_requests": keyed_delete(ledgers.requests, decisions, ["seq"]),
                 "played_rounds": rounds.played_rounds(t.rounds(), decisions, stock, entries, countries, opened)},
        added={"resource_ledger": _like(entries, "resource_ledger"), "rounds": _like(opened, "rounds"),
               "building_lines": _new_buildings(done.buildings, t), "achievements": done.achievements,
               "request_decisions": decisions, "trades": done.trades, "trade_legs": done.legs})
    return read_table(spark, version.tables["played_rounds"], "played_rounds")


def _like(rows: DataFrame, table: str) -> DataFrame:
    return rows.select(*TABLE_SCHEMAS[table].names)


def cascade_delete_game(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        game: str = "PARTIDA_LIGA_ABIERTA") -> DataFrame:
    """Delete one game and its dependent rows unless cost, upkeep or yield lines block it."""
    t = Tables(spark, data_dir)
    tables = {n: t.raw(n) for n in rounds.CASCADE_TABLES}
    counts, blockers = rounds.cascade_plan(tables, game)
    blocked = not blockers.isEmpty()
    out = output_folder(spark, out_dir, "cascade_delete_game")
    if not blocked:
        for name, df in tables.items():
            write_table(df.filter(~F.col("codigo_partida").eqNullSafe(game)), f"{out}/{name}")
    estado = F.lit("BLOQUEADO" if blocked else "BORRADO")
    filas = F.lit(0).cast("long") if blocked else F.col("filas").cast("long")
    return counts.select("tabla", estado.alias("estado"), filas.alias("filas"))


def delete_eliminated_countries(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Delete eliminated countries with their dependent rows, unless some block it; writes every
    table without the deleted rows and returns the counts per country."""
    t = Tables(spark, data_dir)
    names = ["countries", *{ref.table: None for ref in rounds.OF_COUNTRY}]
    report, left = rounds.delete_eliminated_countries({name: t.raw(name) for name in names})
    out = output_folder(spark, out_dir, "delete_eliminated_countries")
    for name in names:
        write_table(left[name], f"{out}/{name}")
    return write_table(report, f"{out}/report")


def replay_round_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replay all rounds of every game from opening stock; writes the rebuilt log and
    returns it."""
    t = Tables(spark, data_dir)
    log = replay.replay_round_history(t.balances(), t.catalog(), t.countries(), t.building_lines(), t.rounds())
    out = output_folder(spark, out_dir, "replay_round_history")
    return write_table(log, f"{out}/replayed_ledger")


def inactive_players(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return reports.inactive_players(t.raw("memberships"), t.raw("messages"))


def resource_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return reports.resource_outlook(t.raw("balances"), t.raw("resource_catalog"), t.raw("countries"),
                                    t.raw("building_lines"))


def proposal_market(spark: SparkSession, data_dir: str) -> DataFrame:
    return msg_plans.proposal_market(Tables(spark, data_dir).raw("messages"))
