"""Approximate reports stay within their stated tolerances of exact figures."""

from helpers import duck
from ledgerlens import jobs


def test_daily_active_senders_within_five_percent(spark, sf001):
    exact = {str(d): (n, m) for d, n, m in duck(sf001).sql("""
        WITH m AS (SELECT DISTINCT ON (_id) * FROM messages WHERE "timestamp" IS NOT NULL AND remitente_alias IS NOT NULL)
        SELECT CAST(timezone('UTC', "timestamp") AS DATE), count(DISTINCT remitente_alias), count(*) FROM m GROUP BY 1""").fetchall()}
    got = {str(r.dia): (r.remitentes_aprox, r.mensajes) for r in jobs.approx_daily_active_senders(spark, sf001).collect()}
    assert set(got) == set(exact)
    for day, (approx, msgs) in got.items():
        assert abs(approx - exact[day][0]) <= 0.05 * exact[day][0]
        assert msgs == exact[day][1]


def test_heavy_hitters(spark, sf001):
    rows = duck(sf001).sql("""
        WITH m AS (SELECT DISTINCT ON (_id) * FROM messages WHERE remitente_alias IS NOT NULL)
        SELECT remitente_alias, count(*) FROM m GROUP BY 1""").fetchall()
    exact = dict(rows)
    n = sum(exact.values())
    got = {r.alias: r.mensajes_aprox for r in jobs.approx_top_senders(spark, sf001).collect()}
    assert {a for a, c in exact.items() if c > 0.005 * n} <= set(got)
    assert not {a for a, c in exact.items() if c < 0.004 * n} & set(got)
    assert all(abs(got[a] - exact[a]) <= 0.001 * n for a in got)


def test_balance_quantiles_rank_error(spark, sf001):
    values = {}
    for game, kind, qty in duck(sf001).sql("""
        WITH a AS (SELECT DISTINCT codigo_partida, id_pais, id_recurso, cantidad FROM balances),
        k AS (SELECT DISTINCT ON (codigo_partida, id_recurso) codigo_partida, id_recurso, tipo_recurso FROM resource_catalog)
        SELECT a.codigo_partida, k.tipo_recurso, a.cantidad FROM a LEFT JOIN k USING (codigo_partida, id_recurso)""").fetchall():
        values.setdefault((game, kind), []).append(qty)
    for r in jobs.approx_balance_quantiles(spark, sf001).collect():
        vals = sorted(values[(r.codigo_partida, r.tipo_recurso)])
        n = len(vals)
        assert r.cuentas == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in vals
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert min(abs(k - q * n) for k in ranks) <= max(1, 0.01 * n) + 1
