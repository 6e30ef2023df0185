"""Brute-force DuckDB reference queries for models that have an exact solution."""

from quotemill.plans.shared_sql import BARS

COMOVEMENT_GROUPS = f"""WITH RECURSIVE {BARS}, grid AS (
    SELECT symbol, unnest((SELECT list(date) FROM calendar)) AS date
    FROM (SELECT symbol FROM moves GROUP BY symbol HAVING count(*) >= 60)
), centred AS (
    SELECT symbol, date, coalesce(pct, 0) - avg(coalesce(pct, 0)) OVER (PARTITION BY symbol) AS move
    FROM grid LEFT JOIN moves USING (symbol, date)
), series AS (
    SELECT symbol, list(move ORDER BY date) AS vector
    FROM centred GROUP BY symbol HAVING min(move) < max(move)
), links AS (
    SELECT a.symbol, b.symbol AS other
    FROM series a JOIN series b ON list_cosine_similarity(a.vector, b.vector) >= 0.9
), reached(origin, symbol) AS (
    SELECT symbol, symbol FROM series
    UNION SELECT origin, other FROM reached JOIN links USING (symbol)
)
SELECT origin AS symbol, min(reached.symbol) AS group_symbol, count(*) AS group_size
FROM reached GROUP BY origin"""
