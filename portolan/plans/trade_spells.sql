-- trade_spells: DuckDB statement of the same result over the stored tables.
WITH cur AS (
  SELECT t.* FROM trade_lines t
  JOIN (SELECT source_file, max(release_at) AS release_at FROM trade_lines GROUP BY source_file) l
    USING (source_file, release_at)
)
, active AS (
  SELECT flow, product_code, country_code, year * 12 + month - 1 AS slot, sum(fob) AS fob FROM cur
  WHERE month BETWEEN 1 AND 12 AND product_code IS NOT NULL AND country_code IS NOT NULL GROUP BY ALL
),
marked AS (
  SELECT *, CASE WHEN lag(slot) OVER w = slot - 1 THEN 0 ELSE 1 END AS begins, max(slot) OVER (PARTITION BY flow) AS latest
  FROM active WINDOW w AS (PARTITION BY flow, product_code, country_code ORDER BY slot)
),
numbered AS (SELECT *, sum(begins) OVER (PARTITION BY flow, product_code, country_code ORDER BY slot) AS spell FROM marked)
SELECT flow, product_code, country_code, min(slot) // 12 * 100 + min(slot) % 12 + 1 AS first_period,
       max(slot) // 12 * 100 + max(slot) % 12 + 1 AS last_period, count(*) AS months, coalesce(sum(fob), 0) AS fob,
       max(slot) = any_value(latest) AS ongoing
FROM numbered GROUP BY flow, product_code, country_code, spell
