-- unit_price_outliers: DuckDB statement of the same result over the stored tables.
WITH cur AS (
  SELECT t.* FROM trade_lines t
  JOIN (SELECT source_file, max(release_at) AS release_at FROM trade_lines GROUP BY source_file) l
    USING (source_file, release_at)
)
, p AS (SELECT source_file, line_no, product_code, flow, fob / kg AS price FROM cur WHERE kg > 0 AND fob > 0),
big AS (SELECT product_code, flow FROM p GROUP BY ALL HAVING count(*) >= 20),
q AS (SELECT p.* FROM p JOIN big ON p.product_code IS NOT DISTINCT FROM big.product_code AND p.flow = big.flow),
med AS (SELECT product_code, flow, median(price) AS m FROM q GROUP BY ALL),
d AS (SELECT q.*, med.m, abs(q.price - med.m) AS dev FROM q JOIN med ON q.product_code IS NOT DISTINCT FROM med.product_code AND q.flow = med.flow),
mad AS (SELECT product_code, flow, median(dev) AS mad FROM d GROUP BY ALL)
SELECT d.source_file, d.line_no, d.product_code, d.flow, d.price, d.m AS median_price, mad.mad, d.dev / mad.mad AS score
FROM d JOIN mad ON d.product_code IS NOT DISTINCT FROM mad.product_code AND d.flow = mad.flow
WHERE mad.mad > 0 AND d.dev > 5 * mad.mad
