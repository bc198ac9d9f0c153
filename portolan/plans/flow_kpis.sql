-- flow_kpis: DuckDB statement of the same result over the stored tables.
WITH cur AS (
  SELECT t.* FROM trade_lines t
  JOIN (SELECT source_file, max(release_at) AS release_at FROM trade_lines GROUP BY source_file) l
    USING (source_file, release_at)
)
SELECT f.flow, coalesce(sum(c.fob), 0) AS fob, coalesce(sum(c.kg), 0) AS kg,
       CAST(count(c.flow) AS BIGINT) AS rows, coalesce(sum(c.quantity), 0) AS quantity,
       CASE WHEN coalesce(sum(c.kg), 0) = 0 THEN 0 ELSE coalesce(sum(c.fob), 0) / sum(c.kg) END AS avg_price,
       CASE WHEN f.flow = 'imp' THEN coalesce(sum(c.fob + c.freight + c.insurance), 0) END AS cif,
       CASE WHEN f.flow = 'imp' THEN coalesce(sum(c.fob + c.freight + c.insurance), 0) - coalesce(sum(c.fob), 0) END AS cif_minus_fob
FROM (VALUES ('exp'), ('imp')) f(flow) LEFT JOIN cur c ON c.flow = f.flow
GROUP BY f.flow
