WITH totals AS (
  SELECT y.supplier AS id, CAST(sum(CAST(y.quan AS BIGINT) * p.weight) AS BIGINT) AS total_weight
  FROM shop_supply y JOIN shop_parts p ON y.part = p.id GROUP BY y.supplier
), located AS (
  SELECT s.id, s.name, lower(trim(c.state)) AS state
  FROM shop_suppliers s JOIN shop_cities c ON s.city = c.id WHERE c.state IS NOT NULL
), ranked AS (
  SELECT l.state, row_number() OVER (PARTITION BY l.state ORDER BY t.total_weight DESC, l.id) AS rank,
         l.id, l.name, t.total_weight
  FROM located l JOIN totals t USING (id) WHERE t.total_weight IS NOT NULL
)
SELECT state, CAST(rank AS INTEGER) AS rank, id, name, total_weight FROM ranked WHERE rank <= 3
