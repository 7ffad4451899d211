-- Joint 10-by-10 bin counts of every ordered pair of clean-cohort measures.
WITH cohort AS (
  SELECT p.parcelid, p.fips,
    CASE WHEN isnan(p.bathroomcnt) THEN NULL ELSE p.bathroomcnt END AS bathroomcnt,
    CASE WHEN isnan(p.bedroomcnt) THEN NULL ELSE p.bedroomcnt END AS bedroomcnt,
    CASE WHEN isnan(p.calculatedfinishedsquarefeet) THEN NULL ELSE p.calculatedfinishedsquarefeet END AS calculatedfinishedsquarefeet,
    CASE WHEN isnan(p.lotsizesquarefeet) THEN NULL ELSE p.lotsizesquarefeet END AS lotsizesquarefeet,
    CASE WHEN isnan(p.taxvaluedollarcnt) THEN NULL ELSE p.taxvaluedollarcnt END AS taxvaluedollarcnt
  FROM parcel_transactions t
  JOIN parcels p ON p.parcelid = t.parcelid
  WHERE p.propertylandusetypeid = 261
    AND t.transactiondate BETWEEN DATE '2017-05-01' AND DATE '2017-06-30'
),
clean AS (
  SELECT * FROM cohort
  WHERE parcelid IS NOT NULL AND fips IS NOT NULL AND bathroomcnt IS NOT NULL AND bedroomcnt IS NOT NULL AND calculatedfinishedsquarefeet IS NOT NULL AND lotsizesquarefeet IS NOT NULL AND taxvaluedollarcnt IS NOT NULL
),
numbered AS (SELECT row_number() OVER () AS rid, * FROM clean),
long AS (
  SELECT rid, 'bathroomcnt' AS c, 0 AS pos, bathroomcnt AS v FROM numbered
  UNION ALL SELECT rid, 'bedroomcnt' AS c, 1 AS pos, bedroomcnt AS v FROM numbered
  UNION ALL SELECT rid, 'calculatedfinishedsquarefeet' AS c, 2 AS pos, calculatedfinishedsquarefeet AS v FROM numbered
  UNION ALL SELECT rid, 'lotsizesquarefeet' AS c, 3 AS pos, lotsizesquarefeet AS v FROM numbered
  UNION ALL SELECT rid, 'taxvaluedollarcnt' AS c, 4 AS pos, taxvaluedollarcnt AS v FROM numbered
),
rng AS (SELECT c, min(v) AS lo, max(v) AS hi FROM long GROUP BY c),
adj AS (
  SELECT c, CASE WHEN lo = hi THEN lo - 0.5 ELSE lo END AS a, CASE WHEN lo = hi THEN hi + 0.5 ELSE hi END AS b FROM rng
),
grid AS (
  SELECT c, i AS bin, a + i * ((b - a) / 10) AS lower,
    CASE WHEN i = 9 THEN b ELSE a + (i + 1) * ((b - a) / 10) END AS upper
  FROM adj, range(0, 10) r(i)
),
binned AS (
  SELECT l.rid, l.c, l.pos, g.bin FROM long l JOIN grid g
    ON g.c = l.c AND l.v >= g.lower AND (l.v < g.upper OR (g.bin = 9 AND l.v = g.upper))
)
SELECT x.c AS col_a, y.c AS col_b, x.bin::INT AS bin_a, y.bin::INT AS bin_b, count(*)::BIGINT AS n
FROM binned x JOIN binned y ON x.rid = y.rid AND x.pos <= y.pos
GROUP BY x.c, y.c, x.bin, y.bin
