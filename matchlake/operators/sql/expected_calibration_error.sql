-- Ten left-closed bins: bin = number of inner edges k*0.1 (doubles) that are <= p.
WITH b AS (
  SELECT model, split, actual_outcome::DOUBLE AS y, predicted_probability AS p,
         (SELECT count(*) FROM range(1, 10) r(k) WHERE k * 0.1::DOUBLE <= predicted_probability) AS bin
  FROM match_predictions
), per AS (
  SELECT model, split, bin, count(*) AS n, avg(y) AS ay, avg(p) AS ap FROM b GROUP BY model, split, bin
)
SELECT model, split, (sum(n * abs(ay - ap)) / sum(n))::DOUBLE AS ece FROM per GROUP BY model, split
