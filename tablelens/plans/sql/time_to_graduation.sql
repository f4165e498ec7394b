-- Share of students who graduate within each number of terms.
WITH student AS (
  SELECT g.sid, count(DISTINCT upper(trim(g.term_id))) AS n_terms,
         CASE WHEN g.sid IN (SELECT sid FROM alumni WHERE sid IS NOT NULL) THEN 'graduated'
              WHEN g.sid IN (SELECT sid FROM unretained WHERE sid IS NOT NULL UNION SELECT sid FROM expelled WHERE sid IS NOT NULL) THEN 'left'
              ELSE 'current' END AS outcome
  FROM grades g WHERE g.sid IN (SELECT sid FROM accepted) GROUP BY g.sid
), t AS (
  SELECT n_terms, (SELECT count(*) FROM student o WHERE o.n_terms >= s.n_terms) AS at_risk,
         count(*) FILTER (WHERE outcome = 'graduated') AS n_graduated, count(*) FILTER (WHERE outcome = 'left') AS n_left,
         count(*) FILTER (WHERE outcome = 'current') AS n_current
  FROM student s GROUP BY n_terms
), p AS (
  SELECT t.*, COALESCE((SELECT product(1 - (b.n_graduated + b.n_left) / b.at_risk) FROM t b WHERE b.n_terms < t.n_terms), 1) AS stay FROM t
)
SELECT n_terms, at_risk, n_graduated, n_left, n_current,
       (SELECT sum(b.stay * b.n_graduated / b.at_risk) FROM p b WHERE b.n_terms <= p.n_terms) AS graduated_share
FROM p
