"""Reference SQL (DuckDB) for transmission chains; see ``sql_common``."""

from casewatch.operators.sql_common import CLEAN_CASES_CTE, CLEAN_CONTACTS_CTE

TRANSMISSION_CHAINS_SQL = f"""WITH RECURSIVE {CLEAN_CASES_CTE}, {CLEAN_CONTACTS_CTE},
links AS (
  SELECT DISTINCT t.case_id AS a, m.resulting_case_id AS b
  FROM (SELECT *, row_number() OVER (PARTITION BY contact_id ORDER BY record_seq) AS rn FROM contact_case_links) m
    JOIN clean_contacts t ON t.contact_id = m.contact_id
    JOIN clean_cases source ON source.case_id = t.case_id
    JOIN clean_cases target ON target.case_id = m.resulting_case_id
  WHERE m.rn = 1 AND t.case_id <> m.resulting_case_id
),
both_ways AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
connected(case_id, other) AS (
  SELECT a, a FROM both_ways UNION SELECT c.case_id, w.b FROM connected c JOIN both_ways w ON w.a = c.other
),
chains AS (SELECT case_id, min(other) AS chain_id, count(*) AS chain_size FROM connected GROUP BY case_id),
infected(case_id, generation) AS (
  SELECT a, 0 FROM links WHERE a NOT IN (SELECT b FROM links)
  UNION
  SELECT l.b, i.generation + 1 FROM infected i JOIN links l ON l.a = i.case_id
  WHERE i.generation < (SELECT max(chain_size) FROM chains)
)
SELECT c.case_id, c.chain_id, c.chain_size,
  (SELECT CAST(min(generation) AS INTEGER) FROM infected i WHERE i.case_id = c.case_id) AS generation,
  (SELECT count(*) FROM links l WHERE l.a = c.case_id) AS secondary_cases
FROM chains c"""
