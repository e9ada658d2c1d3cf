"""DuckDB SQL reference implementations of some of the corpus queries."""

PAYLOAD_RECORDS = """
WITH payloads AS (
  SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
         sha256(coalesce(html, '')) AS payload_digest
  FROM pages),
referred AS (
  SELECT *, CASE WHEN payload_bytes >= 100
                 THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id)
            END AS refers_to
  FROM payloads)
SELECT page_id, payload_bytes, payload_digest,
       IF(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM referred
"""

BEST_INNER_PRODUCTS = """
WITH vectors AS (
  SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
  WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
scores AS (
  SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
  FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id WHERE q.vec_id % 50 = 0)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
       vec_id, score
FROM scores QUALIFY rank <= 5
"""

WORDS_OUTSIDE_REPEATS = r"""
WITH texts AS (
  SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
  FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
  SELECT *, IF(count(*) OVER ahead = 35, md5(string_agg(word, ' ') OVER ahead), NULL) AS sequence
  FROM words
  WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)),
counted AS (SELECT *, count(sequence) OVER (PARTITION BY sequence) > 1 AS repeats FROM windows),
judged AS (
  SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS removed
  FROM counted)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
         AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""

SOURCE_DIVERGENCES = r"""
WITH texts AS (
  SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
         translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
           AS text
  FROM documents),
uses AS (
  SELECT doc, lang, source,
         unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
  FROM texts),
kept AS (
  SELECT lang, term, count(*) + 5 AS n FROM uses GROUP BY ALL HAVING count(DISTINCT doc) >= 30),
usual AS (
  SELECT lang, term, 1 + 1000000000 * n // sum(n) OVER (PARTITION BY lang) AS q FROM kept),
sources AS (SELECT DISTINCT lang, source FROM texts),
counts AS (
  SELECT lang, source, term, q, count(doc) AS used
  FROM sources JOIN usual USING (lang) LEFT JOIN uses USING (lang, source, term) GROUP BY ALL),
shares AS (
  SELECT *, 1 + 1000000000 * (used + 5) // sum(used + 5) OVER (PARTITION BY lang, source) AS p
  FROM counts),
items AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item,
         coalesce(sum(abs(own.p - other.p)), 0)::BIGINT AS value
  FROM sources a JOIN sources b ON a.lang = b.lang AND a.source != b.source
  LEFT JOIN shares own ON own.lang = a.lang AND own.source = a.source
  LEFT JOIN shares other
    ON other.lang = a.lang AND other.source = b.source AND other.term = own.term
  GROUP BY ALL
  UNION ALL
  SELECT lang, source, 'term', term, (p - q)::BIGINT FROM shares WHERE used > 0 AND p > q)
SELECT *,
       (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INT AS rank
FROM items QUALIFY part = 'pair' OR rank <= 50
"""
