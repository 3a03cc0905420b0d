"""Equivalent DuckDB queries for the corpus jobs whose results can be fully expressed in SQL."""

ARCHIVED_PAYLOADS = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest
    FROM pages WHERE page_id IS NOT NULL
), referred AS (
    SELECT *, CASE WHEN payload_bytes >= 1000 THEN nullif(max(page_id) OVER (PARTITION BY payload_digest), page_id) END
        AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
    CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM referred
"""

_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_HITS = f"""
WITH docs AS (SELECT doc_id, {_WORDS} AS words FROM documents WHERE doc_id IS NOT NULL),
items AS (SELECT item_id, {_WORDS} AS words FROM benchmark),
windows AS (
    SELECT DISTINCT item_id, least(len(words), 10) AS size, array_to_string(words[place:place + 9], ' ') AS phrase
    FROM (SELECT *, unnest(generate_series(1, greatest(len(words) - 9, 1))) AS place FROM items WHERE len(words) > 0)
), tokens AS (
    SELECT DISTINCT doc_id, unnest(words) AS word, unnest(generate_series(1, len(words))) AS place FROM docs
), ahead AS (
    SELECT doc_id, place,
        list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM tokens
), phrases AS (
    SELECT doc_id, place, size, array_to_string(words[1:size], ' ') AS phrase
    FROM ahead JOIN (SELECT DISTINCT size FROM windows) AS sizes ON size <= len(words)
), covered AS (
    SELECT doc_id, item_id, unnest(range(place, place + size)) AS place FROM phrases JOIN windows USING (size, phrase)
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
        array_to_string(list_sort(list_distinct(list(item_id::VARCHAR))), ',') AS listed
    FROM covered GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(listed, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""

HARD_NEGATIVE_TRIPLETS = """
WITH vectors AS (
    SELECT vec_id, label, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE label IS NOT NULL AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT anchor.vec_id AS anchor_id, other.vec_id, anchor.label = other.label AS same_label,
        list_inner_product(anchor.vector, other.vector)::BIGINT AS score
    FROM vectors anchor JOIN vectors other ON anchor.vec_id != other.vec_id
    WHERE anchor.vec_id % 100 = 0
), positives AS (
    SELECT * FROM scores WHERE same_label
    QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5
)
SELECT anchor_id, p.vec_id AS positive_id,
    row_number() OVER (PARTITION BY anchor_id, p.vec_id ORDER BY n.score DESC, n.vec_id)::INTEGER AS rank,
    n.vec_id AS negative_id, p.score AS positive_score, n.score AS negative_score
FROM positives p JOIN scores n USING (anchor_id)
WHERE NOT n.same_label AND 100 * n.score BETWEEN 30 * p.score AND 90 * p.score
QUALIFY rank <= 10
"""
