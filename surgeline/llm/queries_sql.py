"""Brute-force DuckDB SQL references for the ``llm.queries`` that have exact expected results."""

_LOWER_TEXT = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)


def _similarity_classes_sql(percent: int) -> str:
    return rf"""
    WITH RECURSIVE split AS (
        SELECT doc_id, regexp_extract_all({_LOWER_TEXT}, '[^\x20\x09-\x0D]+') AS words
        FROM documents),
    shingles AS MATERIALIZED (
        SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS shingle
        FROM (SELECT doc_id, len(words) AS n, unnest(words) AS word,
                     generate_subscripts(words, 1) AS place
              FROM split)
        QUALIFY place <= greatest(n - 3, 1)),
    sized AS MATERIALIZED (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
    links AS MATERIALIZED (
        SELECT a.doc_id AS one, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
        GROUP BY one, other, a.size, b.size
        HAVING 100 * count(*) >= {percent} * (a.size + b.size - count(*))),
    reach AS (
        SELECT doc_id, doc_id AS reached FROM documents
        UNION SELECT doc_id, other FROM reach JOIN links ON one = reached)
    SELECT doc_id, (SELECT count(*) FROM shingles s WHERE s.doc_id = reach.doc_id) AS n_shingles,
           min(reached) AS component_id
    FROM reach GROUP BY doc_id"""


NEAR_DUPLICATE_GROUPS = (
    f"SELECT *, doc_id = component_id AS kept FROM ({_similarity_classes_sql(80)})"
)

SIMILARITY_CLASSES = _similarity_classes_sql(85)

ARCHIVED_PAGES = """
    SELECT page_id, payload_bytes, payload_digest,
           if(original = page_id, 'response', 'revisit') AS record_type,
           nullif(original, page_id) AS refers_to
    FROM (SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
                 if(payload_bytes < 100, page_id, min(page_id) OVER (PARTITION BY payload))
                     AS original
          FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages))"""

REPEATED_PASSAGES = """
    WITH contents AS (SELECT doc_id, encode(coalesce(text, '')) AS content FROM documents),
    windows AS (
        SELECT doc_id, place, content[place:place + 199] AS bytes
        FROM (SELECT *, unnest(generate_series(1, octet_length(content))) AS place FROM contents)),
    starts AS (
        SELECT doc_id, place, hex(bytes[1:1]) AS byte,
               octet_length(bytes) = 200 AND count(*) OVER (PARTITION BY bytes) > 1 AS repeats
        FROM windows),
    covered AS (
        SELECT *, bool_or(repeats) OVER (own ROWS 199 PRECEDING) AS removed,
               bool_or(repeats) OVER (own ROWS BETWEEN 200 PRECEDING AND 1 PRECEDING) AS follows
        FROM starts WINDOW own AS (PARTITION BY doc_id ORDER BY place))
    SELECT doc_id, count(place) AS n_bytes, count(*) FILTER (removed) AS n_removed,
           count(*) FILTER (removed AND follows IS NOT TRUE) AS n_spans,
           sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT removed), '')))
               AS kept_sha256
    FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id"""

PHRASE_COLLOCATIONS = rf"""
    WITH clauses AS (
        SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(
            unnest(regexp_split_to_array({_LOWER_TEXT}, '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+') AS w
        FROM documents),
    counts AS MATERIALIZED (
        SELECT lang, w[place:place + size - 1] AS words, count(*) AS a
        FROM (SELECT *, generate_subscripts(w, 1) AS place FROM clauses), range(1, 5) sizes(size)
        WHERE place + size - 1 <= len(w) GROUP BY ALL),
    phrases AS (SELECT *, array_to_string(words, ' ') AS phrase FROM counts WHERE a >= 30),
    scored AS (
        SELECT p.lang, p.phrase, p.a, head.a AS l, tail.a AS r,
               (2000000::HUGEINT * p.a // (head.a + tail.a))::BIGINT AS score
        FROM (SELECT *, unnest(range(1, len(words))) AS cut FROM phrases) p
        JOIN counts head ON head.lang = p.lang AND head.words = p.words[:cut]
        JOIN counts tail ON tail.lang = p.lang AND tail.words = p.words[cut + 1:]
        QUALIFY row_number() OVER (PARTITION BY p.lang, p.phrase ORDER BY score, cut) = 1)
    SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
           phrase, a, l, r, n, score
    FROM scored JOIN (SELECT lang, sum(len(w))::BIGINT AS n FROM clauses GROUP BY lang) USING (lang)
    WHERE NOT EXISTS (
        FROM phrases longer
        WHERE longer.lang = scored.lang AND longer.phrase != scored.phrase
            AND 100 * longer.a >= 80 * scored.a
            AND contains(' ' || longer.phrase || ' ', ' ' || scored.phrase || ' '))
    QUALIFY rank <= 2000"""

FILTER_INTERACTIONS = r"""
    WITH RECURSIVE orders(filter_order) AS (
        SELECT ''
        UNION ALL
        SELECT filter_order || letter FROM orders, unnest(['A', 'B', 'C', 'D', 'E']) AS t(letter)
        WHERE NOT contains(filter_order, letter)),
    steps AS (
        SELECT filter_order, step::INT AS step, filter_order[step] AS letter,
               split(left(filter_order, step - 1), '') AS earlier
        FROM orders, range(1, 6) AS t(step) WHERE length(filter_order) = 5),
    judged AS (
        SELECT coalesce(lang, '') AS part, quality, toxic, list_filter([
            if(len(words) < 200, 'A', NULL),
            if(100 * len(list_distinct(words)) < 50 * len(words), 'B', NULL),
            if(100 * len(regexp_extract_all(body, '[A-Z]')) > 3 * length(body), 'C', NULL),
            if(regexp_matches(body, '[#$%&*|]'), 'D', NULL),
            if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', NULL)
        ], lambda name: name IS NOT NULL) AS fails
        FROM (SELECT *, coalesce(text, '') AS body,
                     regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
              FROM documents)
        LEFT JOIN labels USING (doc_id)),
    fates AS (
        SELECT *, list_contains(fails, letter) AS fails_here, list_has_any(fails, earlier) AS gone
        FROM judged, steps)
    SELECT part, filter_order, step,
           count(*) FILTER (NOT gone AND NOT fails_here) AS kept,
           count(*) FILTER (NOT gone AND fails_here) AS removed,
           count(*) FILTER (gone AND fails_here) AS redundant,
           count(*) FILTER (fails = [letter]) AS unique_fails,
           count(*) FILTER (NOT gone AND fails_here AND quality = 1) AS good_lost,
           count(*) FILTER (NOT gone AND fails_here AND toxic = 1) AS toxic_lost,
           (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley, letter AS filter
    FROM fates GROUP BY part, filter_order, step, letter"""
