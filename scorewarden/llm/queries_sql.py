"""DuckDB SQL equivalents of the corpus queries, limited to the columns that do not need a fitted model."""

_WORDS = r"regexp_extract_all(text, '[^\x20\x09-\x0D]+')"
_TEXTS = "(SELECT doc_id, coalesce(text, '') AS text FROM documents)"
_LOWERED = f"""(
    SELECT doc_id, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM {_TEXTS})"""

EXACT_DUPLICATES = rf"""
    SELECT doc_id, first(doc_id) OVER best_first AS keep_id, count(*) OVER copies AS group_size,
           row_number() OVER best_first = 1 AS kept, sha256(content) AS text_sha256
    FROM (SELECT *, regexp_replace(text, '[\x20\x09-\x0D]', '', 'g') AS content FROM {_TEXTS})
    WINDOW copies AS (PARTITION BY content),
           best_first AS (PARTITION BY content ORDER BY length(text) DESC, doc_id)"""

QUALITY_COUNTS = rf"""
    WITH split AS (
        SELECT *, {_WORDS} AS words,
               [x FOR x IN string_split(text, chr(10)) IF regexp_matches(x, '[^\x20\x09-\x0D]')] AS lines
        FROM {_TEXTS}),
    places AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
    windows AS (
        SELECT *, lead(word) OVER text AS second, lead(word, 2) OVER text AS third
        FROM places WINDOW text AS (PARTITION BY doc_id ORDER BY place)),
    repeats AS (
        SELECT doc_id, count(DISTINCT covered) AS n
        FROM (SELECT doc_id, unnest(range(place, place + 3)) AS covered
              FROM (FROM windows QUALIFY count(third) OVER (PARTITION BY doc_id, word, second, third) > 1))
        GROUP BY doc_id)
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
           n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
    FROM split LEFT JOIN repeats USING (doc_id)"""

NEAR_DUPLICATE_GROUPS = f"""
    WITH RECURSIVE
    places AS (
        SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
        FROM (SELECT doc_id, {_WORDS} AS words FROM {_LOWERED})),
    shingles AS (
        SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER text, lead(word, 2) OVER text) AS shingle
        FROM places WINDOW text AS (PARTITION BY doc_id ORDER BY place) QUALIFY place <= greatest(n - 2, 1)),
    sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
    links AS (
        SELECT a.doc_id, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
        GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))),
    reach(doc_id, reached) AS (
        SELECT doc_id, doc_id FROM documents
        UNION
        SELECT reach.doc_id, other FROM reach JOIN links ON reached = links.doc_id)
    SELECT doc_id, coalesce(max(size), 0) AS n_shingles, min(reached) AS component_id
    FROM reach LEFT JOIN (SELECT DISTINCT doc_id, size FROM sized) USING (doc_id) GROUP BY doc_id"""

DEDUPLICATED_PASSAGES = f"""
    WITH places AS (
        SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
        FROM (SELECT doc_id, {_WORDS} AS words FROM {_TEXTS})),
    windows AS (
        SELECT *, string_agg(word, ' ') OVER (text ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING) AS passage
        FROM places WINDOW text AS (PARTITION BY doc_id ORDER BY place)),
    repeats AS (
        SELECT *, place + 19 <= n AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS repeated
        FROM windows),
    covered AS (
        SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed FROM repeats)
    SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
           sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
    FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id"""


def _assigned(centroids: str) -> str:
    return f"""(
        SELECT vec_id, cluster, sum((x - centre) * (x - centre))::BIGINT AS distance
        FROM components JOIN {centroids} USING (place) GROUP BY vec_id, cluster
        QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1)"""


def _centroid_update_sql(step: int) -> str:
    return f"""
        centroids_{step + 1} AS MATERIALIZED (
            SELECT cluster, place, coalesce(mean, centre) AS centre
            FROM centroids_{step} LEFT JOIN (
                SELECT cluster, place, floor(sum(x) / count(*))::BIGINT AS mean
                FROM components JOIN {_assigned(f"centroids_{step}")} USING (vec_id) GROUP BY ALL)
            USING (cluster, place))"""


EMBEDDING_CLUSTERS = f"""
    WITH components AS MATERIALIZED (
        SELECT vec_id, generate_subscripts(embedding, 1) AS place, floor(1024 * unnest(embedding)::DOUBLE)::BIGINT AS x
        FROM embeddings WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64),
    centroids_0 AS MATERIALIZED (
        SELECT (dense_rank() OVER (ORDER BY sha256('3:' || vec_id)) - 1)::INT AS cluster, place, x AS centre
        FROM components QUALIFY cluster < 8),
    {",".join(map(_centroid_update_sql, range(10)))}
    SELECT vec_id, cluster, distance, (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
           (sum(distance) OVER ())::BIGINT AS inertia, centroid_sha256
    FROM {_assigned("centroids_10")}
    JOIN (SELECT cluster, sha256(string_agg(centre, ',' ORDER BY place)) AS centroid_sha256
          FROM centroids_10 GROUP BY cluster) USING (cluster)"""
