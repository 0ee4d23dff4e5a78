"""DuckDB reference implementations of the corpus queries that can be expressed in plain SQL."""

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS steps
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), pairs AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.steps, c.steps)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id % 50 = 0 AND c.vec_id <> q.vec_id
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM pairs
QUALIFY rank <= 5
"""

CHAT_PERSPECTIVES = r"""
WITH turns AS (
    SELECT *, row_number() OVER so_far AS place, ((sum(slots) OVER so_far - slots) // 512)::BIGINT AS part
    FROM (SELECT DISTINCT conv_id, turn, role, coalesce(text, '') AS text,
                 least(greatest(ceil(strlen(text) / 32768), 1), 512)::INT AS slots FROM conversations)
    WINDOW so_far AS (PARTITION BY conv_id ORDER BY turn NULLS LAST, role NULLS FIRST, text)
), speakers AS (
    SELECT DISTINCT conv_id, role AS perspective FROM turns WHERE role NOT IN ('system', 'tool')
), messages AS (
    SELECT t.conv_id, part, perspective, place,
        CASE WHEN role IN ('system', 'tool') THEN role WHEN role = perspective THEN 'assistant' ELSE 'user' END
            AS seen_as,
        CASE WHEN role IS NULL THEN 'unknown' WHEN role = 'unknown' THEN '%75%6E%6B%6E%6F%77%6E' ELSE array_to_string(
            [if(regexp_matches(c, '[%\s\v]'), '%' || hex(c), c) FOR c IN string_split(role, '')], '') END AS name,
        [replace(replace(x, '<|im_start|>', '%3C%7C%69%6D%5F%73%74%61%72%74%7C%3E'),
                 '<|im_end|>', '%3C%7C%69%6D%5F%65%6E%64%7C%3E') FOR x IN [name, text]] AS safe,
        safe <> [name, text] AS has_marks,
        safe[2] || '<|im_end|>' AS body,
        '<|im_start|>' || seen_as || if(seen_as = 'user', ' name=' || safe[1], '') || chr(10) || body || chr(10)
            AS rendered
    FROM turns t LEFT JOIN speakers s ON s.conv_id IS NOT DISTINCT FROM t.conv_id
), placed AS (
    SELECT *, sum(length(rendered)) OVER (PARTITION BY conv_id, part, perspective ORDER BY place) - 1 AS body_end
    FROM messages
)
SELECT conv_id, part, perspective,
    string_agg(rendered, '' ORDER BY place) AS text,
    list(seen_as ORDER BY place) AS roles,
    list(seen_as = 'assistant' ORDER BY place) AS turn_mask,
    coalesce(
        list({'start': (body_end - length(body))::INT, 'end': body_end::INT} ORDER BY place)
            FILTER (seen_as = 'assistant'),
        []
    ) AS loss_spans,
    bool_or(has_marks) AS has_marks
FROM placed
GROUP BY ALL
"""

FILTER_INTERACTIONS = r"""
WITH texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT part,
        if(len(words) < 200, 'A', '')
            || if(100 * len(list_distinct(words)) < 50 * len(words), 'B', '')
            || if(100 * len(regexp_extract_all(body, '[A-Z]')) > 3 * length(body), 'C', '')
            || if(regexp_matches(body, '[#$%&*|]'), 'D', '')
            || if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '') AS fails,
        doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS good,
        doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS toxic
    FROM texts
), letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x
), steps AS (
    SELECT a.x || b.x || c.x || d.x || e.x AS filter_order, step::INT AS step
    FROM letters a, letters b, letters c, letters d, letters e, range(1, 6) numbers(step)
    WHERE len(list_distinct([a.x, b.x, c.x, d.x, e.x])) = 5
), fates AS (
    SELECT *, filter_order[step] AS letter, contains(fails, letter) AS fails_here,
        coalesce(list_min([n FOR n IN range(1, 6) IF contains(fails, filter_order[n])]), 6) AS removed_at
    FROM (SELECT *, count(*) AS n_docs FROM judged GROUP BY ALL), steps
), counted AS (
    SELECT part, filter_order, step, letter,
        sum(if(removed_at > step, n_docs, 0))::BIGINT AS kept,
        sum(if(removed_at = step, n_docs, 0))::BIGINT AS removed,
        sum(if(removed_at < step AND fails_here, n_docs, 0))::BIGINT AS redundant,
        sum(if(fails = letter, n_docs, 0))::BIGINT AS unique_fails,
        sum(if(removed_at = step AND good, n_docs, 0))::BIGINT AS good_lost,
        sum(if(removed_at = step AND toxic, n_docs, 0))::BIGINT AS toxic_lost
    FROM fates
    GROUP BY ALL
)
SELECT * EXCLUDE (letter), (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley, letter AS filter
FROM counted
"""
