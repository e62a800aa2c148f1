"""Common table expressions shared by the DuckDB versions of the queries."""

# The next three CTEs each define ``docs``: one row per document, with ``doc_no`` and ``text``.
POSTS_CTE = """
docs AS MATERIALIZED (SELECT row_number() OVER () AS doc_no, * FROM posts WHERE text IS NOT NULL)"""

LABELLED_POSTS_CTE = """
docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc_no, posts.*, cluster_id
    FROM posts JOIN post_labels ON doc_id = post_id
    WHERE text IS NOT NULL AND cluster_id IS NOT NULL)"""

CSV_DOCUMENTS_CTE = r"""
fields AS (
    SELECT try_cast(regexp_extract(regexp_extract(line, '^([+-]?\d+|"[+-]?\d+"\s*),'), '[+-]?\d+')
                    AS BIGINT) AS id,
           substr(line, strpos(line, ',') + 1) AS rest,
           regexp_extract(rest, '^"((?:\\.|[^"\\])*)', 1) AS quoted,
           regexp_replace(quoted, '\\(["\\])', '\1', 'g') AS inside,
           split_part(substr(rest, length(quoted) + 2), ',', 1) AS ending,
           CASE WHEN rest NOT LIKE '"%' OR rest = '"' THEN split_part(rest, ',', 1)
                WHEN regexp_full_match(ending, '"+\s*')
                    THEN inside || regexp_extract(ending, '"("*)', 1)
                WHEN ending LIKE '"%' THEN '"' || inside || ending
                ELSE inside END AS text
    FROM corpus_lines),
docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc_no, id AS doc_id, text
    FROM fields WHERE id IS NOT NULL AND text <> '')"""

# Lowercase ``text``. DuckDB omits the combining dot that full Unicode case mapping adds for U+0130.
LOWER_TEXT_EXPR = "lower(replace(text, 'İ', 'i '))"

# Reads ``docs`` and defines ``tokens``, with one row per occurrence.
TOKENS_CTE = f"""
tokens AS (
    SELECT * EXCLUDE (text, words), unnest(words) AS token, generate_subscripts(words, 1) AS place
    FROM (SELECT *, regexp_extract_all({LOWER_TEXT_EXPR}, '[a-z0-9_]+') AS words FROM docs))"""

_SHORT_SYLLABLE_PATTERN = "'([^aeiouy][aeiouy][^aeiouywxY]|^[aeiouy][^aeiouy])$'"

# Reads ``tokens`` and defines ``stems``, following the published Porter2 steps and word lists.
STEMS_CTE = rf"""
marked AS (
    SELECT token, regexp_replace(token, '(^|[aeiouy])y', '\1Y', 'g') AS w0,
           length(regexp_extract(w0, '^(gener|commun|arsen|.*?[aeiouy][^aeiouy]|.*)')) AS r1,
           r1 + length(regexp_extract(substr(w0, r1 + 1), '^(.*?[aeiouy][^aeiouy]|.*)')) AS r2
    FROM (SELECT DISTINCT token FROM tokens)),
step_1a AS (
    SELECT *, CASE WHEN regexp_matches(w0, '(sses|..ie[ds])$') THEN left(w0, -2)
                   WHEN regexp_matches(w0, '(ie[ds]|[aeiouy].*[^us]s)$') THEN left(w0, -1)
                   ELSE w0 END AS w1
    FROM marked),
step_1b AS (
    SELECT token, r1, r2, w1, regexp_replace(w1, '(eed|ed|ing)(ly)?$', '') AS base,
           CASE WHEN regexp_matches(w1, 'eed(ly)?$') THEN if(length(base) >= r1, base || 'ee', w1)
                WHEN base = w1 OR NOT regexp_matches(base, '[aeiouy]') THEN w1
                WHEN regexp_matches(base, '(at|bl|iz)$') THEN base || 'e'
                WHEN regexp_matches(base, '(bb|dd|ff|gg|mm|nn|pp|rr|tt)$') THEN left(base, -1)
                WHEN length(base) <= r1 AND regexp_matches(base, {_SHORT_SYLLABLE_PATTERN}) THEN base || 'e'
                ELSE base END AS w2
    FROM step_1a),
step_1c AS (
    SELECT * EXCLUDE (base), regexp_replace(w2, '(.[^aeiouy])[yY]$', '\1i') AS w3 FROM step_1b),
step_2 AS (
    SELECT *, regexp_extract(w3, '(tional|enci|anci|abli|entli|izer|ization|ational|ation|ator|'
               || 'alism|aliti|alli|fulness|ousli|ousness|iveness|iviti|biliti|bli|ogi|fulli|'
               || 'lessli|li)$') AS s2,
           left(w3, length(w3) - length(s2)) AS b2,
           CASE WHEN s2 = '' OR length(b2) < r1 THEN w3
                WHEN s2 IN ('enci', 'anci', 'abli', 'bli') THEN left(w3, -1) || 'e'
                WHEN s2 IN ('izer', 'ization') THEN b2 || 'ize'
                WHEN s2 IN ('ational', 'ation', 'ator') THEN b2 || 'ate'
                WHEN s2 IN ('alism', 'aliti') THEN b2 || 'al'
                WHEN s2 LIKE '%ness' THEN left(w3, -4)
                WHEN s2 = 'iviti' THEN b2 || 'ive'
                WHEN s2 = 'biliti' THEN b2 || 'ble'
                WHEN s2 = 'ogi' THEN if(b2 LIKE '%l', b2 || 'og', w3)
                WHEN s2 = 'li' THEN if(regexp_matches(b2, '[cdeghkmnrt]$'), b2, w3)
                ELSE left(w3, -2) END AS w4
    FROM step_1c),
step_3 AS (
    SELECT *, regexp_extract(w4, '(tional|ational|alize|icate|iciti|ical|ful|ness|ative)$') AS s3,
           left(w4, length(w4) - length(s3)) AS b3,
           CASE WHEN length(b3) < if(s3 = 'ative', r2, r1) THEN w4
                WHEN s3 = 'tional' THEN b3 || 'tion'
                WHEN s3 = 'ational' THEN b3 || 'ate'
                WHEN s3 IN ('alize', 'icate', 'iciti', 'ical') THEN b3 || left(s3, 2)
                ELSE b3 END AS w5
    FROM step_2),
step_4 AS (
    SELECT *, regexp_replace(w5, '(?:al|ance|ence|er|ic|able|ible|ant|ement|ment|ent|ism|ate|'
               || 'iti|ous|ive|ize|([st])ion)$', '\1') AS b4,
           if(length(b4) >= r2, b4, w5) AS w6
    FROM step_3),
step_5 AS (
    SELECT *, if(regexp_matches(w6, '(e|ll)$') AND length(w6) > r2 OR w6 LIKE '%e'
                 AND length(w6) > r1 AND NOT regexp_matches(left(w6, -1), {_SHORT_SYLLABLE_PATTERN}),
                 left(w6, -1), w6) AS w7
    FROM step_4),
stems AS (
    SELECT token, coalesce(
        MAP {{'skis': 'ski', 'skies': 'sky', 'dying': 'die', 'lying': 'lie', 'tying': 'tie',
             'idly': 'idl', 'gently': 'gentl', 'ugly': 'ugli', 'early': 'earli', 'only': 'onli',
             'singly': 'singl'}}[token],
        CASE WHEN length(token) <= 2 THEN token
             WHEN token IN ('sky', 'news', 'howe', 'atlas', 'cosmos', 'bias', 'andes') THEN token
             WHEN w1 IN ('inning', 'outing', 'canning', 'herring', 'earring', 'proceed', 'exceed',
                         'succeed') THEN w1
             ELSE lower(w7) END) AS stem
    FROM step_5)"""

# Reads ``docs`` and defines ``terms``: one row per occurrence, flagged if also used in summaries.
TERMS_CTE = f"""{TOKENS_CTE}, {STEMS_CTE},
terms AS (
    SELECT tokens.*, stem AS term,
           stem NOT IN ('http', 'https', 'amp', 'rt', 't', 'c', 'the', 'm') AS in_summaries
    FROM tokens JOIN stems USING (token)
    WHERE stem NOT IN (SELECT word FROM stop_words))"""

# Reads ``docs`` and defines ``entries``: counts and L2-normalized weights of saved vocabulary terms.
SAVED_TERM_ENTRIES_CTE = f"""{TERMS_CTE},
entries AS (
    SELECT doc_no, term_index, count(*) AS tf,
           count(*) / sqrt(sum(count(*) * count(*)) OVER (PARTITION BY doc_no)) AS weight
    FROM terms JOIN saved_vocabulary USING (term) GROUP BY doc_no, term_index)"""

_VECTOR_ENTRIES_CTE = """
entries AS (
    SELECT * EXCLUDE (indices, weights),
           unnest(indices)::BIGINT AS term_index, unnest(weights) AS weight
    FROM docs)"""

# Defines ``docs`` and ``entries`` for the stored vectors.
_STORED_VECTORS_CTE = f"""
docs AS MATERIALIZED (SELECT row_number() OVER () AS doc_no, * FROM feature_vectors), {_VECTOR_ENTRIES_CTE}"""

# As above, for the vectors labelled by saved runs. Also defines cluster ``sizes`` and ``means``.
LABELLED_VECTORS_CTE = f"""
docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc_no, *
    FROM vector_labels JOIN feature_vectors USING (doc_id) WHERE cluster_id IS NOT NULL),
{_VECTOR_ENTRIES_CTE},
sizes AS (SELECT k, cluster_id, count(*) AS n_docs FROM docs GROUP BY ALL),
means AS (
    SELECT k, cluster_id, term_index, sum(weight) / any_value(n_docs) AS mean
    FROM entries JOIN sizes USING (k, cluster_id) GROUP BY ALL)"""

# Applies the saved model to ``docs`` and ``entries``, defining ``scores`` and ``labelled``.
_SAVED_MODEL_LABELS_CTE = """
products AS (
    SELECT doc_no, c.cluster_id, sum(e.weight * c.weight) AS score
    FROM entries e JOIN saved_centroids c USING (term_index) GROUP BY ALL),
scores AS MATERIALIZED (
    SELECT doc_no, cluster_id, coalesce(score, 0) AS score
    FROM (SELECT doc_no, unnest((SELECT list(DISTINCT cluster_id) FROM saved_centroids)) cluster_id
          FROM docs)
    LEFT JOIN products USING (doc_no, cluster_id)),
labelled AS (
    SELECT * FROM docs JOIN (
        SELECT doc_no, min(cluster_id) AS cluster_id, arg_min(score, cluster_id) AS score
        FROM (FROM scores QUALIFY score >= max(score) OVER (PARTITION BY doc_no) - 1e-9)
        GROUP BY doc_no) USING (doc_no))"""

SCORED_VECTORS_CTE = f"{_STORED_VECTORS_CTE}, {_SAVED_MODEL_LABELS_CTE}"
SCORED_POSTS_CTE = f"{POSTS_CTE}, {SAVED_TERM_ENTRIES_CTE}, {_SAVED_MODEL_LABELS_CTE}"

# Defines ``sizes``, ``members`` and ``means`` for the clusters assigned by the saved model.
NEXT_MEANS_CTE = f"""{SCORED_VECTORS_CTE},
sizes AS (SELECT cluster_id, count(*) AS n_docs FROM labelled GROUP BY ALL),
members AS (SELECT cluster_id, term_index, weight FROM entries JOIN labelled USING (doc_no)),
means AS (
    SELECT cluster_id, term_index, sum(weight) / n_docs AS mean, n_docs
    FROM members JOIN sizes USING (cluster_id) GROUP BY cluster_id, term_index, n_docs)"""
