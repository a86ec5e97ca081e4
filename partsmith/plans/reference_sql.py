"""Reference SQL for the job's relational steps, for DuckDB.

Each constant states, independently of the Spark code, what one query
returns, over the input tables registered as views under their own names
(``attack_patterns``, ``parse_log``, ``gold_labels``, ``translations``,
``lexicon``, ``lemmas``, ``tag_lexicon``).  The tests run both and compare
the rows.  The constants share one chain of common table expressions,
``UNIT_CHAIN``, from the raw loads to the numbered unit table, and
``MODEL_CHAIN``, which extends it with the subject rule, the model, the
evaluation and the parts list.  The tree walks are recursive queries over
the unnested nodes.

Sentence boundaries are found without look-around (DuckDB's regular
expressions have none): the abbreviations are masked first, the boundary's
white space is replaced by a separator character, and the text is split on
it.
"""

# White space that trimming removes: space, tab, carriage return, line feed.
_WS = "[ \\t\\r\\n]"

UNIT_CHAIN = rf"""
WITH RECURSIVE
current AS (
    SELECT lpad(raw_id, CAST(greatest(4, length(raw_id)) AS INTEGER), '0') AS pattern_id,
           raw_id, pattern_ord, name, prerequisites, release, loaded_at
    FROM (
        SELECT *, row_number() OVER (PARTITION BY raw_id ORDER BY loaded_at DESC, release DESC) AS rn
        FROM attack_patterns
    ) WHERE rn = 1
),
item_pos AS (
    SELECT pattern_id, pattern_ord, name, prerequisites, unnest(range(len(prerequisites))) AS i
    FROM current WHERE prerequisites IS NOT NULL
),
items AS (
    SELECT pattern_id, pattern_ord, name, CAST(i AS INTEGER) AS prereq_idx,
           regexp_replace(regexp_replace(prerequisites[i + 1], '</?xhtml:[^>]*>', '', 'g'),
                          '^{_WS}+|{_WS}+$', '', 'g') AS prerequisite
    FROM item_pos
),
kept AS (SELECT * FROM items WHERE prerequisite IS NOT NULL AND prerequisite <> ''),
prereqs AS (
    SELECT pattern_id, pattern_ord, name, prereq_idx, prerequisite FROM kept
    UNION ALL
    SELECT c.pattern_id, c.pattern_ord, c.name, CAST(NULL AS INTEGER), CAST(NULL AS VARCHAR)
    FROM current c WHERE c.pattern_id NOT IN (SELECT pattern_id FROM kept)
),
marked AS (
    SELECT *, string_split(
        replace(replace(
            regexp_replace(
                replace(replace(prerequisite, 'e.g.', 'e.g' || chr(2)), 'i.e.', 'i.e' || chr(2)),
                '([.!?]){_WS}+(\p{{Lu}})', '\1' || chr(31) || '\2', 'g'),
            chr(2), '.'), chr(2), '.'),
        chr(31)) AS parts
    FROM prereqs WHERE prerequisite IS NOT NULL
),
sent_pos AS (SELECT *, unnest(range(len(parts))) AS j FROM marked),
sentences AS (
    SELECT pattern_id, pattern_ord, name, prereq_idx, prerequisite, CAST(j AS INTEGER) AS sent_idx,
           regexp_replace(parts[j + 1], '^{_WS}+|{_WS}+$', '', 'g') AS sentence
    FROM sent_pos
    UNION ALL
    SELECT pattern_id, pattern_ord, name, prereq_idx, prerequisite, CAST(NULL AS INTEGER), CAST(NULL AS VARCHAR)
    FROM prereqs WHERE prerequisite IS NULL
),
store AS (
    SELECT text, arg_max(tree, parsed_at) FILTER (WHERE tree IS NOT NULL) AS tree,
           arg_max(parser, parsed_at) FILTER (WHERE tree IS NOT NULL) AS parser,
           max(parsed_at) FILTER (WHERE tree IS NOT NULL) AS parsed_at,
           count(*) AS n_attempts
    FROM parse_log GROUP BY text
    HAVING count(tree) > 0
),
attached AS (
    SELECT s.*, t.tree, t.tree IS NOT NULL AS has_tree
    FROM sentences s LEFT JOIN store t ON t.text = s.sentence
),
coordinated AS (
    SELECT *,
           list_filter(tree.nodes, lambda n: n.id = 1)[1].label AS sent_label,
           CAST(coalesce(len(list_filter(tree.nodes, lambda n: n.parent = 1 AND n.label = 'CC')), 0) AS INTEGER) AS n_cc,
           list_sort(list_filter(tree.nodes, lambda n: n.parent = 1)) AS kids
    FROM attached
),
piece_pos AS (
    SELECT *, unnest(range(len(kids))) AS k FROM coordinated WHERE n_cc >= 1
),
pieces AS (
    SELECT pattern_id, pattern_ord, name, prereq_idx, prerequisite, sent_idx, sentence, sent_label,
           CAST(k AS INTEGER) AS split_idx, kids[k + 1].label AS split_label,
           array_to_string(list_transform(list_slice(tree.tokens, kids[k + 1].lo + 1, kids[k + 1].hi), lambda t: t.word), ' ') AS split_text
    FROM piece_pos
    UNION ALL
    SELECT pattern_id, pattern_ord, name, prereq_idx, prerequisite, sent_idx, sentence, sent_label,
           CAST(NULL AS INTEGER), CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR)
    FROM coordinated WHERE n_cc < 1
),
keyed AS (
    SELECT *,
           pattern_id || '-' || lpad(CAST(prereq_idx AS VARCHAR), CAST(greatest(2, length(CAST(prereq_idx AS VARCHAR))) AS INTEGER), '0') AS prereq_id
    FROM pieces
),
keyed2 AS (
    SELECT *,
           prereq_id || '-' || lpad(CAST(sent_idx AS VARCHAR), CAST(greatest(2, length(CAST(sent_idx AS VARCHAR))) AS INTEGER), '0') AS sent_id
    FROM keyed
),
keyed3 AS (
    SELECT *,
           sent_id || '-' || lpad(CAST(split_idx AS VARCHAR), CAST(greatest(2, length(CAST(split_idx AS VARCHAR))) AS INTEGER), '0') AS split_id
    FROM keyed2
),
hier AS (SELECT *, coalesce(split_id, sent_id, pattern_id) AS unit_key FROM keyed3),
pattern_facts AS (
    SELECT pattern_id, any_value(pattern_ord) AS pattern_ord,
           CASE WHEN NOT bool_or(prereq_idx IS NOT NULL) THEN 0
                WHEN bool_or(split_idx IS NOT NULL) THEN 3
                WHEN bool_or(coalesce(sent_idx >= 1, false)) THEN 2
                ELSE 1 END AS subset_rank
    FROM hier GROUP BY pattern_id
),
subsets AS (
    SELECT *, ['no_prerequisite', 'no_splitted', 'text_splitted', 'sentence_splitted'][subset_rank + 1] AS subset_class
    FROM pattern_facts
),
units AS (
    SELECT CAST(row_number() OVER (ORDER BY s.subset_rank, h.pattern_ord, h.prereq_idx NULLS FIRST,
                                   h.sent_idx NULLS FIRST, h.split_idx NULLS FIRST) - 1 AS BIGINT) AS row_id,
           s.subset_class, h.unit_key, h.pattern_id, h.prereq_id, h.sent_id, h.split_id, h.pattern_ord,
           h.prereq_idx, h.sent_idx, h.split_idx, h.name, h.prerequisite, h.sent_label, h.sentence,
           h.split_label, h.split_text
    FROM hier h JOIN subsets s USING (pattern_id)
),
unit_texts AS (
    SELECT *,
           CASE subset_class WHEN 'no_splitted' THEN 'prerequisite' WHEN 'text_splitted' THEN 'sentence'
                WHEN 'sentence_splitted' THEN CASE WHEN split_idx IS NOT NULL THEN 'split' ELSE 'sentence' END END AS parse_from,
           CASE subset_class WHEN 'no_splitted' THEN prerequisite WHEN 'text_splitted' THEN sentence
                WHEN 'sentence_splitted' THEN CASE WHEN split_idx IS NOT NULL THEN split_text ELSE sentence END END AS unit_text,
           coalesce(split_label IN ('CC', ',', '.'), false) AS is_garbage
    FROM units
),
merged_labels AS (
    SELECT unit_key,
           arg_max(lbl, labeled_at) AS gold_label,
           max(labeled_at) AS labeled_at,
           arg_max(annotator, labeled_at) AS labeled_by
    FROM (
        SELECT unit_key, labeled_at, annotator,
               nullif(lower(regexp_replace(gold_label, '^{_WS}+|{_WS}+$', '', 'g')), '') AS lbl
        FROM gold_labels
    ) WHERE lbl IS NOT NULL
    GROUP BY unit_key
),
memory AS (
    SELECT text, src, dst, arg_max(translated, created_at) AS translated, max(created_at) AS created_at
    FROM (
        SELECT text, upper(regexp_replace(src, '^{_WS}+|{_WS}+$', '', 'g')) AS src,
               upper(regexp_replace(dst, '^{_WS}+|{_WS}+$', '', 'g')) AS dst, translated, created_at
        FROM translations
    ) WHERE translated IS NOT NULL
    GROUP BY text, src, dst
)
"""

CATALOG_CURRENT_SQL = UNIT_CHAIN + """
SELECT pattern_id, raw_id, pattern_ord, name, prerequisites, release, CAST(loaded_at AS TIMESTAMP) AS loaded_at FROM current
"""

PREREQ_EXPLODE_SQL = UNIT_CHAIN + """
SELECT pattern_id, pattern_ord, name, prereq_idx, prerequisite FROM prereqs
"""

SENTENCE_SPLIT_SQL = UNIT_CHAIN + """
SELECT pattern_id, prereq_idx, sent_idx, prerequisite, sentence FROM sentences
"""

PARSE_LATEST_SQL = UNIT_CHAIN + """
SELECT text, tree, parser, CAST(parsed_at AS TIMESTAMP) AS parsed_at, n_attempts FROM store
"""

PARSE_ATTACH_SQL = UNIT_CHAIN + """
SELECT pattern_id, prereq_idx, sent_idx, sentence, tree, has_tree FROM attached
"""

COORDINATION_DETECT_SQL = UNIT_CHAIN + """
SELECT pattern_id, prereq_idx, sent_idx, sent_label, n_cc FROM coordinated
"""

CLAUSE_EXPLODE_SQL = UNIT_CHAIN + """
SELECT pattern_id, prereq_idx, sent_idx, split_idx, sent_label, split_label, split_text FROM pieces
"""

HIERARCHICAL_IDS_SQL = UNIT_CHAIN + """
SELECT pattern_id, prereq_id, sent_id, split_id, unit_key FROM hier
"""

SUBSET_CLASSIFY_SQL = UNIT_CHAIN + """
SELECT pattern_id, pattern_ord, subset_class FROM subsets
"""

GLOBAL_ROW_ID_SQL = UNIT_CHAIN + """
SELECT row_id, unit_key, subset_class FROM units
"""

UNIT_BUILD_SQL = UNIT_CHAIN + """
SELECT row_id, subset_class, unit_key, pattern_id, prereq_id, sent_id, split_id, pattern_ord, prereq_idx,
       sent_idx, split_idx, name, prerequisite, sent_label, sentence, split_label, split_text
FROM units
"""

UNIT_TEXT_SELECT_SQL = UNIT_CHAIN + """
SELECT unit_key, parse_from, unit_text FROM unit_texts
"""

GARBAGE_FLAG_SQL = UNIT_CHAIN + """
SELECT unit_key, split_label, is_garbage FROM unit_texts
"""

GARBAGE_FILTER_SQL = UNIT_CHAIN + """
SELECT unit_key, row_id, subset_class FROM unit_texts WHERE NOT is_garbage
"""

PATTERN_PROFILE_SQL = UNIT_CHAIN + """
SELECT c.pattern_id, c.pattern_ord, c.name,
       count(*) AS n_units, count(h.prereq_id) AS n_prereq, count(h.sent_id) AS n_sent,
       count(h.split_id) AS n_split, count(DISTINCT h.prereq_idx) AS n_prerequisites
FROM current c JOIN hier h USING (pattern_id)
GROUP BY c.pattern_id, c.pattern_ord, c.name
"""

SUBSET_REPORT_SQL = UNIT_CHAIN + """
SELECT (SELECT count(*) FROM units) AS n_units,
       count(*) AS n_patterns,
       count(*) FILTER (WHERE subset_class <> 'no_prerequisite') AS n_with_prereq,
       count(*) FILTER (WHERE subset_class = 'no_splitted') AS n_no_splitted,
       CAST(round_even(100.0 * count(*) FILTER (WHERE subset_class = 'no_splitted')
            / nullif(count(*) FILTER (WHERE subset_class <> 'no_prerequisite'), 0), 0) AS BIGINT) AS pct_no_splitted,
       count(*) FILTER (WHERE subset_class = 'text_splitted') AS n_text_splitted,
       CAST(round_even(100.0 * count(*) FILTER (WHERE subset_class = 'text_splitted')
            / nullif(count(*) FILTER (WHERE subset_class <> 'no_prerequisite'), 0), 0) AS BIGINT) AS pct_text_splitted,
       count(*) FILTER (WHERE subset_class = 'sentence_splitted') AS n_sentence_splitted,
       CAST(round_even(100.0 * count(*) FILTER (WHERE subset_class = 'sentence_splitted')
            / nullif(count(*) FILTER (WHERE subset_class <> 'no_prerequisite'), 0), 0) AS BIGINT) AS pct_sentence_splitted
FROM subsets
"""

SUBSET_SELECT_SQL = UNIT_CHAIN + """
SELECT unit_key, pattern_id, prereq_idx, sent_idx, split_idx, subset_class
FROM units WHERE subset_class = 'sentence_splitted'
"""

SUBSET_FILES_WRITE_SQL = UNIT_CHAIN + """
SELECT subset_class, count(*) AS n_units, count(DISTINCT pattern_id) AS n_patterns FROM units GROUP BY subset_class
UNION ALL
SELECT 'all', count(*), count(DISTINCT pattern_id) FROM units
"""

STAGE_CSV_ROUNDTRIP_SQL = UNIT_CHAIN + """
SELECT row_id, unit_key, subset_class, prerequisite, sentence, split_text FROM units
"""

PARSE_MISSES_SQL = UNIT_CHAIN + """
, uses AS (
    SELECT sentence AS text FROM sentences WHERE sentence IS NOT NULL
    UNION ALL
    SELECT unit_text FROM unit_texts WHERE unit_text IS NOT NULL
)
SELECT u.text, count(*) AS n_uses,
       coalesce((SELECT count(*) FROM parse_log l WHERE l.text = u.text AND l.tree IS NULL), 0) AS failed
FROM uses u WHERE u.text NOT IN (SELECT text FROM store)
GROUP BY u.text
"""

GOLD_LABELS_MERGE_SQL = UNIT_CHAIN + f"""
, norm AS (
    SELECT unit_key, labeled_at, nullif(lower(regexp_replace(gold_label, '^{_WS}+|{_WS}+$', '', 'g')), '') AS lbl
    FROM gold_labels
)
SELECT unit_key, arg_max(lbl, labeled_at) FILTER (WHERE lbl IS NOT NULL) AS gold_label,
       CAST(max(labeled_at) FILTER (WHERE lbl IS NOT NULL) AS TIMESTAMP) AS labeled_at,
       count(*) AS n_rows,
       count(DISTINCT lbl) >= 2 AS relabelled
FROM norm GROUP BY unit_key
HAVING count(lbl) > 0
"""

GOLD_LABEL_ORPHANS_SQL = UNIT_CHAIN + """
SELECT unit_key, count(*) AS n_rows, CAST(max(labeled_at) AS TIMESTAMP) AS last_labeled_at
FROM gold_labels WHERE unit_key NOT IN (SELECT unit_key FROM units)
GROUP BY unit_key
"""

TRANSLATION_MEMORY_LATEST_SQL = UNIT_CHAIN + f"""
, codes AS (
    SELECT text, upper(regexp_replace(src, '^{_WS}+|{_WS}+$', '', 'g')) AS src,
           upper(regexp_replace(dst, '^{_WS}+|{_WS}+$', '', 'g')) AS dst, translated, created_at
    FROM translations
)
SELECT text, src, dst, arg_max(translated, created_at) FILTER (WHERE translated IS NOT NULL) AS translated,
       CAST(max(created_at) FILTER (WHERE translated IS NOT NULL) AS TIMESTAMP) AS created_at, count(*) AS n_entries
FROM codes GROUP BY text, src, dst
HAVING count(translated) > 0
"""

PARSE_STORE_UPSERT_SQL = """
WITH attempts AS (
    SELECT DISTINCT ON (parse_id) * FROM (SELECT * FROM parse_log UNION ALL BY NAME SELECT * FROM new_parses)
)
SELECT text, arg_max(tree, parsed_at) FILTER (WHERE tree IS NOT NULL) AS tree,
       arg_max(parser, parsed_at) FILTER (WHERE tree IS NOT NULL) AS parser,
       CAST(max(parsed_at) FILTER (WHERE tree IS NOT NULL) AS TIMESTAMP) AS parsed_at, count(*) AS n_attempts
FROM attempts GROUP BY text HAVING count(tree) > 0
"""

TRANSLATION_MEMORY_UPSERT_SQL = f"""
WITH entries AS (
    SELECT DISTINCT ON (entry_id) * FROM (SELECT * FROM translations UNION ALL BY NAME SELECT * FROM new_translations)
), codes AS (
    SELECT text, upper(regexp_replace(src, '^{_WS}+|{_WS}+$', '', 'g')) AS src,
           upper(regexp_replace(dst, '^{_WS}+|{_WS}+$', '', 'g')) AS dst, translated, created_at
    FROM entries
)
SELECT text, src, dst, arg_max(translated, created_at) FILTER (WHERE translated IS NOT NULL) AS translated,
       CAST(max(created_at) FILTER (WHERE translated IS NOT NULL) AS TIMESTAMP) AS created_at, count(*) AS n_entries
FROM codes GROUP BY text, src, dst HAVING count(translated) > 0
"""

LOOKUP_KEY_CHECK_SQL = """
SELECT 'lexicon' AS "table", lemma AS key, count(*) AS n_rows, count(DISTINCT class) AS n_values,
       count(DISTINCT class) > 1 AS conflict
FROM lexicon GROUP BY lemma HAVING count(*) > 1
UNION ALL
SELECT 'lemmas', form, count(*), count(DISTINCT lemma), count(DISTINCT lemma) > 1
FROM lemmas GROUP BY form HAVING count(*) > 1
UNION ALL
SELECT 'tag_lexicon', word, count(*), count(DISTINCT tag), count(DISTINCT tag) > 1
FROM tag_lexicon GROUP BY word HAVING count(*) > 1
"""

CONTENT_WORD_FILTER_SQL = UNIT_CHAIN + """
SELECT text,
       coalesce(array_to_string(list_transform(
           list_filter(tree.tokens, lambda t: regexp_matches(t.tag, 'NN|VB|JJ|RB')), lambda t: t.word), ' '), '') AS content
FROM store
"""

LEMMA_NORMALIZE_SQL = UNIT_CHAIN + """
, lemma_map AS (SELECT DISTINCT form, lemma FROM lemmas),
tok AS (SELECT text, tree, unnest(range(len(tree.tokens))) AS i FROM store),
mapped AS (
    SELECT t.text, t.i, coalesce(m.lemma, lower(t.tree.tokens[t.i + 1].word)) AS w
    FROM tok t LEFT JOIN lemma_map m ON m.form = lower(t.tree.tokens[t.i + 1].word)
)
SELECT s.text, coalesce(string_agg(m.w, ' ' ORDER BY m.i), '') AS lemma_text
FROM store s LEFT JOIN mapped m USING (text)
GROUP BY s.text
"""

INFERENCE_TEXT_SQL = UNIT_CHAIN + """
, lemma_map AS (SELECT DISTINCT form, lemma FROM lemmas),
with_tree AS (
    SELECT u.unit_key, lower(array_to_string(list_transform(s.tree.tokens, lambda t: t.word), ' ')) AS s
    FROM unit_texts u JOIN store s ON s.text = u.unit_text
)
SELECT w.unit_key, coalesce(m.lemma, w.s) AS infer_text
FROM with_tree w LEFT JOIN lemma_map m ON m.form = w.s
"""

GOLD_LABEL_JOIN_SQL = UNIT_CHAIN + """
SELECT u.unit_key, l.gold_label, l.labeled_by
FROM units u LEFT JOIN merged_labels l USING (unit_key)
"""

MODEL_CHAIN = UNIT_CHAIN + r"""
, flat AS (
    SELECT text, n.id AS id, n.parent AS parent, n.label AS label, n.lo AS lo, n.hi AS hi
    FROM (SELECT text, unnest(tree.nodes) AS n FROM store)
),
step AS (
    SELECT text, parent, min(id) AS child FROM flat WHERE label IN ('ROOT', 'S', 'NP') GROUP BY text, parent
),
walk AS (
    SELECT text, 0 AS cur, 0 AS depth FROM store
    UNION ALL
    SELECT w.text, s.child, w.depth + 1 FROM walk w JOIN step s ON s.text = w.text AND s.parent = w.cur
),
subj_np AS (
    SELECT w.text, arg_max(f.lo, w.depth) AS lo, arg_max(f.hi, w.depth) AS hi
    FROM walk w JOIN flat f ON f.text = w.text AND f.id = w.cur
    WHERE f.label = 'NP' GROUP BY w.text
),
subjects AS (
    SELECT s.text,
           coalesce(list_transform(list_slice(s.tree.tokens, n.lo + 1, n.hi), lambda t: t.word), []) AS subject_words
    FROM store s LEFT JOIN subj_np n USING (text)
),
reach AS (
    SELECT text, id, label, CASE WHEN label = 'NP' THEN id END AS np_at, CAST(NULL AS INTEGER) AS np_above
    FROM flat WHERE parent = -1 AND label IN ('ROOT', 'S', 'NP')
    UNION ALL
    SELECT c.text, c.id, c.label, CASE WHEN c.label = 'NP' THEN c.id ELSE r.np_at END, r.np_at
    FROM reach r JOIN flat c ON c.text = r.text AND c.parent = r.id
    WHERE c.label IN ('ROOT', 'S', 'NP')
),
inner_np AS (
    SELECT r.text, f.lo, f.hi FROM reach r JOIN flat f ON f.text = r.text AND f.id = r.id
    WHERE r.label = 'NP'
      AND NOT EXISTS (SELECT 1 FROM reach r2 WHERE r2.text = r.text AND r2.label = 'NP' AND r2.np_above = r.id)
),
tok AS (SELECT text, tree, unnest(range(len(tree.tokens))) AS i FROM store),
kept_tok AS (
    SELECT t.text, t.i, t.tree.tokens[t.i + 1].word AS w FROM tok t
    WHERE NOT EXISTS (SELECT 1 FROM inner_np n WHERE n.text = t.text AND t.i >= n.lo AND t.i < n.hi)
),
lemma_map AS (SELECT DISTINCT form, lemma FROM lemmas),
lex AS (SELECT DISTINCT lemma, class FROM lexicon),
stripped AS (
    SELECT s.text, coalesce(string_agg(k.w, ' ' ORDER BY k.i), '') AS stripped,
           coalesce(string_agg(coalesce(m.lemma, lower(k.w)), ' ' ORDER BY k.i), '') AS lem_text
    FROM store s LEFT JOIN kept_tok k USING (text) LEFT JOIN lemma_map m ON m.form = lower(k.w)
    GROUP BY s.text
),
subj_tok AS (SELECT text, unnest(subject_words) AS w FROM subjects),
subj_hits AS (
    SELECT st.text, count(DISTINCT x.class) AS n_hits, min(x.class) AS hit
    FROM subj_tok st LEFT JOIN lemma_map m ON m.form = lower(st.w)
    JOIN lex x ON x.lemma = coalesce(m.lemma, lower(st.w))
    GROUP BY st.text
),
classified AS (
    SELECT u.*, t.tree,
           CASE WHEN t.tree IS NOT NULL THEN array_to_string(s.subject_words, ' ') END AS subject,
           CASE WHEN u.is_garbage OR u.prereq_idx IS NULL THEN NULL
                WHEN t.tree IS NULL THEN 'unclassified'
                WHEN h.n_hits = 1 THEN h.hit
                ELSE 'unclassified' END AS rule_class
    FROM unit_texts u
    LEFT JOIN store t ON t.text = u.unit_text
    LEFT JOIN subjects s ON s.text = u.unit_text
    LEFT JOIN subj_hits h ON h.text = u.unit_text
),
seeds AS (
    SELECT *, CASE WHEN rule_class IN ('adversary', 'target') THEN 'train' ELSE 'predict' END AS role
    FROM classified WHERE rule_class IS NOT NULL
),
train AS (
    SELECT s.unit_key, s.rule_class AS class, CAST(CASE s.rule_class WHEN 'adversary' THEN 0 ELSE 1 END AS INTEGER) AS class_ord,
           coalesce(l.lem_text, '') AS text
    FROM seeds s LEFT JOIN stripped l ON l.text = s.unit_text
    WHERE s.role = 'train' AND s.tree IS NOT NULL
),
term_counts AS (
    SELECT unit_key, class, term, count(*) AS n
    FROM (SELECT unit_key, class, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}_]{2,}')) AS term FROM train)
    GROUP BY unit_key, class, term
),
classes AS (SELECT class, any_value(class_ord) AS class_ord, count(*) AS t_c FROM train GROUP BY class),
n_c AS (SELECT class, sum(n) AS n_c FROM term_counts GROUP BY class),
vocab AS (SELECT count(DISTINCT term) AS v FROM term_counts),
cw AS (SELECT class, term, sum(n) AS n_cw FROM term_counts GROUP BY class, term),
class_stats AS (
    SELECT c.class, c.class_ord,
           ln(CAST(c.t_c AS DOUBLE) / (SELECT sum(t_c) FROM classes)) AS log_prior,
           coalesce(nc.n_c, 0) + (SELECT v FROM vocab) AS denom
    FROM classes c LEFT JOIN n_c nc USING (class)
),
model AS (
    SELECT c.class, c.class_ord, t.term, c.log_prior,
           ln((coalesce(cw.n_cw, 0) + 1) / CAST(c.denom AS DOUBLE)) AS log_lik,
           ln(1.0 / c.denom) AS log_unseen
    FROM class_stats c CROSS JOIN (SELECT DISTINCT term FROM term_counts) t
    LEFT JOIN cw ON cw.class = c.class AND cw.term = t.term
),
pred_docs AS (
    SELECT s.unit_key, coalesce(m.lemma, w.s) AS text
    FROM seeds s
    CROSS JOIN LATERAL (SELECT lower(array_to_string(list_transform(s.tree.tokens, lambda t: t.word), ' ')) AS s) w
    LEFT JOIN lemma_map m ON m.form = w.s
    WHERE s.role = 'predict' AND s.tree IS NOT NULL
),
doc_terms AS (
    SELECT DISTINCT unit_key, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}_]{2,}')) AS term FROM pred_docs
),
scores AS (
    SELECT d.unit_key, c.class, c.class_ord,
           c.log_prior + coalesce(sum(coalesce(m.log_lik, ln(1.0 / c.denom))) FILTER (WHERE dt.term IS NOT NULL), 0) AS score
    FROM pred_docs d CROSS JOIN class_stats c
    LEFT JOIN doc_terms dt ON dt.unit_key = d.unit_key
    LEFT JOIN model m ON m.class = c.class AND m.term = dt.term
    WHERE (SELECT v FROM vocab) > 0
    GROUP BY d.unit_key, c.class, c.class_ord, c.log_prior, c.denom
),
predictions AS (
    SELECT s.unit_key, b.class AS bayes_class
    FROM seeds s LEFT JOIN (
        SELECT unit_key, class FROM (
            SELECT *, row_number() OVER (PARTITION BY unit_key ORDER BY round(score, 9) DESC, class_ord) AS rn FROM scores
        ) WHERE rn = 1
    ) b USING (unit_key)
    WHERE s.role = 'predict'
),
fallback AS (
    SELECT c.*, CASE WHEN c.rule_class = 'unclassified' THEN p.bayes_class END AS bayes_class,
           CASE WHEN c.rule_class = 'unclassified' THEN p.bayes_class ELSE c.rule_class END AS final_class
    FROM classified c LEFT JOIN predictions p USING (unit_key)
),
records AS (
    SELECT f.*, l.gold_label, l.labeled_by,
           CASE WHEN f.is_garbage OR f.prereq_idx IS NULL THEN NULL
                WHEN l.gold_label = '-' THEN 'impossible'
                WHEN f.final_class = l.gold_label THEN 'correct'
                ELSE 'uncorrect' END AS evaluation,
           CASE WHEN f.is_garbage OR f.prereq_idx IS NULL THEN NULL
                WHEN f.rule_class = 'unclassified' THEN 'bayes'
                ELSE 'subject' END AS method
    FROM fallback f LEFT JOIN merged_labels l USING (unit_key)
),
by_subset AS (
    SELECT subset_class, count(*) AS records,
           count(*) FILTER (WHERE evaluation = 'impossible') AS impossible,
           count(*) FILTER (WHERE evaluation = 'correct' AND method = 'subject') AS subject_correct,
           count(*) FILTER (WHERE evaluation = 'uncorrect' AND method = 'subject') AS subject_uncorrect,
           count(*) FILTER (WHERE evaluation = 'correct' AND method = 'bayes') AS bayes_correct,
           count(*) FILTER (WHERE evaluation = 'uncorrect' AND method = 'bayes') AS bayes_uncorrect,
           count(*) FILTER (WHERE gold_label IS NULL) AS unlabelled,
           count(*) FILTER (WHERE prereq_idx IS NULL) AS placeholders
    FROM records WHERE NOT is_garbage GROUP BY subset_class
),
verdicts AS (
    SELECT pattern_id, subset_class,
           CASE max(CASE evaluation WHEN 'impossible' THEN 2 WHEN 'uncorrect' THEN 1 ELSE 0 END)
                WHEN 2 THEN 'impossible' WHEN 1 THEN 'uncorrect' ELSE 'correct' END AS verdict
    FROM records WHERE NOT is_garbage GROUP BY pattern_id, subset_class
),
by_pattern AS (
    SELECT subset_class,
           count(*) FILTER (WHERE verdict = 'correct') AS patterns_correct,
           count(*) FILTER (WHERE verdict = 'uncorrect') AS patterns_uncorrect,
           count(*) FILTER (WHERE verdict = 'impossible') AS patterns_impossible
    FROM verdicts GROUP BY subset_class
),
parts AS (
    SELECT row_id, unit_key, pattern_id, pattern_ord, name, unit_text AS prerequisite, final_class AS class
    FROM records WHERE NOT is_garbage
),
translated AS (
    SELECT p.*, m.translated AS text_ja
    FROM parts p LEFT JOIN memory m ON m.text = p.prerequisite AND m.src = 'EN' AND m.dst = 'JA'
),
nested AS (
    SELECT u.pattern_id, any_value(u.name) AS name, min(u.row_id) AS first_row_id,
           list({'class': t.class, 'raw': t.prerequisite, 'japanese': t.text_ja}
                ORDER BY CASE t.class WHEN 'adversary' THEN 0 ELSE 1 END, t.row_id)
               FILTER (WHERE t.class IN ('adversary', 'target')) AS items
    FROM units u LEFT JOIN translated t USING (unit_key)
    GROUP BY u.pattern_id
)
"""

SUBJECT_EXTRACT_SQL = MODEL_CHAIN + """
SELECT s.text, array_to_string(s.subject_words, ' ') AS subject FROM subjects s
"""

SUBJECT_STRIP_SQL = MODEL_CHAIN + """
SELECT text, stripped FROM stripped
"""

SUBJECT_CLASSIFY_SQL = MODEL_CHAIN + """
SELECT unit_key, subject, rule_class FROM classified
"""

UNIT_TREES_SQL = MODEL_CHAIN + """
SELECT unit_key, parse_from, unit_text, tree, is_garbage FROM classified
"""

CLASS_DISTRIBUTION_SQL = MODEL_CHAIN + """
SELECT count(*) AS n_units,
       count(*) FILTER (WHERE rule_class = 'adversary') AS n_adversary,
       count(*) FILTER (WHERE rule_class = 'target') AS n_target,
       count(*) FILTER (WHERE rule_class = 'unclassified') AS n_unclassified,
       count(*) FILTER (WHERE rule_class IS NULL) AS n_null
FROM classified
"""

PATTERN_COVERAGE_SQL = MODEL_CHAIN + """
SELECT count(*) AS n_patterns,
       count(*) FILTER (WHERE NOT has_open) AS n_classified,
       count(*) FILTER (WHERE has_open) AS n_unclassified
FROM (SELECT pattern_id, bool_or(coalesce(rule_class = 'unclassified', false)) AS has_open FROM classified GROUP BY pattern_id)
"""

RULE_CLASSIFY_JOB_SQL = MODEL_CHAIN + """
SELECT row_id, unit_key, subset_class, unit_text, is_garbage, rule_class, CAST(NULL AS VARCHAR) AS gold_label
FROM classified
"""

SEED_SPLIT_SQL = MODEL_CHAIN + """
SELECT unit_key, rule_class, role FROM seeds
"""

NB_TRAIN_SET_SQL = MODEL_CHAIN + """
SELECT unit_key, class, class_ord, text FROM train
"""

NB_TERM_COUNTS_SQL = MODEL_CHAIN + """
SELECT unit_key, class, term, n FROM term_counts
"""

NB_VOCABULARY_SQL = MODEL_CHAIN + """
SELECT class, term, CAST(n_cw AS BIGINT) AS n_cw FROM cw
UNION ALL
SELECT '_all', term, CAST(sum(n) AS BIGINT) FROM term_counts GROUP BY term
"""

NB_SUMMARY_SQL = MODEL_CHAIN + """
SELECT c.class, c.t_c AS n_texts, CAST(coalesce(nc.n_c, 0) AS BIGINT) AS n_words,
       (SELECT count(DISTINCT term) FROM term_counts t WHERE t.class = c.class) AS vocabulary
FROM classes c LEFT JOIN n_c nc USING (class)
UNION ALL
SELECT '_adversary_target', (SELECT count(*) FROM train), CAST(coalesce((SELECT sum(n) FROM term_counts), 0) AS BIGINT),
       (SELECT v FROM vocab)
WHERE EXISTS (SELECT 1 FROM train)
"""

NB_FIT_SQL = MODEL_CHAIN + """
SELECT class, class_ord, term, log_prior, log_lik, log_unseen FROM model
"""

NB_SCORE_SQL = MODEL_CHAIN + """
SELECT unit_key, class, score FROM scores
"""

NB_PREDICT_SQL = MODEL_CHAIN + """
SELECT unit_key, bayes_class FROM predictions
"""

NB_FALLBACK_CLASSIFY_SQL = MODEL_CHAIN + """
SELECT unit_key, rule_class, bayes_class, final_class FROM fallback
"""

EVAL_RECORDS_SQL = MODEL_CHAIN + """
SELECT unit_key, subset_class, final_class, gold_label, evaluation, method FROM records
"""

EVAL_BY_SUBSET_SQL = MODEL_CHAIN + """
SELECT subset_class, records, impossible, subject_correct, subject_uncorrect, bayes_correct, bayes_uncorrect, unlabelled,
       (subject_correct + bayes_correct + placeholders) / nullif(CAST(records - impossible AS DOUBLE), 0) AS accuracy
FROM by_subset
"""

EVAL_PATTERNS_SQL = MODEL_CHAIN + """
SELECT subset_class, patterns_correct, patterns_uncorrect, patterns_impossible FROM by_pattern
"""

EVAL_OVERALL_SQL = MODEL_CHAIN + """
, t AS (
    SELECT coalesce(sum(records), 0) AS records,
           coalesce(sum(records - impossible - subject_uncorrect - bayes_uncorrect), 0) AS correct,
           coalesce(sum(subject_uncorrect + bayes_uncorrect), 0) AS uncorrect,
           coalesce(sum(impossible), 0) AS impossible,
           coalesce(sum(unlabelled), 0) AS unlabelled
    FROM by_subset
)
SELECT CAST(records AS BIGINT) AS records, CAST(correct AS BIGINT) AS correct, CAST(uncorrect AS BIGINT) AS uncorrect,
       CAST(impossible AS BIGINT) AS impossible, CAST(unlabelled AS BIGINT) AS unlabelled,
       correct / nullif(CAST(records - impossible AS DOUBLE), 0) AS accuracy,
       impossible / nullif(CAST(records AS DOUBLE), 0) AS impossible_share,
       (SELECT sum(patterns_correct) FROM by_pattern) / nullif(CAST((SELECT count(*) FROM current) AS DOUBLE), 0) AS pattern_accuracy
FROM t
"""

BAYES_CLASSIFY_JOB_SQL = MODEL_CHAIN + """
SELECT row_id, unit_key, subset_class, unit_text, is_garbage, rule_class, bayes_class, final_class, gold_label, evaluation
FROM records
"""

LABELING_SHEET_SQL = MODEL_CHAIN + """
SELECT row_id, unit_key, subset_class, unit_text, final_class, CAST(NULL AS VARCHAR) AS gold_label
FROM records WHERE NOT is_garbage AND prereq_idx IS NOT NULL AND gold_label IS NULL
"""

CLASS_RESOLVE_SQL = MODEL_CHAIN + """
SELECT row_id, unit_key, pattern_id, pattern_ord, name, prerequisite, class FROM parts
"""

SHARED_PARTS_SQL = MODEL_CHAIN + """
, own AS (
    SELECT prerequisite, class, pattern_id, count(*) AS n_items FROM parts
    WHERE class IN ('adversary', 'target') AND prerequisite IS NOT NULL GROUP BY ALL
), shared AS (
    SELECT prerequisite, class, pattern_id, count(*) OVER (PARTITION BY prerequisite, class) AS n_patterns, n_items FROM own
)
SELECT * FROM shared WHERE n_patterns > 1
"""

TRANSLATION_JOIN_SQL = MODEL_CHAIN + """
SELECT unit_key, prerequisite, text_ja FROM translated
"""

TRANSLATION_MISSES_SQL = MODEL_CHAIN + """
SELECT prerequisite AS text, count(*) AS n_rows FROM translated
WHERE prerequisite IS NOT NULL AND text_ja IS NULL GROUP BY prerequisite
"""

PARTS_NEST_SQL = MODEL_CHAIN + """
SELECT pattern_id, name, first_row_id, items FROM nested
"""

PARTS_XML_WRITE_SQL = MODEL_CHAIN + """
SELECT pattern_id, name, items FROM nested
"""

NB_TEXT_CLASSIFY_SQL = r"""
WITH
lab AS (SELECT doc_id, quality FROM labels WHERE quality IS NOT NULL),
train AS (
    SELECT d.doc_id, 'quality_' || CAST(l.quality AS VARCHAR) AS class, l.quality AS q, coalesce(d.text, '') AS text
    FROM documents d JOIN lab l USING (doc_id)
),
term_counts AS (
    SELECT doc_id, class, term, count(*) AS n
    FROM (SELECT doc_id, class, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}_]{2,}')) AS term FROM train)
    GROUP BY doc_id, class, term
),
classes AS (SELECT class, min(q) AS q, count(*) AS t_c FROM train GROUP BY class),
n_c AS (SELECT class, sum(n) AS n_c FROM term_counts GROUP BY class),
vocab AS (SELECT count(DISTINCT term) AS v FROM term_counts),
cw AS (SELECT class, term, sum(n) AS n_cw FROM term_counts GROUP BY class, term),
class_stats AS (
    SELECT c.class, c.q, ln(CAST(c.t_c AS DOUBLE) / (SELECT sum(t_c) FROM classes)) AS log_prior,
           coalesce(nc.n_c, 0) + (SELECT v FROM vocab) AS denom
    FROM classes c LEFT JOIN n_c nc USING (class)
),
todo AS (
    SELECT doc_id, coalesce(text, '') AS text FROM documents WHERE doc_id NOT IN (SELECT doc_id FROM lab)
),
doc_terms AS (SELECT DISTINCT doc_id, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}_]{2,}')) AS term FROM todo),
scores AS (
    SELECT d.doc_id, c.class, c.q,
           c.log_prior + coalesce(sum(coalesce(ln((cw.n_cw + 1) / CAST(c.denom AS DOUBLE)), ln(1.0 / c.denom)))
                                  FILTER (WHERE dt.term IS NOT NULL), 0) AS score
    FROM todo d CROSS JOIN class_stats c
    LEFT JOIN doc_terms dt ON dt.doc_id = d.doc_id
    LEFT JOIN cw ON cw.class = c.class AND cw.term = dt.term
    WHERE (SELECT v FROM vocab) > 0
    GROUP BY d.doc_id, c.class, c.q, c.log_prior, c.denom
),
best AS (
    SELECT doc_id, class, score FROM (
        SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY round(score, 9) DESC, q) AS rn FROM scores
    ) WHERE rn = 1
)
SELECT t.doc_id, b.class AS predicted, b.score FROM todo t LEFT JOIN best b USING (doc_id)
"""

CATALOG_XML_ROUNDTRIP_SQL = UNIT_CHAIN + r"""
SELECT raw_id, name,
       list_transform(prerequisites, lambda x: nullif(regexp_replace(x, '</?xhtml:[^>]*>', '', 'g'), '')) AS prerequisites,
       CAST(row_number() OVER (PARTITION BY release ORDER BY pattern_ord) - 1 AS BIGINT) AS ord
FROM current
"""

ANNOTATOR_ACCURACY_SQL = MODEL_CHAIN + """
SELECT labeled_by AS annotator, count(*) AS n_units,
       count(*) FILTER (WHERE evaluation = 'impossible') AS impossible,
       count(*) FILTER (WHERE evaluation = 'correct') AS correct,
       count(*) FILTER (WHERE evaluation = 'uncorrect') AS uncorrect,
       count(*) FILTER (WHERE evaluation = 'correct')
           / nullif(CAST(count(*) FILTER (WHERE evaluation IN ('correct', 'uncorrect')) AS DOUBLE), 0) AS accuracy
FROM records
WHERE NOT is_garbage AND prereq_idx IS NOT NULL AND labeled_by IS NOT NULL
GROUP BY labeled_by
"""
