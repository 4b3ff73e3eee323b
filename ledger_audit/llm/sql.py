"""DuckDB SQL reference implementations of selected queries in this package, used by tests to verify results."""

import string

_WORDS = rf"""regexp_extract_all(translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}'),
                                 '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_CONTAMINATION = f"""
    WITH docs AS (SELECT doc_id, {_WORDS} AS words FROM documents),
    items AS (SELECT item_id::VARCHAR AS item, {_WORDS} AS words, least(len(words), 10) AS width FROM benchmark),
    windows AS (
        SELECT item, width, unnest([array_to_string(words[i + 1 : i + width], ' ')
                                    FOR i IN range(len(words) - width + 1)]) AS phrase
        FROM items WHERE width > 0),
    phrases AS (
        SELECT doc_id, width, unnest(range(len(words) - width + 1)) AS first_word,
               unnest([array_to_string(words[i + 1 : i + width], ' ') FOR i IN range(len(words) - width + 1)]) AS phrase
        FROM docs, (SELECT DISTINCT width FROM windows)),
    hits AS (
        SELECT doc_id, count(DISTINCT word) AS hit_count, list_sort(list(DISTINCT item)) AS items
        FROM (SELECT doc_id, item, unnest(range(first_word, first_word + width)) AS word
              FROM phrases JOIN windows USING (width, phrase))
        GROUP BY doc_id)
    SELECT doc_id, len(words) AS n_words, coalesce(hit_count, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
           sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, n_hit > 0 AS contaminated
    FROM docs LEFT JOIN hits USING (doc_id)"""

ARCHIVED_PAGES = """
    SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
           if(payload_bytes >= 1000 AND page_id < last_id, 'revisit', 'response') AS record_type,
           if(record_type = 'revisit', last_id, NULL) AS refers_to
    FROM (SELECT page_id, coalesce(html, '') AS payload, max(page_id) OVER (PARTITION BY payload) AS last_id
          FROM pages)"""

DEDUPLICATED_LINES = """
    WITH split AS (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents WHERE text <> ''),
    lines AS (SELECT doc_id, unnest(parts) AS line, unnest(range(len(parts))) AS number FROM split),
    triples AS (
        SELECT doc_id, number, list(number) OVER down AS numbers, list(bare) OVER down AS texts
        FROM (SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS bare FROM lines WHERE bare <> '')
        WINDOW down AS (PARTITION BY doc_id ORDER BY number ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)),
    runs AS (
        SELECT doc_id, number, numbers[height] AS last_number, texts[1:height] AS run
        FROM (SELECT *, unnest(generate_series(1, len(texts))) AS height FROM triples)),
    windows AS (
        FROM runs WHERE len(run) = 3 OR len(regexp_extract_all(array_to_string(run, ' '), '[^[:space:]]+')) >= 50),
    repeats AS (FROM windows QUALIFY row_number() OVER (PARTITION BY run ORDER BY doc_id, number) > 1),
    deleted AS (SELECT DISTINCT doc_id, unnest(range(number, last_number + 1)) AS number, true AS goes FROM repeats),
    rebuilt AS (
        SELECT doc_id, count(*) AS line_count, count(goes) AS removed,
               coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (goes IS NULL), '') AS shorter
        FROM lines LEFT JOIN deleted USING (doc_id, number) GROUP BY doc_id)
    SELECT doc_id, coalesce(shorter, documents.text) AS text, lang, source,
           length(coalesce(shorter, documents.text)) AS n_chars,
           coalesce(line_count, 0) AS n_lines, coalesce(removed, 0) AS n_removed
    FROM documents LEFT JOIN rebuilt USING (doc_id)"""
